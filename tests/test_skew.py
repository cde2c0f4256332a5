"""Tests for the skew-handling operators and the physical plans of queries that use them."""

import math
import statistics

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnull, spark_partition_id

from storecast.operators.batches import pack_batches, with_batches
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.features import with_compact_features, build_compact_series
from storecast.operators.imputation import fill_with_median
from storecast.operators.numbering import number_rows
from storecast.operators.series import get_latest_rows
from storecast.operators.skew import attach, find_hot_keys
from storecast.sources.tables import read_tables, create_small_dataframe
from tests.support import session_settings, values

N_ROWS = 6000


@pytest.fixture
def skewed(spark, as_if_huge):
    """Yield data with half the rows on one store and date, with partition coalescing disabled."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(N_ROWS).selectExpr(
            "id as row_id",
            "if(id % 2 = 0, 7, 100 + id % 120) as store",
            "date'2021-01-01' + if(id % 2 = 0, 0, int(id div 120)) as sale_date",
        )


def largest_partition_fraction(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return partition_sizes[-1] / sum(partition_sizes)


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_find_hot_keys_returns_only_skewed_key(skewed):
    assert find_hot_keys(skewed, col("store")) == [7]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = create_small_dataframe(
        spark, [(7, "a"), (7, "b"), (101, "c"), (5, "d")], "store int, tag string"
    )
    salted = attach(skewed, lookup, ["store"], how)
    plain = skewed.join(lookup, "store", how)
    assert values(salted, *salted.columns) == values(plain, *plain.columns)


def test_join_distributes_hot_key_across_partitions(spark, skewed, capsys):
    joined = attach(
        skewed, spark.range(300).selectExpr("id as store", "-id as tag"), ["store"]
    )
    assert "Broadcast" not in capture_plan(joined, capsys)
    assert largest_partition_fraction(joined.filter("tag <= 0")) < 0.25


def test_salted_join_distributes_duplicate_rows_and_preserves_columns(spark, skewed):
    df = skewed.selectExpr(
        "struct(7L as id) as key", "'mine' as Salt", "'u' as `meta.url`"
    )
    lookup = create_small_dataframe(
        spark, [({"id": 7}, 1)], "key struct<id: bigint>, salt_ int"
    )
    joined = attach(df, lookup, ["key"])
    assert joined.columns == ["key", "Salt", "meta.url", "salt_"]
    assert values(joined, "Salt", "`meta.url`", "salt_") == [("mine", "u", 1)] * N_ROWS
    assert largest_partition_fraction(joined.filter("salt_ = 1")) <= 0.5


def test_batch_numbering_distributes_skewed_store_across_partitions(skewed):
    batched = with_batches(skewed)
    assert largest_partition_fraction(batched) < 0.25
    hot_key_rows = values(
        batched.filter("store = 7"), "row_id", "batch_no", "batch_pos"
    )
    assert hot_key_rows == [(2 * i, *divmod(i, 50)) for i in range(N_ROWS // 2)]


def test_number_rows_follows_sort_order_across_range_partitions(skewed):
    numbered = number_rows(skewed, ["sale_date", "row_id"])
    assert [
        row[2:] for row in values(numbered, "sale_date", "row_id", "position", "total")
    ] == [(position, N_ROWS) for position in range(N_ROWS)]


def test_number_rows_handles_empty_input(skewed):
    assert number_rows(skewed.limit(0), ["row_id"]).isEmpty()


@given(
    st.lists(
        st.none() | st.just(math.nan) | st.floats(-1e6, 1e6), min_size=1, max_size=9
    )
)
@example([100.0, 200.0, 400.0, 1000.0])
@example([math.nan])
@settings(max_examples=10, deadline=None, database=None, derandomize=True)
def test_imputed_median_is_exact(spark, numbers):
    observed = [x for x in numbers if x is not None and not math.isnan(x)]
    df = create_small_dataframe(spark, enumerate([None, *numbers]), "id int, x double")
    for threshold in ("10m", "-1"):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            imputed = fill_with_median(df, "x").filter("id = 0").first().x
        assert imputed == (
            pytest.approx(statistics.median(observed)) if observed else None
        )


def test_group_medians_are_exact_beyond_quantile_sketch_size(spark, as_if_huge):
    df = spark.range(200_002).selectExpr(
        "id % 2 as part", "if(id < 2, null, pow(id, 2)) as x"
    )
    imputed = fill_with_median(df.withColumn("gap", isnull("x")), "x", by=["part"])
    medians = [
        statistics.median(i**2 for i in range(2 + group, 200_002, 2))
        for group in (0, 1)
    ]
    assert values(imputed.filter("gap"), "x") == medians


def test_features_on_small_dataset_shuffle_only_partial_means(spark, data_dir, capsys):
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    plan = capture_plan(
        with_compact_features(filter_trading_rows(history), stores), capsys
    )
    assert "BroadcastHashJoin" in plan and "GreaterThan(sales,0)" in plan
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert "partial_avg" in pre_shuffle_plan.splitlines()[1] and "Python" not in plan


def test_training_batches_require_one_shuffle(spark, data_dir, capsys):
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    series = build_compact_series(filter_trading_rows(history), stores)
    plan = capture_plan(pack_batches(series, ["avg_log_sales", "type_code"]), capsys)
    assert (
        plan.count("Exchange hashpartitioning") == 1 and "SinglePartition" not in plan
    )


def test_get_latest_rows_applies_group_limit_before_shuffle(skewed, capsys):
    pre_shuffle_plan = capture_plan(get_latest_rows(skewed), capsys).split("Exchange")[
        1
    ]
    assert "WindowGroupLimit" in pre_shuffle_plan
