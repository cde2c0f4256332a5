"""Task count must scale with row count so that task size stays bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from storecast.forecasters.folds import Folds
from storecast.forecasters.seasonal import Season, SeasonalMeans
from storecast.operators import skew
from storecast.operators.series import find_runs
from tests.support import values


@pytest.fixture
def history(spark, as_if_huge, monkeypatch):
    """Generate 6,000 rows, 20% of them in store 7, and set the target task size to 300 rows."""
    monkeypatch.setattr(skew, "TASK_ROWS", 300, raising=False)
    return spark.range(6000, numPartitions=2).selectExpr(
        "id as row_id",
        "if(id % 200 < 40, 7, id % 200) as store",
        "date'2021-01-04' + int(id div 200 + id div 2000) as sale_date",
        "100 + id % 13 as sales",
    )


def test_shuffle_join_has_bounded_task_size(spark, history):
    lookup = spark.range(200).selectExpr("id as store", "-id as tag")
    joined = skew.attach(history, lookup, ["store"]).filter("tag <= 0")
    partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == 6000
        and len(partition_sizes) == 20
        and max(partition_sizes) < 700
    )


def test_seasonal_means_task_count_scales_with_folds(history):
    folds = Folds([], trains=lit([1, 2, 3, 4]), tests=lit(1))
    means = SeasonalMeans.learn(history, Season("week"), {"sold": col("sales")}, folds)
    assert means.table.agg(count("*"), F.sum("sold_n")).first() == (4 * 161, 4 * 6000)
    assert len(means.table.inputFiles()) > skew.get_shuffle_partitions(history)


def test_find_runs_has_bounded_task_size(history):
    runs = find_runs(history)
    assert runs.rdd.getNumPartitions() == 20
    assert values(runs, "store", "run_no", "n_dates", "n_rows", "gap_days") == [
        (store, run_no, 10, 400 if store == 7 else 10, 1 if run_no else None)
        for store in (7, *range(40, 200))
        for run_no in range(3)
    ]
