"""Tests for shuffle behavior when sharding and aggregating training rows."""

import numpy as np

from storecast.forecasters import lots
from storecast.forecasters.blocks import SHARDING_SEED, MERGE_FAN_IN, Blocks
from storecast.functions.draws import random_order
from tests.support import session_settings


def count_shuffle_bytes(plan) -> int:
    """Return the shuffle bytes written by an executed plan, including cached plans it reads."""
    if plan.getClass().getSimpleName() == "InMemoryTableScanExec":
        return count_shuffle_bytes(plan.relation().cachedPlan())
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        count_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_sharding_shuffle_bytes_per_row_are_close_to_sort_key_size(spark):
    names = [f"flag_{i}" for i in range(15)]
    flag_exprs = [f"pmod(hash(id, '{name}'), 2) as {name}" for name in names]
    df = spark.range(50_000, numPartitions=2).selectExpr("id as row_id", *flag_exprs)
    with (
        session_settings(spark, {"spark.sql.adaptive.enabled": "false"}),
        Blocks.deal(df, names, n_shards=2) as blocks,
    ):
        portions = blocks.frame.select("portion")
        assert len(portions.collect()) == 2
        assert (
            8
            < count_shuffle_bytes(portions._jdf.queryExecution().executedPlan())
            / 50_000
            < 18
        )


def test_rows_are_sharded_and_sorted_by_random_key(spark, monkeypatch):
    monkeypatch.setattr(lots, "BUFFER_ROWS", 1)
    df = spark.range(12_000, numPartitions=1).selectExpr("id as row_id", "id / -7 as x")
    expected = {}
    for sort_key, *row in sorted(
        df.select(random_order(SHARDING_SEED, "row_id"), "*").collect()
    ):
        expected.setdefault(sort_key % 60, []).append(row)
    with Blocks.deal(df, df.columns, 20, n_portions=3, shard_rows=250_000) as blocks:
        actual = sorted(
            (portion, bytes(block)) for portion, block in blocks.frame.collect()
        )
    assert actual == sorted(
        (i // 20, np.float32(rows).T.tobytes()) for i, rows in expected.items()
    )


def test_sum_over_many_partitions_shuffles_input_once(spark):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    df = spark.range(1000, numPartitions=1).mapInArrow(count_rows, "id bigint")
    blocks = Blocks.scan(df.repartition(MERGE_FAN_IN + 1, "id"), ["id"])
    assert list(blocks.total(lambda block: block["id"].sum(keepdims=True))) == [
        sum(range(1000))
    ]
    assert rows_read.value == 1000
