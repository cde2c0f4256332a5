"""Tests that batching a long history sorts it in partitions of bounded size."""

from storecast.operators import skew
from storecast.operators.batches import with_batches
from tests.support import values


def test_batching_uses_single_window_and_bounded_partitions(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 300)
    df = spark.range(6000, numPartitions=2).selectExpr(
        "id as row_id",
        "id % 100 as store",
        "date'2021-01-04' + int(id div 200) as sale_date",
    )
    batched_df = with_batches(df)
    assert (
        batched_df._jdf.queryExecution().executedPlan().toString().count("Window [")
        == 1
    )
    assert batched_df.rdd.getNumPartitions() == 20
    expected = [(i, 0, i // 100) for i in range(5000)]
    assert values(batched_df, "row_id", "batch_no", "batch_pos") == expected
