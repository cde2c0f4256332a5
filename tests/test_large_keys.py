"""Tests for join keys that exceed the per-task row limit despite a small share of all rows."""

from pyspark.sql.functions import spark_partition_id

from storecast.operators import skew
from tests.support import values


def test_large_keys_are_split_even_when_below_average_partition_size(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 300)
    df = spark.range(7200, numPartitions=2).selectExpr(
        "id as row_id", "id % 9 as month"
    )
    lookup_df = spark.range(9).selectExpr("id as month", "-id as tag")
    joined_df = skew.attach(df, lookup_df, ["month"]).filter("tag + month = 0")
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 7200 and max(partition_sizes) < 600
