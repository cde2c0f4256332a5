"""Exact row numbering for datasets too large to sort in a single task."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from storecast.sources.scratch import materialize
from storecast.sources.tables import create_small_dataframe


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], within: str | None = None
) -> DataFrame:
    """Add each row's zero-based `position` in the sort order, and the `total` row count.

    The rows are range-partitioned, sorted and materialized once. A row's position is its index
    within its partition plus the sizes of all preceding partitions, so only one count per
    partition is collected.

    `order_by` must not produce ties. `within` restarts the numbering for each value of an integer
    column with a few, possibly huge, groups. For many small groups, use a window function.
    """
    sort_keys = [within, *order_by] if within else list(order_by)
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("range_no", spark_partition_id())
        .withColumn("serial", monotonically_increasing_id())
    ).withColumn("group_no", (col(within) if within else lit(0)).cast("bigint"))

    stats_df = partitioned_df.groupBy("group_no", "range_no").agg(
        F.min("serial"), count("*")
    )
    group_counts, offsets = Counter(), []
    for group_id, partition_id, min_serial, row_count in sorted(stats_df.collect()):
        offsets.append((group_id, partition_id, group_counts[group_id] - min_serial))
        group_counts[group_id] += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession,
        [(*offset, group_counts[offset[0]]) for offset in offsets],
        "group_no bigint, range_no int, shift bigint, total bigint",
    )
    return partitioned_df.join(broadcast(offsets_df), ["group_no", "range_no"]).select(
        *df.columns, (col("serial") + col("shift")).alias("position"), "total"
    )


def with_exclusive_prefix_sum(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add `sum_before`, the sum of `value_col` over all rows with a smaller `key_col`.

    Keys must be unique and values must be integers. As in `number_rows`, only one total per range
    partition is collected.
    """
    ranged_df = df.repartitionByRange(key_col).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned_df = materialize(ranged_df)
    partition_sums = dict(
        sorted(partitioned_df.groupBy("range_no").sum(value_col).collect())
    )
    offsets = zip(partition_sums, accumulate(partition_sums.values(), initial=0))
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "range_no int, range_start bigint"
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("range_no").orderBy(key_col)
    ) - col(value_col)
    return partitioned_df.join(broadcast(offsets_df), "range_no").select(
        *df.columns, (col("range_start") + local_sum).alias("sum_before")
    )
