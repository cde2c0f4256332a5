"""Skew-aware joins for data dominated by a hot key, such as a shared store number."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from storecast.functions.names import named, unique_column_name
from storecast.sources.scratch import materialize

HOT_KEY_SETTING = "spark.storecast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLES_PER_HOT_KEY = 200
SALTS_PER_PARTITION = 4
TASK_ROWS = 1_000_000
# Several large keys may hash to the same task, so a key counts as hot well before it fills one.
KEYS_PER_TASK = 4
MAX_HOT_KEYS = 10_000
ID_COLUMNS = ("row_id", "forecast_id", "line_id")
# Building a broadcast takes a few times its size in memory, and model fits may run concurrently.
HEAP_SHARE = 0.04
MAX_IN_MEMORY_BYTES = 2**28


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def fits_memory(table: DataFrame, values_per_row: int) -> bool:
    """Return whether a table with `values_per_row` numeric values per row can be broadcast.

    The in-memory size is computed from the row count, so it does not need the safety margin that
    the broadcast threshold allows for file-based estimates. The table may use `HEAP_SHARE` of the
    smallest heap, capped at `MAX_IN_MEMORY_BYTES`, unless broadcast joins are disabled.
    """
    spark = table.sparkSession
    if fits_broadcast(table):
        return True
    if spark._jconf.autoBroadcastJoinThreshold() <= 0:
        return False
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not spark._jsc.isLocal():
        heap_bytes = min(heap_bytes, spark._jsc.sc().executorMemory() * 2**20)
    # The row header, array header and hash table pointer add five words of overhead per row.
    return table.count() * 8 * (values_per_row + 5) <= min(
        HEAP_SHARE * heap_bytes, MAX_IN_MEMORY_BYTES
    )


def materialize_unless_small(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate to get its actual size, unless it can already be broadcast.

    Spark estimates an aggregate to be about as large as its input, which prevents broadcast joins
    that the actual size would allow.
    """
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df)


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Return the `key` values whose row count exceeds both `HOT_KEY_SETTING` and a skew threshold.

    The threshold is the mean partition size or a fixed fraction of `TASK_ROWS`, whichever is less.
    """
    return estimate_load(df, key)[1]


def estimate_load(df: DataFrame, key: Column) -> tuple[float, list]:
    """Return the estimated row count and the hot keys, as defined by `find_hot_keys`.

    The row count is 0 if there are too few rows for any key to be hot. Counts are estimated from
    a small sample and affect only partitioning, never results. If there are very many hot keys,
    only the `MAX_HOT_KEYS` largest are returned.
    """
    hot_key_rows = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_key_rows)
    counts_df = (
        df.select(key.alias("key")).sample(fraction, seed=0).rollup("key").count()
    )
    frequent_df = counts_df.filter(col("count") > hot_key_rows * fraction).orderBy(
        desc("count")
    )
    top_keys = frequent_df.limit(
        max(get_shuffle_partitions(df), MAX_HOT_KEYS) + 1
    ).collect()
    # The first row, if any, is the rollup's grand total.
    n_sampled = top_keys[0]["count"] if top_keys else 0
    threshold = min(
        n_sampled / get_shuffle_partitions(df), fraction * TASK_ROWS / KEYS_PER_TASK
    )
    return n_sampled / fraction, [
        value for value, count in top_keys if value is not None and count > threshold
    ]


def choose_partition_count(df: DataFrame, n_rows: float) -> int:
    """Return the shuffle partition count, increased if partitions would exceed `TASK_ROWS` rows."""
    return max(get_shuffle_partitions(df), math.ceil(n_rows / TASK_ROWS))


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: float) -> DataFrame:
    """Repartition by `keys`, using the estimated row count `n_rows` to keep task size bounded.

    Spark sizes tasks by compressed bytes, but narrow rows take over ten times that when sorted.
    """
    if n_rows <= TASK_ROWS:
        return df.repartition(*map(named, keys))
    return df.repartition(choose_partition_count(df, n_rows), *map(named, keys))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def attach(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has few rows per join key.

    A small lookup table is broadcast. Otherwise hot keys are salted with `salt_hot_keys` and both
    sides are shuffled. `how` may be any join type that doesn't keep unmatched lookup rows.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    df, lookup_df, join_keys = salt_hot_keys(df, lookup_df, on)
    return df.join(lookup_df, join_keys, how).drop(*join_keys[len(on) :])


def join_store_lookup(
    df: DataFrame, stores: DataFrame, values_per_row: int
) -> DataFrame:
    """Left-join numeric store data, by broadcast if it fits in memory or else with `attach`."""
    if fits_memory(stores, values_per_row):
        return df.join(broadcast(stores), "store", "left")
    return attach(df, stores, ["store"])


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a shuffle join, returning both sides and the join keys.

    If any key is hot, a salt column is added to the join keys. The hot key's rows are spread
    across all partitions, and its lookup rows are replicated for each salt value.
    """
    schema = df.schema.toNullable()
    key_hash = xxhash64(*[named(name).cast(schema[name].dataType) for name in on])
    n_rows, hot_keys = estimate_load(df, key_hash)
    join_keys = list(on)
    if hot_keys:
        n_salts = when(
            key_hash.isin(hot_keys),
            SALTS_PER_PARTITION * choose_partition_count(df, n_rows),
        ).otherwise(1)
        join_keys.append(salt_col := unique_column_name("salt", df, lookup_df))
        df = df.withColumn(salt_col, pmod(_row_hash(df), n_salts))
        lookup_df = lookup_df.withColumn(
            salt_col, explode(sequence(lit(0), n_salts - 1))
        )
    return (
        repartition_by_keys(df, join_keys, n_rows) if n_rows > TASK_ROWS else df,
        lookup_df,
        join_keys,
    )


def _row_hash(df: DataFrame) -> Column:
    # Hash the row itself so that the salt is deterministic across task retries. Rows without an
    # ID may be duplicates, so include the source partition ID to distinguish them.
    hashable_cols = [
        name for name, dtype in df.dtypes if "map<" not in dtype and dtype != "variant"
    ]
    id_cols = [name for name in ID_COLUMNS if name in hashable_cols]
    return F.hash(*(id_cols or [spark_partition_id(), *map(named, hashable_cols)]))
