"""Training batches: fixed-length, non-overlapping windows of a store's time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from storecast.functions.draws import DEFAULT_SEED, random_order
from storecast.operators.numbering import with_exclusive_prefix_sum
from storecast.operators.series import StoreSeries, with_run_numbers
from storecast.operators.skew import attach
from storecast.sources.scratch import materialize

BATCH_SIZE = 50
BATCH_KEY = ("store", "batch_no")
KEYS_PER_CHUNK = 100_000


def assign_batches(
    numbered_df: DataFrame, batch_size: int = BATCH_SIZE, drop_last_full: bool = False
) -> DataFrame:
    """Convert series positions to `batch_no` and `batch_pos`, dropping the trailing partial batch.

    `drop_last_full` also drops the last batch if it ends exactly on the store's latest row.
    """
    return numbered_df.filter(
        f"series_pos div {batch_size} < (series_length - {int(drop_last_full)}) div {batch_size}"
    ).selectExpr(
        "* except (series_pos, series_length)",
        f"series_pos div {batch_size} as batch_no",
        f"int(series_pos % {batch_size}) as batch_pos",
    )


def with_batches(
    df: DataFrame, batch_size: int = BATCH_SIZE, drop_last_full: bool = False
) -> DataFrame:
    """Return the rows of each store's full batches, with zero-based `batch_no` and `batch_pos`."""
    return assign_batches(
        StoreSeries.of(df).numbered().rows(), batch_size, drop_last_full
    )


def with_gap_free_batches(
    df: DataFrame, max_step_days: int = 21, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Like `with_batches`, but batch within runs so no batch spans a gap over `max_step_days`.

    Each run's trailing partial batch is dropped. `batch_no` is consecutive across a store's runs.
    """

    def with_run_offsets(daily_df: DataFrame) -> DataFrame:
        run_window = Window.partitionBy("store", "run_no")
        store_window = Window.partitionBy("store").orderBy("run_no")
        preceding_runs = store_window.rangeBetween(Window.unboundedPreceding, -1)
        run_length = (
            F.max("last_pos").over(run_window) - F.min("first_pos").over(run_window) + 1
        )
        batches_at_run_start = when(
            col("first_pos") == col("run_start"), col("run_batches")
        )
        return (
            with_run_numbers(daily_df, max_step_days)
            .withColumn("run_start", F.min("first_pos").over(run_window))
            .withColumn("run_batches", floor(run_length / batch_size))
            .withColumn(
                "batches_before",
                zeroifnull(F.sum(batches_at_run_start).over(preceding_runs)),
            )
        )

    runs = (
        StoreSeries.of(df)
        .numbered()
        .along_dates(
            with_run_offsets,
            first_pos=("series_pos", F.min),
            last_pos=("series_pos", F.max),
        )
    )
    run_pos = col("series_pos") - col("run_start")
    return (
        runs.rows()
        .filter(floor(run_pos / batch_size) < col("run_batches"))
        .select(
            *df.columns,
            "run_no",
            (col("batches_before") + floor(run_pos / batch_size)).alias("batch_no"),
            (run_pos % batch_size).cast("int").alias("batch_pos"),
        )
    )


def list_batches(batched_df: DataFrame) -> DataFrame:
    """Return one row per batch, with its `first_date`."""
    return batched_df.groupBy(*BATCH_KEY).agg(F.min("sale_date").alias("first_date"))


def count_batches(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return `n_batches` for each store with at least one full batch. No sort is required."""
    batch_counts = df.groupBy("store").agg(
        floor(count("*") / batch_size).alias("n_batches")
    )
    return batch_counts.filter(col("n_batches") > 0)


def sample_batches(
    batch_counts: DataFrame, n_batches: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample batch keys uniformly without replacement from the output of `count_batches`."""
    # Generate keys in chunks so that a skewed store is spread across tasks.
    last_batch_no = col("n_batches") - 1
    chunk_starts = explode(sequence(lit(0), last_batch_no, lit(KEYS_PER_CHUNK)))
    chunk_keys = sequence(
        "start", least(col("start") + KEYS_PER_CHUNK - 1, last_batch_no)
    )
    return (
        batch_counts.withColumn("start", chunk_starts)
        .repartition(
            batch_counts.sparkSession.sparkContext.defaultParallelism, "store", "start"
        )
        .select("store", explode(chunk_keys).alias("batch_no"))
        .orderBy(random_order(seed, *BATCH_KEY), *BATCH_KEY)
        .limit(n_batches)
    )


def pack_batches(
    numbered_series: StoreSeries,
    columns: Sequence[str | Column],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return one record per full batch, with a `rows` array of `columns` in series order."""
    rows_array = sort_array(collect_list(struct("batch_pos", *columns))).alias("rows")
    return numbered_series.apply(
        lambda df: assign_batches(df, batch_size).groupBy(*BATCH_KEY).agg(rows_array)
    ).rows()


def unpack_batches(packed_df: DataFrame) -> DataFrame:
    """Explode packed records into one row per batch position."""
    return packed_df.select("*", inline("rows")).drop("rows")


def with_batch_ids(batches: DataFrame) -> DataFrame:
    """Add a zero-based `batch_id` to stored batches, ordered by store and then `batch_no`."""
    store_offsets = with_exclusive_prefix_sum(
        batches.groupBy("store").count(), "store", "count"
    )
    joined = attach(
        batches, materialize(store_offsets.drop("count")), ["store"], "inner"
    )
    batch_id = col("sum_before") + col("batch_no")
    return joined.select(*batches.columns, batch_id.alias("batch_id"))


def batch_mean(field: str) -> Column:
    """Return the mean of `field` over a packed record's rows."""
    values = col(f"rows.{field}")
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)


def batch_dates() -> list[Column]:
    """Return the `first_date` and `last_date` columns for a packed record."""
    dates = col("rows.sale_date")
    return [array_min(dates).alias("first_date"), array_max(dates).alias("last_date")]
