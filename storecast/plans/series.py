"""Queries that build per-store time series and split them into batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, max_by, min_by

from storecast.jobs.batches import BatchTable
from storecast.operators.batches import (
    BATCH_KEY,
    batch_dates,
    batch_mean,
    pack_batches,
    unpack_batches,
    with_batch_ids,
    with_gap_free_batches,
)
from storecast.operators.cleaning import filter_trading_rows, with_day_index
from storecast.operators.series import (
    StoreSeries,
    find_runs,
    get_latest_rows,
    with_series_steps,
)
from storecast.sources.scratch import output_folder
from storecast.sources.stored import StoredTable
from storecast.sources.tables import read_table, read_tables


def _read_series_rows(
    spark: SparkSession, data_dir: str, *value_cols: str
) -> DataFrame:
    trading_df = filter_trading_rows(read_table(spark, data_dir, "store_days"))
    return trading_df.select("row_id", "store", "sale_date", *value_cols)


def store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's trading rows as a time series with position, elapsed days and step."""
    series = with_series_steps(_read_series_rows(spark, data_dir, "sales"))
    return series.withColumn("log_sales", log("sales")).drop("sales")


def date_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's runs of consecutive trading dates and the gaps between them."""
    return find_runs(_read_series_rows(spark, data_dir))


def latest_rows_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's latest 50 trading rows as its most recent training window."""
    latest_df = get_latest_rows(
        _read_series_rows(spark, data_dir, "sales", "customers")
    )
    return latest_df.select(
        "store", "recency_rank", "row_id", "sale_date", "sales", "customers"
    )


def gap_free_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and summarize 50-row batches that contain no date gap longer than three weeks."""
    batched_df = with_gap_free_batches(_read_series_rows(spark, data_dir, "sales"))
    return batched_df.groupBy(*BATCH_KEY, "run_no").agg(
        min_by("row_id", "batch_pos").alias("first_row_id"),
        max_by("row_id", "batch_pos").alias("last_row_id"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        avg(log("sales")).alias("mean_label"),
    )


def pack_unpack_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each batch as a single record, then unpack the saved records back into rows."""
    series = with_day_index(
        _read_series_rows(spark, data_dir, "sales", "promo", "customers")
    )
    feature_cols = ["day_index", "promo", "customers"]
    label_col = log("sales").alias("log_sales")
    table = StoredTable(spark, f"{output_folder(spark, out_dir)}/packed_batches")
    packed_df = pack_batches(
        StoreSeries.of(series).numbered(), ["row_id", *feature_cols, label_col]
    )
    unpacked_df = unpack_batches(with_batch_ids(table.replace(packed_df)))
    return unpacked_df.select(
        "row_id", *BATCH_KEY, "batch_id", "batch_pos", *feature_cols, "log_sales"
    )


def build_training_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build and save 50-row feature batches, or reuse saved ones. Returns one row per batch."""
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    table = BatchTable(spark, f"{output_folder(spark, out_dir)}/batches")
    return table.load_or_build(history, stores, rebuild).select(
        *BATCH_KEY,
        "batch_id",
        *batch_dates(),
        col("rows.row_id").alias("row_ids"),
        batch_mean("log_sales").alias("mean_label"),
        batch_mean("avg_log_sales").alias("mean_level"),
    )


def resume_training_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume the interrupted batch build in `out_dir`, processing only the missing stores."""
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    batches = BatchTable(spark, f"{output_folder(spark, out_dir)}/batches").resume(
        history, stores
    )
    mean_label = batch_mean("log_sales").alias("mean_label")
    return batches.select(*BATCH_KEY, "batch_id", "origin", *batch_dates(), mean_label)
