"""Queries that validate and ingest delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from storecast.jobs.deliveries import forecast_deliveries
from storecast.jobs.ingest import DeliveryLoad
from storecast.sources.csv_layouts import HISTORY, REQUESTS, STORES, Layout
from storecast.sources.deliveries import LINE_BITS, check_deliveries
from storecast.sources.scratch import output_folder
from storecast.sources.tables import read_table


def delivery_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery contains the four expected files before ingestion."""
    return check_deliveries(read_table(spark, data_dir, "csv_lines"))


def ingest_history_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the sales history files and return each line's `accepted` flag and parsed values."""
    return _ingest(spark, data_dir, out_dir, HISTORY)


def ingest_store_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the store files and return each line's `accepted` flag and parsed values."""
    return _ingest(spark, data_dir, out_dir, STORES)


def ingest_future_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the request files and return each line's `accepted` flag and parsed values."""
    return _ingest(spark, data_dir, out_dir, REQUESTS)


def scan_history_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the train.csv files in the subdirectories of `data_dir`, reading each file once.

    Returns one row per data line with its delivery ID, line number, `accepted` flag and values.
    """
    delivery_load = DeliveryLoad.of_folder(
        spark, data_dir, output_folder(spark, out_dir)
    )
    parsed_df, rejected_df = delivery_load.ingest(HISTORY)
    key_cols = ("delivery_id", (col("line_id") % 2**LINE_BITS).alias("line_no"))
    valid_df = parsed_df.select(*key_cols, lit(True).alias("accepted"), *HISTORY.names)
    invalid_df = rejected_df.select(*key_cols, lit(False).alias("accepted"))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def csv_to_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run feature extraction end to end, from each delivery's raw lines to its saved features."""
    return _create_delivery_load(spark, data_dir, out_dir).extract_features()


def csv_to_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw files and forecast each delivery's requests from its own sales history."""
    return forecast_deliveries(_create_delivery_load(spark, data_dir, out_dir))


def _create_delivery_load(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DeliveryLoad:
    return DeliveryLoad(
        read_table(spark, data_dir, "csv_lines"), output_folder(spark, out_dir)
    )


def _ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, layout: Layout
) -> DataFrame:
    parsed_df, rejected_df = _create_delivery_load(spark, data_dir, out_dir).ingest(
        layout
    )
    valid_df = parsed_df.select(
        "line_id", "delivery_id", lit(True).alias("accepted"), *layout.names
    )
    invalid_df = rejected_df.select(
        "line_id", "delivery_id", lit(False).alias("accepted")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)
