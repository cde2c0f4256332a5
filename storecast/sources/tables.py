"""Schemas for the input tables, with batch and streaming readers for a data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "store_days": """
        row_id bigint, store bigint, day_of_week int, sale_date date, sales bigint,
        customers bigint, is_open int, promo int, state_holiday string, school_holiday int,
        received_at timestamp_ntz""",
    "stores": """
        store bigint, store_type string, assortment string, competition_distance double,
        competition_open_since_month int, competition_open_since_year int, promo2 int,
        promo2_since_week int, promo2_since_year int, promo_interval string""",
    "future_days": """
        forecast_id bigint, store bigint, day_of_week int, sale_date date, is_open int,
        promo int, state_holiday string, school_holiday int""",
    "csv_lines": """
        line_id bigint, delivery_id bigint, file_name string, line_no int, line_text string""",
    "split_picks": "split_name string, store bigint, batch_no bigint, side string",
    "search_trials": """
        run_id bigint, model string, trial_no int, params string, score double,
        finished_at timestamp_ntz""",
    "leaderboard_files": "run_id bigint, saved_at timestamp_ntz, body string",
    "training_losses": """
        fit_id bigint, step_no int, epoch_no int, train_loss double, val_loss double""",
    "saved_models": """
        model_id bigint, model string, saved_at timestamp_ntz,
        layers array<struct<weights: array<array<double>>, biases: array<double>>>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 2000
) -> DataFrame:
    """Read a table as a file stream, picking up new files as they arrive."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it doesn't require a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
