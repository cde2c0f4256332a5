"""Queries that clean, filter and validate the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from storecast.functions.calendar import calendar_parts
from storecast.operators.cleaning import (
    build_development_set,
    collect_distinct_dates,
    encode_stores,
    is_closed,
    filter_by_dates,
    filter_trading_rows,
    with_day_index,
)
from storecast.operators.imputation import (
    compute_competitor_fill_values,
    fill_competitor,
    with_competitor,
)
from storecast.operators.skew import attach
from storecast.operators.validation import find_missing_values, validate_inputs
from storecast.sources.tables import read_table, read_tables


def clean_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop closed days and days without sales, and add date parts and a day index."""
    trading_df = filter_trading_rows(read_table(spark, data_dir, "store_days"))
    sales_df = trading_df.select("row_id", "store", "sale_date", "sales", "customers")
    return with_day_index(sales_df.withColumns(calendar_parts()))


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categorical store attributes and impute missing distances with the median."""
    return encode_stores(read_table(spark, data_dir, "stores"))


def toy_store_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a two-store development set, with missing distances imputed from all stores."""
    history_df, stores_df = read_tables(spark, data_dir, "store_days", "stores")
    return build_development_set(filter_trading_rows(history_df), stores_df).select(
        "row_id",
        "store",
        "sale_date",
        "sales",
        log("sales").alias("log_sales"),
        "store_type",
        "assortment",
        "competition_distance",
    )


def sales_on_dates(spark: SparkSession, data_dir: str, stride: int = 7) -> DataFrame:
    """Return all stores' sales on every `stride`-th date that has data, with the date's index."""
    trading_df = filter_trading_rows(read_table(spark, data_dir, "store_days"))
    date_index = (col("list_place") * stride).alias("date_no")
    sampled_df = filter_by_dates(
        trading_df, collect_distinct_dates(trading_df)[::stride]
    )
    return sampled_df.select("row_id", "store", "sale_date", date_index, "sales")


def rows_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that are missing a required value or store attribute."""
    history_df, stores_df = read_tables(spark, data_dir, "store_days", "stores")
    attributes_df = stores_df.select("store", "store_type", "competition_distance")
    incomplete_df = find_missing_values(attach(history_df, attributes_df, ["store"]))
    return incomplete_df.select(
        "row_id", "store", "sale_date", "n_missing", "missing_columns"
    )


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input before training, reporting missing and invalid counts and pass/fail."""
    history_df, stores_df = read_tables(spark, data_dir, "store_days", "stores")
    candidates_df = history_df.filter(~is_closed() & ~col("sales").eqNullSafe(0))
    store_cols = ("promo2", "store_type", "assortment", "competition_distance")
    return validate_inputs(
        attach(candidates_df, stores_df.select("store", *store_cols), ["store"])
    )


def impute_max_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's competitor distance and age under both max and mean imputation."""
    history_df, stores_df = read_tables(spark, data_dir, "store_days", "stores")
    joined_df = with_competitor(history_df, stores_df)
    imputed_df = fill_competitor(
        joined_df, compute_competitor_fill_values(joined_df, stores_df)
    )
    return imputed_df.select(
        "row_id",
        "distance_max",
        "distance_mean",
        "age_max",
        col("age_mean").cast("double"),
    )
