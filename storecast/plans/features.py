"""Queries that derive model features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from storecast.forecasters.seasonal import Season, SeasonalMeans, attach_means
from storecast.functions.calendar import period_key
from storecast.jobs.features import write_feature_table, write_features_by_store
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.features import (
    STORE_MONTH,
    compute_monthly_means,
    build_wide_features,
)
from storecast.operators.series import with_lagged_sales
from storecast.operators.store_clocks import (
    with_competition_open_days,
    with_promo2_since_days,
    with_promo_restart_days,
)
from storecast.session import run_concurrently
from storecast.sources.scratch import output_folder
from storecast.sources.tables import read_table, read_tables


def build_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, join and encode the history, then write the 15 features and the log-scale label."""
    history_df, stores_df = read_tables(spark, data_dir, "store_days", "stores")
    return write_feature_table(history_df, stores_df, output_folder(spark, out_dir))


def wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 29-feature set, with one-hot categories and log-transformed seasonal means."""
    history_df, stores_df = read_tables(spark, data_dir, "store_days", "stores")
    return build_wide_features(filter_trading_rows(history_df), stores_df)


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical seasonal means of sales and customers for each forecast request."""
    history_df, requests_df = read_tables(spark, data_dir, "store_days", "future_days")
    exprs_by_period = {
        "weekday": {"weekday_mean": col("sales")},
        "week": {"week_mean": col("sales")},
        "month": {
            "month_mean": col("sales"),
            "avg_log_sales": log("sales"),
            "avg_customers": col("customers"),
        },
    }
    fit_tasks = [
        partial(
            SeasonalMeans.learn, filter_trading_rows(history_df), Season(period), exprs
        )
        for period, exprs in exprs_by_period.items()
    ]
    features_df = attach_means(requests_df, run_concurrently(spark, fit_tasks))
    feature_cols = [name for exprs in exprs_by_period.values() for name in exprs]
    return features_df.select("forecast_id", "store", "sale_date", *feature_cols)


def monthly_store_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales and customers per store and month, with an unambiguous period key."""
    monthly_df = compute_monthly_means(
        filter_trading_rows(read_table(spark, data_dir, "store_days"))
    )
    mean_cols = ("avg_sales", "avg_log_sales", "avg_customers")
    return monthly_df.select(
        *STORE_MONTH, period_key().alias("period_key"), "n_rows", *mean_cols
    )


def competition_open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since the store's nearest competitor opened, for each history row."""
    df = with_competition_open_days(
        *read_tables(spark, data_dir, "store_days", "stores")
    )
    return df.select("row_id", "store", "sale_date", "opened_on", "open_days")


def promo2_since_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since the store joined Promo2, for each history row."""
    df = with_promo2_since_days(*read_tables(spark, data_dir, "store_days", "stores"))
    return df.select("row_id", "store", "sale_date", "joined_on", "since_days")


def days_since_promo_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since the store's latest Promo2 restart, for each history row."""
    df = with_promo_restart_days(*read_tables(spark, data_dir, "store_days", "stores"))
    return df.select("row_id", "store", "sale_date", "restarted_on", "since_days")


def lag_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading row with its store's sales on the seven preceding calendar days."""
    trading_df = filter_trading_rows(read_table(spark, data_dir, "store_days"))
    columns = ["row_id", "store", "sale_date", "sales"]
    lagged_df = with_lagged_sales(trading_df.select(columns))
    return lagged_df.select(*columns, lagged_df.colRegex("`lag_.*`"))


def stored_series_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write features bucketed by store, then derive series positions, steps and lags from them.

    Window functions for non-skewed stores run directly on the buckets, without a shuffle.
    """
    history_df, stores_df = read_tables(spark, data_dir, "store_days", "stores")
    bucketed_series = write_features_by_store(
        history_df, stores_df, output_folder(spark, out_dir)
    )
    series = bucketed_series.numbered().with_steps().with_lags([1, 7, 364])
    derived_cols = (
        "series_pos",
        "days_since_start",
        "step_days",
        "lag_1",
        "lag_7",
        "lag_364",
    )
    return series.rows().select(
        "row_id", "store", "sale_date", "avg_log_sales", *derived_cols
    )
