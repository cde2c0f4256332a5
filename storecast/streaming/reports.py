"""Tables updated incrementally from the stream of store reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
)

from storecast.forecasters import Model
from storecast.functions.calendar import is_late_arrival, calendar_parts
from storecast.functions.errors import relative_error
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.skew import attach
from storecast.streaming.sinks import LiveTable, Sink

VERSIONED_COLUMNS = ("received_at", "row_id", "sales", "customers", "is_open", "promo")


def _pooled_mean(mean: Column, count_column: str = "n_rows") -> Column:
    """Combine per-group means into an overall mean, weighted by row count."""
    return try_divide(
        F.sum(mean.cast("double") * col(count_column)), F.sum(count_column)
    )


def maintain_daily_profile(reports: DataFrame, sink: Sink) -> LiveTable:
    """Maintain the daily row count, late-arrival count, and sales mean and standard deviation.

    The streaming state holds one row per date.
    """
    profile = (
        filter_trading_rows(reports)
        .groupBy("sale_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_late_arrival()).alias("n_late"),
            avg("sales").alias("mean_sales"),
            stddev_pop("sales").alias("std_sales"),
        )
    )
    return sink.mirror(profile, ["sale_date"])


def maintain_monthly_means(reports: DataFrame, sink: Sink) -> LiveTable:
    """Maintain the mean log sales and mean customer count per store and month."""

    def to_partial_aggregates(batch_df: DataFrame) -> DataFrame:
        return filter_trading_rows(batch_df).withColumns(
            {
                **calendar_parts(),
                "n_rows": lit(1),
                "n_customer_rows": col("customers").isNotNull().cast("int"),
                "avg_log_sales": log("sales"),
                "avg_customers": col("customers"),
            }
        )

    merge_exprs = {
        "n_rows": F.sum("n_rows"),
        "n_customer_rows": F.sum("n_customer_rows"),
        "avg_log_sales": _pooled_mean(col("avg_log_sales")),
        "avg_customers": _pooled_mean(col("avg_customers"), "n_customer_rows"),
    }
    return sink.accumulate(
        reports,
        to_partial_aggregates,
        ["sale_year", "sale_month", "store"],
        merge_exprs,
    )


def maintain_history(reports: DataFrame, sink: Sink) -> LiveTable:
    """Maintain the most recently received report and a version count per store and date."""

    def add_version_count(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("n_versions", lit(1))

    latest = F.max(struct(*VERSIONED_COLUMNS))
    merge_exprs = {name: latest[name] for name in VERSIONED_COLUMNS} | {
        "n_versions": F.sum("n_versions")
    }
    return sink.accumulate(
        reports, add_version_count, ["sale_date", "store"], merge_exprs
    )


def monitor_errors(
    reports: DataFrame, model: Model, stores: DataFrame, sink: Sink
) -> LiveTable:
    """Track a frozen model's error on reported trading rows, per date and store type."""

    def compute_errors(batch_df: DataFrame) -> DataFrame:
        enriched_df = attach(
            filter_trading_rows(batch_df),
            stores.select("store", "store_type"),
            ["store"],
        )
        return model.transform(
            enriched_df.fillna({"store_type": "unknown"})
        ).withColumns(
            {
                "n_rows": lit(1),
                "mean_sales": col("sales"),
                "mean_prediction": col("prediction"),
                "rmspe": relative_error(col("prediction"), col("sales")),
            }
        )

    merge_exprs = {
        "n_rows": F.sum("n_rows"),
        "mean_sales": _pooled_mean(col("mean_sales")),
        "mean_prediction": _pooled_mean(col("mean_prediction")),
        "rmspe": sqrt(_pooled_mean(col("rmspe") ** 2)),
    }
    return sink.accumulate(
        reports, compute_errors, ["sale_date", "store_type"], merge_exprs
    )
