"""Streaming queries that process all available input and return the sink table.

Rerunning a query with the same `out_dir` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from storecast.forecasters import ModelStore, TrainingSet, WeekdayMean, WeekMean
from storecast.jobs.forecasts import load_or_train
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.features import STORE_MONTH
from storecast.operators.splits import in_horizon, get_latest_date
from storecast.sources.scratch import output_folder
from storecast.sources.stored import StoredDocument
from storecast.sources.tables import read_table, read_tables, stream_table
from storecast.streaming.forecasts import stream_forecasts
from storecast.streaming.reports import (
    maintain_daily_profile,
    maintain_history,
    maintain_monthly_means,
    monitor_errors,
)
from storecast.streaming.sinks import Sink
from storecast.streaming.trials import maintain_leaderboard


def _create_sink(spark: SparkSession, out_dir: str | None, name: str) -> Sink:
    return Sink(f"{output_folder(spark, out_dir)}/{name}")


def stream_daily_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily sales profile from store reports, including late data."""
    reports = stream_table(spark, data_dir, "store_days")
    return maintain_daily_profile(
        reports, _create_sink(spark, out_dir, "live_daily_profile")
    ).drain()


def stream_monthly_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each store's monthly mean features from store reports."""
    reports = stream_table(spark, data_dir, "store_days")
    monthly_means = maintain_monthly_means(
        reports, _create_sink(spark, out_dir, "live_monthly_means")
    ).drain()
    return monthly_means.select(
        *STORE_MONTH, "n_rows", "avg_log_sales", "avg_customers"
    )


def stream_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the history by store and date, handling late, duplicate and corrected reports."""
    reports = stream_table(spark, data_dir, "store_days")
    history = maintain_history(
        reports, _create_sink(spark, out_dir, "live_history")
    ).drain()
    value_cols = ("row_id", "sales", "customers", "is_open", "promo")
    return history.select("store", "sale_date", *value_cols, "n_versions")


def stream_forecast_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each request exactly once using the week baseline fitted on the first run."""
    sink = _create_sink(spark, out_dir, "live_forecasts")
    forecaster = WeekMean()
    model_store = ModelStore(spark, f"{sink.folder}/models")
    if not (model_name := model_store.latest(forecaster.family)):
        train_df = filter_trading_rows(read_table(spark, data_dir, "store_days"))
        model_name = model_store.save(forecaster.fit(TrainingSet(train_df)))
    return stream_forecasts(
        stream_table(spark, data_dir, "future_days"), model_store, model_name, sink
    ).drain()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the daily error per store type of a weekday baseline fitted only on the first run.

    Training excludes the latest six weeks as of that run; those and all later weeks are scored.
    """
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    sink = _create_sink(spark, out_dir, "live_errors")
    training_metadata = StoredDocument(spark, f"{sink.folder}/frozen_at")
    if training_metadata.read() is None:
        last_date = get_latest_date(history)
        training_metadata.write({"last_date": last_date and last_date.isoformat()})
    is_monitored = in_horizon(training_metadata.read()["last_date"])
    model = load_or_train(
        ModelStore(spark, f"{sink.folder}/models"),
        WeekdayMean(),
        lambda: TrainingSet(filter_trading_rows(history).filter(~is_monitored)),
    )
    reports = stream_table(spark, data_dir, "store_days").filter(is_monitored)
    return monitor_errors(reports, model, stores, sink).drain()


def stream_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's best trial across all searches as new trials arrive."""
    trials = stream_table(spark, data_dir, "search_trials")
    return maintain_leaderboard(
        trials, _create_sink(spark, out_dir, "live_leaderboard")
    ).drain()
