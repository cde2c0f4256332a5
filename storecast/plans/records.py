"""Queries over the trials, leaderboards and loss logs of previous searches and training runs."""

from pyspark.sql import DataFrame, SparkSession

from storecast.jobs.records import export_trial_logs, merge_leaderboards
from storecast.selection.checkpoints import choose_checkpoints
from storecast.selection.leaderboards import (
    select_best_entries,
    explode_extended_leaderboards,
    find_pending_families,
)
from storecast.selection.trials import select_best_trials
from storecast.sources.scratch import output_folder
from storecast.sources.tables import read_table, read_tables


def trial_log_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export trials to per-model JSON logs and read them back with typed hyperparameters."""
    trials = read_table(spark, data_dir, "search_trials")
    return export_trial_logs(trials, output_folder(spark, out_dir))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial per search run and model, breaking ties by latest trial."""
    return select_best_trials(read_table(spark, data_dir, "search_trials"))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model on each saved leaderboard, breaking ties by first entry."""
    return select_best_entries(read_table(spark, data_dir, "leaderboard_files"))


def pending_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model families still pending in each interrupted search."""
    return find_pending_families(
        *read_tables(spark, data_dir, "leaderboard_files", "search_trials")
    )


def leaderboard_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the best trials of missing models into each leaderboard. Returns one row per entry."""
    leaderboards, trials = read_tables(
        spark, data_dir, "leaderboard_files", "search_trials"
    )
    return explode_extended_leaderboards(
        merge_leaderboards(leaderboards, trials, output_folder(spark, out_dir))
    )


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's best checkpoint and early stopping step (patience of 2)."""
    return choose_checkpoints(read_table(spark, data_dir, "training_losses"))
