"""Jobs that rewrite the trial logs and leaderboards of past hyperparameter searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, sha1, url_encode, when

from storecast.selection.leaderboards import extend_leaderboards, with_entries
from storecast.selection.trials import parse_log_lines, with_log_lines
from storecast.session import run_concurrently
from storecast.sources.scratch import materialize
from storecast.sources.stored import StoredTable

MAX_FOLDER_NAME = 60


def export_trial_logs(trials: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the JSON Lines logs, partitioned by model, and read them back as typed rows."""
    encoded = url_encode("model")
    partition_value = when(length(encoded) <= MAX_FOLDER_NAME, encoded).otherwise(
        sha1("model")
    )
    lines = with_log_lines(trials).select(
        col("line").alias("value"), partition_value.alias("log")
    )
    log_table = StoredTable(
        trials.sparkSession,
        f"{out_dir}/trial_logs",
        partition_by=["log"],
        file_format="text",
    )
    return parse_log_lines(log_table.replace(lines), "value")


def merge_leaderboards(
    leaderboards: DataFrame, trials: DataFrame, out_dir: str
) -> DataFrame:
    """Merge the trials into each run's leaderboard and return the saved leaderboards.

    Malformed leaderboards are quarantined, and their runs start from an empty leaderboard.
    """
    spark = leaderboards.sparkSession
    parsed = materialize(with_entries(leaderboards.select("run_id", "body")))
    is_valid = col("entries").isNotNull()
    malformed = parsed.filter(~is_valid).drop("entries")
    merged = extend_leaderboards(parsed.filter(is_valid), trials)
    saved, _ = run_concurrently(
        spark,
        [
            lambda: StoredTable(spark, f"{out_dir}/leaderboards").replace(merged),
            lambda: StoredTable(spark, f"{out_dir}/leaderboards_quarantine").replace(
                malformed
            ),
        ],
    )
    return saved
