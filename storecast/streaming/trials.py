"""An all-time leaderboard updated incrementally from the stream of search trials."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from storecast.selection.trials import TRIAL_KEY, min_by_score
from storecast.streaming.sinks import LiveTable, Sink


def maintain_leaderboard(trials: DataFrame, sink: Sink) -> LiveTable:
    """Maintain each model's trial count and best trial, preferring the latest on a tie.

    Duplicates can arrive at any time, so the deduplication state retains every trial key. On a
    cluster, use the RocksDB state store.
    """
    best_trial = min_by_score("finished_at", "run_id", "trial_no")
    leaderboard = (
        trials.dropDuplicates(list(TRIAL_KEY))
        .groupBy("model")
        .agg(count("*").alias("n_trials"), best_trial.alias("best"))
        .select("model", "n_trials", "best.*")
    )
    return sink.mirror(leaderboard, ["model"])
