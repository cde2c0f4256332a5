"""Model checkpoint selection from the loss logs of past training runs."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    lit,
    min_by,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from storecast.functions.missing import finite_or_null

STEPS_PER_CHUNK = 65_536


def choose_checkpoints(losses: DataFrame) -> DataFrame:
    """Return each training run's best checkpoint and early stopping step (patience of 2).

    A validation step is an improvement if its loss is finite and no greater than any earlier loss.
    Windows are partitioned into chunks of steps, each seeded with aggregates of the preceding
    chunks, so that no task has to hold an entire training run, regardless of its length.
    """
    val_losses = (
        losses.filter(col("val_loss").isNotNull())
        .select(
            "fit_id",
            floor(col("step_no") / STEPS_PER_CHUNK).alias("stretch"),
            "step_no",
            coalesce(finite_or_null("val_loss"), lit(math.inf)).alias("loss"),
        )
        .distinct()
    )
    # The maximum sort key selects the lowest finite loss, breaking ties by latest step.
    sort_key = when(
        col("loss") < math.inf, struct((-col("loss")).alias("merit"), "step_no")
    )
    chunk_stats = val_losses.groupBy("fit_id", "stretch").agg(
        F.max(sort_key).alias("best"), F.max("step_no").alias("last_step")
    )
    fit_window = Window.partitionBy("fit_id").orderBy("stretch")
    prior_chunk_stats = chunk_stats.select(
        "fit_id",
        "stretch",
        F.max("best")
        .over(fit_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("seed_best"),
        lag("last_step").over(fit_window).alias("seed_step"),
    )

    chunk_window = Window.partitionBy("fit_id", "stretch").orderBy("step_no")
    prior_best_in_chunk = F.max(sort_key).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_best_df = val_losses.join(
        prior_chunk_stats, ["fit_id", "stretch"]
    ).withColumns(
        {
            "best_before": greatest("seed_best", prior_best_in_chunk),
            "previous_step": coalesce(lag("step_no").over(chunk_window), "seed_step"),
        }
    )
    not_improved = ~greatest(sort_key, "best_before").step_no.eqNullSafe(col("step_no"))
    previous_not_improved = ~col("previous_step").eqNullSafe(col("best_before.step_no"))
    early_stop_step = when(not_improved & previous_not_improved, col("step_no"))
    fit_stats = running_best_df.groupBy("fit_id").agg(
        count("*").alias("n_validations"),
        F.max(sort_key).alias("best"),
        F.min(early_stop_step).alias("stop_step"),
        min_by("best_before.step_no", early_stop_step).alias("best_at_stop"),
    )
    all_fit_ids = losses.select("fit_id").distinct()
    return all_fit_ids.join(fit_stats, "fit_id", "left").select(
        "fit_id",
        zeroifnull("n_validations").alias("n_validations"),
        col("best.step_no").alias("best_step"),
        (-col("best.merit")).alias("best_loss"),
        "stop_step",
        nvl2("stop_step", "best_at_stop", "best.step_no").alias("kept_step"),
    )
