"""Deduplication, ranking and JSON serialization of logged hyperparameter search trials."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    from_json,
    max_by,
    schema_of_variant,
    struct,
    variant_get,
    when,
)

from storecast.functions.json_text import (
    compact_object,
    is_flat_json_object,
    json_with_member,
)
from storecast.functions.missing import finite_or_null, is_finite

TRIAL_KEY = ("run_id", "model", "trial_no")
LOG_SCHEMA = "run_id bigint, model string, trial_no int, score double, params variant"


def deduplicate_trials(trials: DataFrame) -> DataFrame:
    """Deduplicate trials. Rows sharing a key are exact duplicates, combined before the shuffle."""
    return trials.select(*TRIAL_KEY, "params", "score").distinct()


def min_by_score(*tie_breakers: str) -> Column:
    """Aggregate to the trial with the lowest finite score, then the highest `tie_breakers`."""
    sort_key = when(is_finite("score"), struct(-col("score"), *tie_breakers))
    return max_by(struct("run_id", "trial_no", "params", "score"), sort_key)


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Return trial and failure counts and the best trial (latest on ties) per run and model."""
    return (
        deduplicate_trials(trials)
        .groupBy("run_id", "model")
        .agg(
            count("*").alias("n_trials"),
            count_if(~is_finite("score")).alias("n_failed"),
            min_by_score("trial_no").alias("best"),
        )
        .select("*", "best.trial_no", "best.params", "best.score")
        .drop("best")
    )


def with_log_lines(trials: DataFrame) -> DataFrame:
    """Deduplicate trials and add a JSON `line` that preserves the hyperparameters' JSON types."""
    fields = struct(*TRIAL_KEY, finite_or_null("score").alias("score"))

    def serialize_trials(condition: Column, params: Column) -> DataFrame:
        line = json_with_member(fields, "params", params)
        return deduplicate_trials(trials.filter(condition)).withColumn("line", line)

    is_flat = is_flat_json_object("params")
    return serialize_trials(is_flat, col("params")).union(
        serialize_trials(~is_flat, compact_object("params"))
    )


def parse_log_lines(logs: DataFrame, json_col: str) -> DataFrame:
    """Parse trial logs into one typed column per hyperparameter, null if missing or wrongly typed."""

    def extract_param(name: str, type_pattern: str, sql_type: str) -> Column:
        value = variant_get("params", f"$.{name}", "variant")
        return when(
            schema_of_variant(value).rlike(rf"\A({type_pattern})"),
            value.try_cast(sql_type),
        )

    def extract_numeric_param(name: str) -> Column:
        return extract_param(name, "BIGINT|DECIMAL|DOUBLE", "double").alias(name)

    layer_widths = col("widths")
    return (
        logs.select(from_json(json_col, LOG_SCHEMA).alias("trial"))
        .select("trial.*")
        .withColumn(
            "widths",
            extract_param("hidden_features", "ARRAY<(BIGINT|VOID)>", "array<int>"),
        )
        .select(
            *TRIAL_KEY,
            "score",
            extract_numeric_param("epsilon"),
            extract_numeric_param("gamma"),
            extract_param("gamma", "STRING", "string")
            .eqNullSafe("auto")
            .alias("gamma_auto"),
            extract_numeric_param("learning_rate"),
            extract_param("max_depth", "BIGINT", "int").alias("max_depth"),
            extract_numeric_param("reg_alpha"),
            when(array_compact(layer_widths) == layer_widths, layer_widths).alias(
                "hidden_features"
            ),
            extract_param("predict_logs", "BOOLEAN", "boolean").alias("predict_logs"),
        )
    )
