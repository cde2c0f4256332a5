"""Parsing and merging of saved JSON leaderboards, which map models to hyperparameters and scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    inline,
    lit,
    map_contains_key,
    map_from_entries,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from storecast.functions.json_text import (
    compact_object,
    json_string,
    json_with_member,
    extract_member_numbers,
)
from storecast.selection.search import SEARCHED_FAMILIES
from storecast.selection.trials import TRIAL_KEY, select_best_trials


def with_entries(leaderboards: DataFrame) -> DataFrame:
    """Add `entries`: each model and its finite score in document order, or null if unparseable."""
    entries = extract_member_numbers("body", "score").cast(
        "array<struct<model: string, score: double>>"
    )
    return leaderboards.withColumn("entries", entries)


def select_best_entries(leaderboards: DataFrame) -> DataFrame:
    """Return each leaderboard's lowest-scoring entry, breaking ties by first entry."""
    sort_keys = transform(
        "entries",
        lambda entry, index: when(
            entry.score.isNotNull(),
            struct(entry.score.alias("score"), index, entry.model.alias("model")),
        ),
    )
    return (
        with_entries(leaderboards)
        .withColumn("best", array_min(sort_keys))
        .select(
            "run_id",
            col("entries").isNotNull().alias("readable"),
            zeroifnull(array_size("entries")).alias("n_entries"),
            "best.model",
            "best.score",
        )
    )


def find_pending_families(leaderboards: DataFrame, trials: DataFrame) -> DataFrame:
    """Return the model families missing from each run's leaderboard, with logged trial counts."""
    counts_by_family = array(
        [count_if(col("model") == family) for family in SEARCHED_FAMILIES]
    )
    trial_counts = (
        trials.select(*TRIAL_KEY)
        .distinct()
        .groupBy("run_id")
        .agg(counts_by_family.alias("logged"))
    )
    families = lit(list(SEARCHED_FAMILIES))
    model_order = array_position(families, col("model")).cast("int")
    return (
        with_entries(leaderboards)
        .select("run_id", array_except(families, "entries.model").alias("unlisted"))
        .join(trial_counts, "run_id", "full")
        .select("*", posexplode(coalesce("unlisted", families)).alias("turn", "model"))
        .select(
            "run_id",
            "model",
            model_order.alias("model_order"),
            (col("turn") == 0).alias("is_next"),
            zeroifnull(element_at("logged", model_order)).alias("n_logged_trials"),
        )
    )


def extend_leaderboards(parsed_leaderboards: DataFrame, trials: DataFrame) -> DataFrame:
    """Append the best trial of each missing model to each run's leaderboard.

    `parsed_leaderboards` holds the successfully parsed rows from `with_entries`. New entries are
    appended after the existing JSON text, which is preserved. Returns `run_id`, `body` and
    `added`, a map from each new entry's model to its trial number.
    """
    existing_models = parsed_leaderboards.select(
        "run_id", explode("entries.model").alias("model")
    )
    entry_json = json_with_member(
        struct("score"), "hyper_parameters", compact_object("params")
    )
    new_entries = (
        select_best_trials(trials)
        .join(existing_models, ["run_id", "model"], "left_anti")
        .fillna({"params": "{}"})
        .withColumn("entry", concat(json_string("model"), lit(": "), entry_json))
        .groupBy("run_id")
        .agg(
            array_join(sort_array(collect_list("entry")), ", ").alias("new_text"),
            map_from_entries(collect_list(struct("model", "trial_no"))).alias("added"),
        )
    )
    return parsed_leaderboards.join(new_entries, "run_id", "full").select(
        "run_id", coalesce(_append_members("new_text"), "body").alias("body"), "added"
    )


def _append_members(members_col: str) -> Column:
    unclosed_body = concat(regexp_replace("body", r"\}\s*\z", ""), lit(", "))
    prefix = when(array_size("entries") > 0, unclosed_body).otherwise("{")
    return concat(prefix, members_col, lit("}"))


def explode_extended_leaderboards(extended_leaderboards: DataFrame) -> DataFrame:
    """Explode extended leaderboards into one row per entry, with `origin` `saved` or `fresh`."""
    entries = with_entries(extended_leaderboards).select(
        "run_id", "added", inline("entries")
    )
    is_new = map_contains_key("added", col("model"))
    return entries.select(
        "run_id",
        "model",
        when(is_new, "fresh").otherwise("saved").alias("origin"),
        col("added")[col("model")].alias("trial_no"),
        "score",
    )
