"""Queries for holdout evaluation and model selection."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from storecast.forecasters import (
    FORECASTERS,
    BoostedTrees,
    Forecaster,
    SupportVector,
    TrainingSet,
    WeekdayMean,
    WeekMean,
)
from storecast.jobs.forecasts import write_submission
from storecast.jobs.selection import ModelSelection, load_selected
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.error_reports import store_errors
from storecast.operators.splits import hold_out_latest, get_latest_date
from storecast.selection.comparisons import (
    choose_baselines,
    compare_fills,
    compare_forecasters,
)
from storecast.selection.evaluation import (
    backtest,
    cross_validate,
    estimate_batch_score,
    score_picked_splits,
)
from storecast.selection.search import best_of, draw_settings
from storecast.sources.scratch import checkpoint, output_folder
from storecast.sources.tables import read_table, read_tables, create_small_dataframe

BASELINES = (WeekdayMean(), WeekMean())


def _read_baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    trading_df = filter_trading_rows(read_table(spark, data_dir, "store_days"))
    return trading_df.select(
        "row_id", "store", "sale_date", "day_of_week", "is_open", "sales"
    )


def _create_model_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ModelSelection:
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    # No default model family uses `customers`; drop it to avoid shuffling and storing it in batches.
    return ModelSelection(
        history.drop("customers"), stores, output_folder(spark, out_dir)
    )


def batch_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the weekday baseline on each user-defined split, both by batch and pooled."""
    split_picks = read_table(spark, data_dir, "split_picks")
    return score_picked_splits(
        WeekdayMean(), _read_baseline_rows(spark, data_dir), split_picks
    )


def sampled_score_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekday baseline's mean batch score from 1,000 randomly sampled batches."""
    trading_df = _read_baseline_rows(spark, data_dir)
    return estimate_batch_score(
        WeekdayMean(fallback=False).fit(TrainingSet(trading_df)), trading_df
    )


def cross_validate_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six-fold cross-validation of the weekday baseline on the full history."""
    fold_scores = cross_validate([WeekdayMean()], _read_baseline_rows(spark, data_dir))
    return fold_scores.drop("trial_no").withColumnsRenamed(
        {"score": "rmspe", "mean_score": "mean_rmspe"}
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, forecasters: Sequence[Forecaster] = BASELINES
) -> DataFrame:
    """Backtest each forecaster at six rolling cutoffs with a six-week horizon."""
    history = read_table(spark, data_dir, "store_days")
    stores = None if forecasters is BASELINES else read_table(spark, data_dir, "stores")
    scores = backtest(
        forecasters, filter_trading_rows(history), get_latest_date(history), stores
    )
    return scores.withColumnRenamed("score", "rmspe")


def naive_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best baseline for each store, evaluated on the latest six weeks."""
    return choose_baselines(*hold_out_latest(read_table(spark, data_dir, "store_days")))


def imputation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputation strategies for competitor distance and age by linear forecast error."""
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    return compare_fills(*hold_out_latest(history), stores)


def forecaster_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every model family with default hyperparameters on the same latest six weeks."""
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    train_df, test_df = hold_out_latest(history)
    forecasters = [forecaster_cls() for forecaster_cls in FORECASTERS.values()]
    return compare_forecasters(forecasters, TrainingSet(train_df, stores), test_df)


def random_search_svr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a ten-trial random search over SVR epsilon and gamma, scored by batch."""
    selection = _create_model_selection(spark, data_dir, out_dir)
    trials = selection.search(SupportVector)
    n_batches = selection.count_test_batches()
    best_trial = best_of(trials)
    rows = []
    for trial in trials:
        epsilon = trial.params["epsilon"]
        gamma = str(trial.params["gamma"])
        rows.append(
            (
                trial.trial_no,
                epsilon,
                gamma,
                n_batches,
                trial.score,
                trial is best_trial,
            )
        )
    schema = """trial_no int, epsilon int, gamma string, n_test_batches bigint, score double,
        is_best boolean"""
    return create_small_dataframe(spark, rows, schema)


def cross_validated_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ten-trial random search for boosted trees with six-fold cross-validation."""
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    param_sets = draw_settings(BoostedTrees)
    candidates = [BoostedTrees(**params) for params in param_sets]
    trading_df = filter_trading_rows(history).drop("received_at")
    fold_scores = checkpoint(cross_validate(candidates, trading_df, stores))
    # Round so that trials with identical trees tie regardless of floating-point summation order.
    sort_key = struct(F.round("mean_score", 12), -col("trial_no"))
    best_trial_no = fold_scores.agg(min_by("trial_no", sort_key)).scalar()
    params_json = lit([json.dumps(params) for params in param_sets])[
        col("trial_no") - 1
    ]
    return fold_scores.select(
        "trial_no",
        "fold_no",
        params_json.alias("params"),
        "n_test",
        F.round("score", 12).alias("rmspe"),
        (col("trial_no") == best_trial_no).alias("is_best"),
    )


def model_selection_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune all five model families from scratch, ignoring saved results. Returns all trials."""
    selection = _create_model_selection(spark, data_dir, out_dir)
    selection.run(resume=False)
    return selection.trials()


def model_selection_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the families missing from the leaderboard in `out_dir`. Returns the leaderboard."""
    selection = _create_model_selection(spark, data_dir, out_dir)
    searched_families = selection.run(resume=True)
    origin = (
        when(col("model").isin(searched_families), "fresh")
        .otherwise("saved")
        .alias("origin")
    )
    return selection.standings().select(
        "model", "model_order", origin, "score", "is_winner"
    )


def train_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit and save the best model on the leaderboard in `out_dir`. Returns its predictions."""
    predictions = _create_model_selection(spark, data_dir, out_dir).refit_winner()
    return predictions.select(
        "row_id", "store", "batch_no", "sales", "model", "side", "prediction"
    )


def winning_expert_group(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fit the best model per store and add the expert group to the leaderboard in `out_dir`."""
    predictions = _create_model_selection(spark, data_dir, out_dir).add_expert_group()
    base_cols = ("row_id", "store", "batch_no", "sales", "model", "side", "own_model")
    return predictions.select(*base_cols, "prediction", "group_score")


def best_model_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Forecast all requests with the best model saved in `out_dir` and write the submission there.

    Does not train a model or read the sales history.
    """
    model = load_selected(spark, f"{out_dir}/best_model")
    forecasts = write_submission(
        model, read_table(spark, data_dir, "future_days"), out_dir
    )
    family_col = lit(model.family).alias("model")
    return forecasts.select(
        "forecast_id", "store", "sale_date", family_col, "prediction"
    )


def best_model_scores(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Evaluate the best model saved in `out_dir` per store on any history, without refitting."""
    model = load_selected(spark, f"{out_dir}/best_model")
    history, stores = read_tables(spark, data_dir, "store_days", "stores")
    errors = store_errors(model.transform(filter_trading_rows(history)), stores)
    return errors.withColumn("model", lit(model.family))
