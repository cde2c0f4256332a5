"""Tests for the built-in model training queries, using holdout accuracy on the sample tables."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from storecast.forecasters import FORECASTERS, Linear
from storecast.jobs.forecasts import forecast_unseen_stores
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.splits import hold_out_latest
from storecast.plans import forecasts, selection
from storecast.sources.tables import read_table, read_tables
from tests.support import reference_rmspe


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return read_table(spark, data_dir, "store_days")


@pytest.fixture(scope="module")
def rows(history):
    return filter_trading_rows(history).toPandas()


@pytest.fixture(scope="module")
def requests(spark, data_dir):
    return read_table(spark, data_dir, "future_days").toPandas()


@pytest.fixture(scope="module")
def held_out(history):
    """Return the holdout set (the latest six weeks) with each store's mean training sales."""
    train_pdf, test_pdf = (split_df.toPandas() for split_df in hold_out_latest(history))
    store_means = test_pdf.store.map(train_pdf.groupby("store").sales.mean())
    return test_pdf.assign(store_mean=store_means.fillna(train_pdf.sales.mean()))


@pytest.fixture(scope="module")
def store_mean_error(held_out):
    return reference_rmspe(held_out.store_mean, held_out.sales)


@pytest.mark.parametrize(
    "query",
    [
        forecasts.linear_forecast,
        forecasts.log_linear_forecast,
        forecasts.network_forecast,
        forecasts.svr_forecast,
        forecasts.boosted_trees_forecast,
        forecasts.spark_ml_trees_forecast,
        forecasts.per_store_expert_forecast,
        forecasts.recursive_lag_forecast,
    ],
)
def test_holdout_forecast_beats_store_mean_baseline(
    spark, data_dir, held_out, store_mean_error, query
):
    result = query(spark, data_dir).toPandas()
    assert sorted(result.row_id) == sorted(held_out.row_id)
    assert reference_rmspe(result.prediction, result.sales) < store_mean_error


def test_future_forecasts_are_close_to_comparable_day_means(
    spark, data_dir, rows, requests
):
    result = (
        forecasts.forecast_future_trained(spark, data_dir).toPandas().merge(requests)
    )
    assert (
        len(result) == len(requests)
        and (result.prediction[result.is_open == 0] == 0).all()
    )
    historical_means = rows.groupby(
        ["store", "day_of_week", "promo"], as_index=False
    ).sales.mean()
    joined = result[result.is_open != 0].merge(historical_means)
    assert ((joined.prediction / joined.sales - 1).abs() <= 0.2).mean() >= 0.8


def test_loaded_model_matches_trained_model_predictions(
    spark, data_dir, rows, requests
):
    result = forecasts.load_or_train_model(spark, data_dir).toPandas().merge(requests)
    assert sorted(result.model) == sorted(["linear", "network"] * len(requests))
    np.testing.assert_allclose(result.loaded_prediction, result.trained_prediction)
    joined = result[result.is_open != 0].merge(
        rows.groupby("store", as_index=False).sales.mean()
    )
    is_plausible = (joined.loaded_prediction / joined.sales).between(0.5, 2)
    assert is_plausible.groupby(joined.model).mean().min() >= 0.9


def test_all_imputation_strategies_are_evaluated(
    spark, data_dir, held_out, store_mean_error
):
    result = selection.imputation_comparison(spark, data_dir).toPandas()
    distances = read_table(spark, data_dir, "stores").toPandas().competition_distance
    assert len(result.groupby(["distance_fill", "age_fill"])) == 4
    np.testing.assert_allclose(
        result.distance_value, result.distance_fill.map(distances.agg)
    )
    assert (result.n_test == len(held_out)).all() and (
        result.rmspe < store_mean_error
    ).all()
    assert list(result.rmspe[result.is_best]) == [result.rmspe.min()]


def test_all_trained_model_families_beat_naive_baselines(spark, data_dir, held_out):
    result = selection.forecaster_comparison(spark, data_dir).toPandas()
    is_naive = result.model.str.startswith("naive")
    assert (
        sorted(result.model) == sorted(FORECASTERS)
        and (result.n_test == len(held_out)).all()
    )
    assert result.rmspe[~is_naive].max() < result.rmspe[is_naive].min()


def test_svr_random_search_evaluates_ten_configurations(
    spark, data_dir, rows, store_mean_error
):
    trials = selection.random_search_svr(spark, data_dir).toPandas()
    n_batches = (rows.groupby("store").size() // 50).sum()
    assert len(trials.groupby(["epsilon", "gamma"])) == 10
    assert (trials.n_test_batches == n_batches - n_batches * 7 // 10).all()
    assert list(trials.score[trials.is_best]) == [trials.score.min()]
    assert trials.score.min() < store_mean_error


def test_tree_search_evaluates_every_row_once_per_trial(
    spark, data_dir, rows, store_mean_error
):
    folds = selection.cross_validated_tree_search(spark, data_dir).toPandas()
    trials = folds.groupby(["trial_no", "is_best"]).agg(
        {"n_test": "sum", "rmspe": "mean"}
    )
    assert (
        len(folds) == 60
        and folds.params.nunique() == 10
        and (trials.n_test == len(rows)).all()
    )
    assert list(trials.query("is_best").rmspe) == pytest.approx([trials.rmspe.min()])
    assert trials.rmspe.min() < store_mean_error


def test_model_selection_finds_family_that_beats_baseline(spark, data_dir):
    trials = selection.model_selection_run(spark, data_dir).toPandas()
    families = trials.groupby("model_order")
    assert list(families.size()) == list(families.params.nunique()) == [10, 1, 10, 1, 2]
    assert sorted(trials.score[trials.best_of_model]) == sorted(families.score.min())
    [best_trial] = trials[trials.is_winner].itertuples()
    assert (
        best_trial.score == trials.score.min() and best_trial.model != "naive_weekday"
    )
    assert isinstance(json.loads(best_trial.params), dict)


def test_unseen_stores_are_forecast_without_target_leakage(spark, data_dir):
    larger_data_dir = str(Path(data_dir).with_name("sf0.01"))
    result = (
        forecasts.unseen_store_forecast(spark, larger_data_dir)
        .toPandas()
        .sort_values("row_id")
    )
    history, stores = read_tables(spark, larger_data_dir, "store_days", "stores")
    store_ids = sorted(stores.toPandas().store)
    is_train = col("store").isin(store_ids[: len(store_ids) * 3 // 5])
    assert set(result.store) <= set(
        store_ids[len(store_ids) * 3 // 5 + len(store_ids) // 5 :]
    )

    mean = filter_trading_rows(history).where(is_train).agg(avg("sales")).first()[0]
    assert reference_rmspe(result.prediction, result.sales) < reference_rmspe(
        mean, result.sales
    )
    normalized = result.groupby("store")[["prediction", "sales"]].transform(
        lambda x: x / x.mean()
    )
    assert normalized.prediction.corr(normalized.sales) > 0.5

    perturbed_df = history.withColumn(
        "sales", col("sales") * when(is_train, 1).otherwise(3)
    )
    perturbed_result = forecast_unseen_stores(Linear(), perturbed_df, stores).toPandas()
    np.testing.assert_allclose(
        perturbed_result.sort_values("row_id").prediction, result.prediction
    )
