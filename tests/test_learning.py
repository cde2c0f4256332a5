"""Numerical tests of model training and inference against brute-force references."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from storecast.forecasters import (
    Linear,
    TrainingSet,
)
from storecast.forecasters.blocks import MERGE_FAN_IN, Blocks
from storecast.forecasters.effects import additive_effects, multiplicative_effects
from storecast.forecasters.terms import FEATURES
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.splits import hold_out_latest
from storecast.plans.forecasts import saved_model_forecast, saved_model_scores
from storecast.sources.stored import StoredTable
from storecast.sources.tables import read_table, read_tables
from tests.support import values


@pytest.fixture(scope="module")
def split(spark, odd_dir):
    return hold_out_latest(read_table(spark, odd_dir, "store_days"))


@pytest.fixture(scope="module")
def training(spark, odd_dir, split):
    return TrainingSet(split[0], read_table(spark, odd_dir, "stores"))


@pytest.fixture(scope="module")
def block(training):
    pdf = training.features.orderBy("row_id").toPandas()
    return {name: pdf[name].to_numpy(float) for name in ("sales", *FEATURES)}


def collect_predictions(model, df) -> np.ndarray:
    return model.transform(df).orderBy("row_id").toPandas().prediction.to_numpy()


def relative_errors(prediction, sales) -> np.ndarray:
    return np.asarray((prediction - sales + 1) / (sales + 1))


def solve_relative_least_squares(design, sales) -> np.ndarray:
    sales = np.asarray(sales, float)
    return np.linalg.lstsq(
        design / (sales + 1)[:, None], (sales - 1) / (sales + 1), rcond=1e-11
    )[0]


def test_sums_are_merged_over_many_partitions(spark):
    df = spark.range(1000, numPartitions=MERGE_FAN_IN + 3).where("id > 100")
    total = Blocks.scan(df, ["id"]).total(
        lambda x: np.array([x["id"].sum(), len(x["id"])])
    )
    assert list(total) == [sum(range(101, 1000)), 899]


def test_unpersisted_blocks_are_recomputed_deterministically(spark):
    df = spark.range(50_000).selectExpr("id as row_id", "id % 97 as x").repartition(5)

    def compute_checksum(block):
        return np.array([block["x"] @ np.arange(len(block["x"]))])

    with Blocks.deal(df, ["x"], n_shards=3) as blocks:
        original_checksum = blocks.total(compute_checksum)
        blocks.frame.unpersist(blocking=True)
        assert blocks.total(compute_checksum) == original_checksum


def test_linear_model_minimizes_percentage_error(training, block):
    baseline = np.exp(block["store_level"] + block["usual_effect"])[:, None]
    design = np.hstack(
        [baseline**0, baseline, baseline * training.profiles.scales.terms(block)]
    )
    expected = design @ solve_relative_least_squares(design, block["sales"])
    np.testing.assert_allclose(
        collect_predictions(Linear().fit(training), training.rows), expected, rtol=1e-6
    )


def test_each_row_is_assigned_to_exactly_one_portion(spark):
    def count_row_ids(block):
        return np.bincount(block["row_id"].astype(int), minlength=900)

    with Blocks.deal(
        spark.range(900).toDF("row_id"), ["row_id"], 2, n_portions=3
    ) as blocks:
        counts = np.array([blocks.portion(i).total(count_row_ids) for i in range(3)])
    assert (counts.sum(axis=0) == 1).all() and (
        abs(counts.sum(axis=1) - 300) < 45
    ).all()


@pytest.mark.parametrize("condition", ["true", "store = 1 and day_of_week in (2, 3)"])
def test_effects_match_minimum_norm_least_squares_solution(spark, odd_dir, condition):
    df = filter_trading_rows(read_table(spark, odd_dir, "store_days")).where(condition)
    pdf = df.toPandas()
    terms = pdf.assign(
        intercept=1,
        base=1,
        store_mean=pdf.groupby("store").sales.transform("mean"),
        state_holiday=pdf.state_holiday.isin(["a", "b", "c"]),
        **{f"weekday_{weekday}": pdf.day_of_week == weekday for weekday in range(2, 8)},
    )

    weights = additive_effects(df).toPandas()
    design = terms[weights.term].to_numpy(float)
    expected = solve_relative_least_squares(design, terms.sales)
    np.testing.assert_allclose(weights.weight, expected, rtol=1e-6, atol=1e-8)
    errors = relative_errors(design @ expected, terms.sales)
    np.testing.assert_allclose(weights.loss, math.sqrt(np.mean(errors**2)))

    factors = multiplicative_effects(df).toPandas()
    design = terms[factors.term].to_numpy(float)
    log_factors = np.zeros(len(factors))
    for _ in range(50):
        prediction = terms.store_mean * np.exp(design @ log_factors)
        errors = relative_errors(prediction, terms.sales)
        jacobian = design * (prediction / (terms.sales + 1)).to_numpy()[:, None]
        log_factors -= np.linalg.lstsq(jacobian, errors, rcond=1e-11)[0]
    np.testing.assert_allclose(factors.factor, np.exp(log_factors), rtol=1e-8)
    np.testing.assert_allclose(factors.loss, math.sqrt(np.mean(errors**2)))


def reference_saved_model_outputs(df, stores, models) -> pd.DataFrame:
    """Compute reference predictions by applying the two valid saved models row by row."""
    stores = stores.toPandas()
    stores = stores.fillna(
        {"competition_distance": stores.competition_distance.median()}
    )
    stores = stores[
        stores.store_type.isin(list("abcd")) & stores.assortment.isin(list("abc"))
    ]
    outputs = []
    for model in models.where("model_id <= 2").collect():
        for row in df.toPandas().merge(stores, on="store").to_dict("records"):
            date = row["sale_date"]
            activations = [
                *(row["day_of_week"], row["promo"]),
                {"a": 0, "b": 1, "c": 2}.get(row["state_holiday"], 3),
                *(
                    row["school_holiday"],
                    date.year,
                    date.month,
                    date.day,
                    date.isocalendar().week,
                ),
                *("abcd".index(row["store_type"]), "abc".index(row["assortment"])),
                *(row["competition_distance"], row["promo2"]),
            ]
            for layer in model.layers:
                output = np.dot(activations, layer.weights) + layer.biases
                activations = np.maximum(output, 0)
            outputs.append(row | {"model_id": model.model_id, "raw": output[0]})
    return pd.DataFrame(outputs)


def test_saved_model_forecasts_match_reference(spark, odd_dir, out_dir, caplog):
    expected = reference_saved_model_outputs(
        *read_tables(spark, odd_dir, "future_days", "stores", "saved_models")
    )
    sort_keys = ["model_id", "forecast_id"]
    expected = expected.sort_values(sort_keys)
    actual = (
        saved_model_forecast(spark, odd_dir, out_dir).toPandas().sort_values(sort_keys)
    )
    np.testing.assert_allclose(actual.raw_prediction, expected.raw)
    np.testing.assert_allclose(
        actual.prediction, expected.raw * (expected.is_open != 0)
    )
    assert caplog.text.count("skipped model") == 7 and "closed stores" in caplog.text
    quarantine_df = StoredTable(spark, f"{out_dir}/requests_quarantine").read()
    assert set(values(quarantine_df, "store")) == {3, 4, 50, 1234}


def test_saved_models_are_scored_per_store(spark, odd_dir):
    history, stores, models = read_tables(
        spark, odd_dir, "store_days", "stores", "saved_models"
    )
    pdf = reference_saved_model_outputs(filter_trading_rows(history), stores, models)
    pdf["square"] = ((pdf.raw - pdf.sales + 0.1) / (pdf.sales + 0.1)) ** 2
    expected = pdf.groupby(["model_id", "store"])
    actual = (
        saved_model_scores(spark, odd_dir).toPandas().sort_values(["model_id", "store"])
    )
    assert list(actual.n_rows) == list(expected.size())
    np.testing.assert_allclose(actual.mean_prediction, expected.raw.mean())
    np.testing.assert_allclose(actual.rmspe, expected.square.mean() ** 0.5)
