"""Tests for model evaluation and hyperparameter search, using a lightweight stub forecaster."""

import json
from dataclasses import dataclass

import pytest
from pyspark.sql.functions import avg, lit

from storecast.forecasters import Forecaster, Model
from storecast.forecasters.persistence import Persistent
from storecast.selection.checkpoints import choose_checkpoints
from storecast.sources.tables import read_table, read_tables
from tests.support import day, frame, values


@dataclass(frozen=True)
class NoInputs(Persistent):
    def attach(self, df):
        return df


@dataclass(frozen=True, eq=False)
class ConstantModel(Model):
    value: float

    def estimate(self):
        return lit(self.value)


@dataclass(frozen=True)
class ScaledMean(Forecaster):
    family = "scaled_mean"
    factor: float = 1.0

    @classmethod
    def search_grid(cls, rng):
        return {"factor": [0.1, 0.8, 5.0]}

    def fit(self, training):
        mean_sales = training.rows.agg(avg("sales")).first()[0]
        return ConstantModel(self.family, NoInputs(), mean_sales * self.factor)


@dataclass(frozen=True)
class FailingForecaster(Forecaster):
    family = "crashing"

    def fit(self, training):
        raise RuntimeError("stopped")


def mean_prediction(prediction, actual):
    return avg(prediction)


@pytest.fixture
def tables(spark, odd_dir):
    return read_tables(spark, odd_dir, "store_days", "stores")


def test_early_stopping_triggers_before_later_best_step(spark):
    losses = [
        {"fit_id": 1, "step_no": 100 * i, "val_loss": loss}
        for i, loss in enumerate([0.9, 0.5, 0.6, 0.7, 0.4])
    ]
    checkpoints = choose_checkpoints(frame(spark, "training_losses", losses))
    assert values(checkpoints, "best_step", "stop_step", "kept_step") == [
        (400, 300, 100)
    ]
