"""Base classes and shared helpers for forecasters.

A `Forecaster` holds hyperparameters. Fitting it on a `TrainingSet` returns a `Model`, whose
`transform` adds a `prediction` column, in sales units, to historical data or forecast requests.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from random import Random
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline_outer,
    lit,
    sequence,
    struct,
    when,
)

from storecast.forecasters.blocks import Block
from storecast.forecasters.folds import Folds
from storecast.forecasters.inputs import TrainingSet
from storecast.forecasters.persistence import Persistent
from storecast.forecasters.terms import Scales
from storecast.functions.errors import Measure, rmspe, score
from storecast.operators.cleaning import is_closed
from storecast.session import run_concurrently
from storecast.sources.scratch import materialize

log = logging.getLogger(__name__)


class NotFittedError(RuntimeError):
    """Raised when predicting with a forecaster that has not been fitted."""


@dataclass(frozen=True, eq=False)
class Model(Persistent, ABC):
    """A fitted forecaster. `inputs.attach` adds the columns required by `estimate`."""

    family: str
    inputs: Persistent

    @abstractmethod
    def estimate(self) -> Column:
        """Return an expression for predicted sales, assuming the store is open."""

    def details(self) -> list[Column]:
        """Return additional diagnostic columns that explain the estimate."""
        return []

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `raw_prediction` and `prediction` columns. `prediction` is 0 for closed stores."""
        predictions_df = self.inputs.attach(df).select(
            *df.columns, *self.details(), self.estimate().alias("raw_prediction")
        )
        return predictions_df.withColumn("prediction", zero_if_closed())

    def score(self, df: DataFrame, metric: Measure = rmspe) -> float | None:
        """Compute the error metric over rows with known sales."""
        return self.transform(df).agg(score(metric)).first()[0]


class StoreEstimator(Persistent, ABC):
    """A model family's fit and predict logic for a single store, held by a task as one block."""

    @abstractmethod
    def fit(self, block: Block, scales: Scales) -> np.ndarray:
        """Fit weights to the sales and features. Rows arrive in a deterministic random order."""

    @abstractmethod
    def predict(self, weights: np.ndarray, block: Block, scales: Scales) -> np.ndarray:
        """Predict sales for each row, assuming the store is open."""


@dataclass(frozen=True)
class Forecaster(ABC):
    """Base class for a model family. Subclass fields define its hyperparameters."""

    family: ClassVar[str]
    # Whether predictions for a store seen in training depend only on that store's rows.
    keeps_stores_apart: ClassVar[bool] = False

    @abstractmethod
    def fit(self, training: TrainingSet) -> Model:
        """Fit a model on the training set."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Always raise `NotFittedError`; only the model returned by `fit` can predict."""
        raise NotFittedError(
            f"the {self.family} forecaster is not trained; call fit() first"
        )

    def store_learner(self) -> StoreEstimator:
        """Return a per-store estimator with these hyperparameters, for use in an expert group."""
        raise NotImplementedError(
            f"the {self.family} forecaster cannot be fitted store by store"
        )

    @classmethod
    def search_grid(cls, rng: Random) -> dict[str, list]:
        """Return the candidate values to search for each hyperparameter."""
        return {}

    @classmethod
    def fit_all(
        cls, candidates: Sequence["Forecaster"], training: TrainingSet
    ) -> list[Model]:
        """Fit several candidates of this family. Subclasses override this to share data passes."""
        return run_concurrently(
            training.spark, [partial(c.fit, training) for c in candidates]
        )

    @classmethod
    def forecast_folds(
        cls, candidates: Sequence["Forecaster"], dataset: TrainingSet, folds: Folds
    ) -> DataFrame:
        """Fit each candidate once per fold and predict that fold's test rows.

        Returns one row per test row and candidate, with `fold`, `trial_no` and `prediction`.
        `prediction` is null for folds with no training data.
        """
        test_df = folds.test_rows(dataset.rows)
        keys_df = dataset.rows.select(*folds.columns).distinct()
        matched_df = folds.training_copies(keys_df).join(
            folds.test_rows(keys_df), "fold", "left_semi"
        )
        valid_folds = [
            row.fold for row in matched_df.select("fold").distinct().collect()
        ]

        def forecast(fold) -> DataFrame:
            training = dataset.with_rows(folds.training_rows(dataset.rows, fold))
            fold_test_df = test_df.filter(col("fold") == fold)
            return predict_with_models(cls.fit_all(candidates, training), fold_test_df)

        forecasts = run_concurrently(
            dataset.spark, [partial(forecast, fold) for fold in valid_folds]
        )
        untrained_df = test_df.filter(~col("fold").isin(valid_folds)).select(
            "*",
            explode(sequence(lit(1), lit(len(candidates)))).alias("trial_no"),
            lit(None).cast("double").alias("prediction"),
        )
        return reduce(DataFrame.unionByName, forecasts, untrained_df)


def zero_if_closed() -> Column:
    """Return 0 for closed stores and `raw_prediction` otherwise."""
    return when(is_closed(), 0.0).otherwise(col("raw_prediction"))


def is_masked() -> Column:
    """Return a predicate matching closed stores with a non-null, non-zero `raw_prediction`."""
    return is_closed() & ~coalesce(col("raw_prediction") == 0, lit(True))


def materialize_and_log_masked(df: DataFrame) -> DataFrame:
    """Compute and store predictions once, logging how many are masked for closed stores."""
    metrics = Observation()
    materialized_df = materialize(
        df.observe(metrics, count_if(is_masked()).alias("n_masked"))
    )
    if n_masked := metrics.get["n_masked"]:
        log.warning(
            "%d predictions for closed stores were not 0 and have been masked", n_masked
        )
    return materialized_df


def predict_with_models(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Return one row per input row and model, with a 1-based `trial_no` and a `prediction`.

    Models fitted on the same training set share a single join and pass over the data.
    """
    estimates_by_inputs: dict[Persistent, list[Column]] = {}
    for trial_no, model in enumerate(models, start=1):
        estimate = struct(
            lit(trial_no).alias("trial_no"), model.estimate().alias("raw_prediction")
        )
        estimates_by_inputs.setdefault(model.inputs, []).append(estimate)
    # Use `inline_outer`: with `inline`, Spark re-evaluates all estimates for a non-empty check.
    prediction_dfs = [
        inputs.attach(df)
        .select(*df.columns, array(estimate_cols).alias("estimates"))
        .select(*df.columns, inline_outer("estimates"))
        for inputs, estimate_cols in estimates_by_inputs.items()
    ]
    combined_df = reduce(DataFrame.unionByName, prediction_dfs)
    return combined_df.withColumn("prediction", zero_if_closed()).drop("raw_prediction")


def replace_sales_with_predictions(df: DataFrame, model: Model) -> DataFrame:
    """Overwrite `sales` with the model's predictions so any sales report can run on them."""
    return model.transform(df).withColumn("sales", col("prediction")).select(df.columns)
