"""A linear forecaster that minimizes percentage error.

Minimizing the mean squared relative error is a weighted least-squares problem, so it can be
solved exactly from a moment matrix computed in a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit

from storecast.forecasters.base import Forecaster, Model, StoreEstimator
from storecast.forecasters.blocks import Block, Blocks, slice_block
from storecast.forecasters.inputs import (
    TrainingSet,
    compute_column_stats,
    baseline_sales,
)
from storecast.forecasters.least_squares import least_norm_solution
from storecast.forecasters.terms import Scales, log_baseline
from storecast.functions.errors import LOSS_OFFSET


def _build_design_matrix(scales: Scales, block: Block) -> np.ndarray:
    """Stack an intercept, the store's baseline sales, and each term multiplied by the baseline."""
    baseline = np.exp(log_baseline(block))
    return np.vstack(
        [np.ones_like(baseline), baseline, scales.terms(block).T * baseline]
    )


def _compute_moments(scales: Scales, block: Block) -> np.ndarray:
    moments = 0
    for chunk in slice_block(block):
        augmented = np.vstack(
            [_build_design_matrix(scales, chunk), chunk["sales"] - LOSS_OFFSET]
        )
        augmented /= chunk["sales"] + LOSS_OFFSET
        moments += augmented @ augmented.T
    return moments


def sum_moments(df: DataFrame, scales: Scales) -> np.ndarray:
    """Compute the moment matrix of the design matrix and target over all rows."""
    moments = Blocks.scan(df, ["sales", *scales.columns]).total(
        partial(_compute_moments, scales)
    )
    return moments.reshape(scales.n_terms + 3, -1)


@dataclass(frozen=True, eq=False)
class LinearModel(Model):
    """A fitted linear model with weights for the intercept, baseline sales and each term."""

    scales: Scales
    weights: np.ndarray

    def estimate(self) -> Column:
        return greatest(self.weighted_sum(), lit(0.0))

    def weighted_sum(self) -> Column:
        """Return the raw prediction, before negative values are clipped to 0."""
        intercept, base_weight, *weights = self.weights.tolist()
        return intercept + baseline_sales() * (
            base_weight + self.scales.weighted_terms(weights)
        )


@dataclass(frozen=True)
class StoreLinearEstimator(StoreEstimator):
    """A linear estimator for a single store."""

    def fit(self, block: Block, scales: Scales) -> np.ndarray:
        return least_norm_solution(_compute_moments(scales, block))

    def predict(self, weights: np.ndarray, block: Block, scales: Scales) -> np.ndarray:
        return np.maximum(weights @ _build_design_matrix(scales, block), 0)


@dataclass(frozen=True)
class Linear(Forecaster):
    """Fits one global linear model across all stores.

    Each term is multiplied by the store's baseline sales, so effects such as holidays scale with
    store size. `extra_columns` lists additional numeric columns to use as features.
    """

    family = "linear"
    extra_columns: Sequence[str] = ()

    def fit(self, training: TrainingSet) -> Model:
        return self.fit_all([self], training)[0]

    def store_learner(self) -> StoreEstimator:
        if self.extra_columns:
            raise ValueError("the model of a single store takes no extra columns")
        return StoreLinearEstimator()

    @classmethod
    def fit_all(
        cls, candidates: Sequence["Linear"], training: TrainingSet
    ) -> list[Model]:
        """Compute a shared moment matrix in one pass, then solve each candidate's submatrix."""
        profiles = training.profiles
        extras = sorted(
            {name for candidate in candidates for name in candidate.extra_columns}
        )
        stats = compute_column_stats(training.rows, extras) if extras else {}
        moments = sum_moments(training.features, profiles.scales.extended(stats))
        n_shared = len(moments) - len(extras) - 1

        def solve(columns: Sequence[str]) -> Model:
            indices = [
                *range(n_shared),
                *[n_shared + extras.index(name) for name in columns],
                -1,
            ]
            scales = profiles.scales.extended({name: stats[name] for name in columns})
            weights = least_norm_solution(moments[np.ix_(indices, indices)])
            return LinearModel(cls.family, profiles, scales, weights)

        return [solve(candidate.extra_columns) for candidate in candidates]
