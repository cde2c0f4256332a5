"""Percentage error metrics.

A `Measure` is any function that maps prediction and actual columns to an aggregate column, where
lower is better. Every scoring function in the library accepts one.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, sqrt, try_divide, when

Measure = Callable[[Column, Column], Column]

# Offsets that keep the relative error defined at zero sales: one for scoring, one for training.
SCORE_OFFSET = 0.1
LOSS_OFFSET = 1.0


def relative_error(
    prediction: Column, actual: Column, offset: float = SCORE_OFFSET
) -> Column:
    """Return (prediction - actual + offset) / (actual + offset), or null on division by zero."""
    return try_divide(prediction - actual + float(offset), actual + float(offset))


def rmspe(prediction: Column, actual: Column, offset: float = SCORE_OFFSET) -> Column:
    """Return the root mean square percentage error as a fraction."""
    error = relative_error(prediction, actual, offset)
    return sqrt(avg(error * error))


def abs_mean_error(
    prediction: Column, actual: Column, offset: float = SCORE_OFFSET
) -> Column:
    """Return the absolute mean relative error. This measures bias, as opposite errors cancel."""
    return F.abs(avg(relative_error(prediction, actual, offset)))


def original_scale_error(log_prediction: Column, log_actual: Column) -> Column:
    """Return `abs_mean_error` after inverting the `log1p` transform on both inputs."""
    return abs_mean_error(expm1(log_prediction), expm1(log_actual))


def optimal_scale_factor(prediction: Column, actual: Column) -> Column:
    """Return the multiplier for all predictions that minimizes the squared percentage error."""
    ratio = try_divide(prediction, actual)
    return try_divide(F.sum(ratio), F.sum(ratio * ratio))


def loss_weight() -> Column:
    """Return the weight that makes least squares on `loss_target` fit squared relative error."""
    return 1 / F.pow(col("sales") + LOSS_OFFSET, 2)


def loss_target() -> Column:
    """Return the prediction that gives a row zero relative error under `LOSS_OFFSET`."""
    return col("sales") - LOSS_OFFSET


def score(measure: Measure = rmspe) -> Column:
    """Apply a metric to the `prediction` and `sales` columns."""
    return measure(col("prediction"), col("sales"))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values with a magnitude below `tolerance` by 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
