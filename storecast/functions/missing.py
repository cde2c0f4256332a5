"""Checks for missing and non-finite values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(column), col(column))


def is_finite(column: str) -> Column:
    """Return false for null, NaN and infinity. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(col(column).cast("double")) < math.inf, lit(False))


def finite_or_null(column: str) -> Column:
    """Return the value if it is finite and null otherwise."""
    return when(is_finite(column), col(column))


def is_missing(df: DataFrame, column: str) -> Column:
    """Check whether a column of any type is null or NaN."""
    is_float = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return (nan_to_null(column) if is_float else col(column)).isNull()
