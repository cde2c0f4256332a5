"""Small explanatory (non-forecasting) sales models that exactly minimize percentage error."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from storecast.forecasters.least_squares import (
    gauss_newton,
    least_norm_solution,
    squared_error,
)
from storecast.functions.encoding import NO_HOLIDAY, holiday_code, indicator
from storecast.functions.errors import loss_target, loss_weight, snap_to_zero
from storecast.operators.skew import attach, materialize_unless_small
from storecast.sources.tables import create_small_dataframe

ZERO_TOLERANCE = 1e-6


def _weekday_terms() -> dict[str, Column]:
    return {f"weekday_{day}": indicator("day_of_week", day) for day in range(2, 8)}


def _aggregate_by_flags(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Aggregate by store and flag combination, adding the store's mean sales as `store_mean`.

    `power_k` is the weighted sum of the k-th power of the target. These are sufficient statistics
    for the fit, which avoids joining the store mean back to the full history.
    """
    window = Window.partitionBy("store")
    powers = [
        F.sum(loss_weight() * loss_target() ** k).alias(f"power_{k}") for k in range(3)
    ]
    return (
        df.groupBy("store", *[flag.alias(name) for name, flag in flags.items()])
        .agg(
            count("*").alias("n"),
            F.sum(col("sales").cast("double")).alias("sold"),
            *powers,
        )
        .withColumn("store_mean", F.sum("sold").over(window) / F.sum("n").over(window))
    )


def additive_effects(df: DataFrame) -> DataFrame:
    """Fit a linear model and return the `weight` of each `term`, with the model's `loss`."""
    flags = {
        "promo": col("promo"),
        "school_holiday": col("school_holiday"),
        "state_holiday": (holiday_code() != NO_HOLIDAY).cast("int"),
        **_weekday_terms(),
    }
    terms = ["intercept", "store_mean", *flags]
    # The last entry represents the target: a constant 1 that selects the next higher `power_k`.
    factors = [lit(1.0), *[col(term).cast("double") for term in terms[1:]], lit(1.0)]
    pairs = list(combinations_with_replacement(range(len(factors)), 2))
    powers = [col(f"power_{pair.count(len(terms))}") for pair in pairs]
    products = [
        F.sum(factors[i] * factors[j] * power) for (i, j), power in zip(pairs, powers)
    ]
    n_rows, *sums = _aggregate_by_flags(df, flags).agg(F.sum("n"), *products).first()

    moments = np.zeros((len(factors), len(factors)))
    for (i, j), total in zip(pairs, sums):
        moments[i, j] = moments[j, i] = total or 0.0
    weights = least_norm_solution(moments)
    loss = math.sqrt(squared_error(moments, weights) / n_rows) if n_rows else None
    result = [(term, weight, loss) for term, weight in zip(terms, weights.tolist())]
    return create_small_dataframe(
        df.sparkSession, result, "term string, weight double, loss double"
    )


def multiplicative_effects(df: DataFrame) -> DataFrame:
    """Fit the `factor` by which each `term` scales store mean sales and report the `loss`."""
    flags = {
        "promo": indicator("promo", 1),
        "school_holiday": indicator("school_holiday", 1),
        **_weekday_terms(),
    }
    terms = ["base", *flags]
    schema = "term string, factor double, loss double"
    # The loss is quadratic in the combined factor of each flag combination (at most 28).
    sums = [F.sum(col("store_mean") ** (2 - k) * col(f"power_{k}")) for k in range(3)]
    totals_df = _aggregate_by_flags(df, flags).groupBy(*flags).agg(F.sum("n"), *sums)
    group_stats = np.array(totals_df.collect())
    if not len(group_stats):
        return create_small_dataframe(
            df.sparkSession, [(term, 1.0, None) for term in terms], schema
        )
    design = np.column_stack([np.ones(len(group_stats)), group_stats[:, : len(flags)]])
    counts, quadratic, cross, constant = group_stats[:, len(flags) :].T

    def compute_moments(log_factors: np.ndarray) -> np.ndarray:
        combined = np.exp(design @ log_factors)
        augmented = np.column_stack(
            [design * combined[:, None], combined - cross / quadratic]
        )
        return augmented.T * quadratic @ augmented

    log_factors, sse = gauss_newton(
        compute_moments, len(terms), tolerance=1e-20, max_passes=200
    )
    loss = math.sqrt(
        max(sse + (constant - cross**2 / quadratic).sum(), 0.0) / counts.sum()
    )
    result = [
        (term, factor, loss)
        for term, factor in zip(terms, np.exp(log_factors).tolist())
    ]
    return create_small_dataframe(df.sparkSession, result, schema)


def store_trends(df: DataFrame) -> DataFrame:
    """Fit a closed-form linear trend per store over the days since its `first_date`."""
    # Offset days from each store's first date to avoid losing precision on short series.
    first_dates_df = df.groupBy("store").agg(F.min("sale_date").alias("first_date"))
    day = datediff("sale_date", "first_date").cast("double")
    target = loss_target()

    def weighted_mean(value: Column) -> Column:
        return F.sum(loss_weight() * value) / F.sum(loss_weight())

    store_stats_df = (
        attach(df, materialize_unless_small(first_dates_df), ["store"], "inner")
        .groupBy("store", "first_date")
        .agg(
            count("*").alias("n_rows"),
            avg(loss_weight()).alias("mean_weight"),
            weighted_mean(day).alias("mean_day"),
            weighted_mean(target).alias("mean_target"),
            (weighted_mean(day * day) - weighted_mean(day) ** 2).alias("day_variance"),
            (weighted_mean(target * target) - weighted_mean(target) ** 2).alias(
                "target_variance"
            ),
            (
                weighted_mean(day * target) - weighted_mean(day) * weighted_mean(target)
            ).alias("covariance"),
        )
    )
    slope = zeroifnull(try_divide("covariance", "day_variance"))
    residual_var = greatest(
        col("target_variance") - slope * col("covariance"), lit(0.0)
    )
    return store_stats_df.select(
        "store",
        "n_rows",
        "first_date",
        (col("mean_target") - slope * col("mean_day")).alias("intercept"),
        snap_to_zero(slope, ZERO_TOLERANCE).alias("slope"),
        snap_to_zero(sqrt(residual_var * col("mean_weight")), ZERO_TOLERANCE).alias(
            "loss"
        ),
    )
