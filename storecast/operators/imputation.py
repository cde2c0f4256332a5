"""Imputation of missing numeric values using statistics of the observed values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    median,
    percentile_approx,
)

from storecast.functions.calendar import competitor_opening_date
from storecast.functions.missing import nan_to_null
from storecast.operators.skew import (
    attach,
    join_store_lookup,
    fits_broadcast,
    materialize_unless_small,
)
from storecast.operators.store_clocks import competitor_age

SKETCH_ACCURACY = 10_000
MEDIAN_BRACKET = (0.5 - 3 / SKETCH_ACCURACY, 0.5 + 3 / SKETCH_ACCURACY)
FILL_STRATEGIES = ("max", "mean")


def fill_with_median(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Replace null and NaN with the exact, interpolated median, globally or per group.

    Spark's exact median collects every distinct value in one task. Unless the table is small,
    values are therefore first clamped to a narrow range that a quantile sketch guarantees to
    contain the median. This preserves the median and collapses nearly all values to the two bounds.
    """
    observed = df.select(*by, nan_to_null(column).alias("value")).filter(
        col("value").isNotNull()
    )
    if not fits_broadcast(observed):
        median_bounds = percentile_approx(
            "value", list(MEDIAN_BRACKET), SKETCH_ACCURACY
        )
        clamped = expr("least(greatest(value, statistic[0]), statistic[1])")
        observed = _with_statistic(observed, observed, median_bounds, by).withColumn(
            "value", clamped
        )
        observed = observed.drop("statistic")
    df_with_median = _with_statistic(df, observed, median("value"), by)
    imputed_value = coalesce(nan_to_null(column), "statistic")
    return df_with_median.withColumn(column, imputed_value).select(df.columns)


def _with_statistic(
    df: DataFrame, source_df: DataFrame, agg_expr: Column, by: Sequence[str]
) -> DataFrame:
    summary = source_df.groupBy(*by).agg(agg_expr.alias("statistic"))
    if by:
        return attach(df, materialize_unless_small(summary), by)
    return df.withColumn("statistic", summary.scalar())


def with_competitor(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the nearest competitor's `distance` and its `age` in days, null where unknown."""
    competitors = stores.select(
        "store",
        nan_to_null("competition_distance").alias("distance"),
        competitor_opening_date().alias("opened_on"),
    )
    joined = join_store_lookup(df, competitors, len(competitors.columns))
    return joined.withColumn("age", competitor_age()).drop("opened_on")


def compute_competitor_fill_values(
    df: DataFrame, stores: DataFrame
) -> dict[str, float | None]:
    """Compute the max and mean of non-missing distances in `stores` and ages in `df`."""
    distance = nan_to_null("competition_distance")
    distance_stats = stores.agg(
        F.max(distance).alias("distance_max"), avg(distance).alias("distance_mean")
    )
    age_stats = df.agg(F.max("age").alias("age_max"), avg("age").alias("age_mean"))
    return distance_stats.first().asDict() | age_stats.first().asDict()


def fill_competitor(df: DataFrame, fill_values: dict[str, float | None]) -> DataFrame:
    """Add imputed `distance` and `age` columns for each fill strategy, such as `distance_max`."""
    return df.withColumns(
        {
            f"{column}_{strategy}": coalesce(
                column, lit(fill_values[f"{column}_{strategy}"])
            )
            for column in ("distance", "age")
            for strategy in FILL_STRATEGIES
        }
    )
