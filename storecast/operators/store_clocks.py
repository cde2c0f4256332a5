"""Days elapsed since store events: a competitor's opening and the long-running promotion (Promo2).

Event dates are computed once per store, so each sales row needs only a subtraction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    col,
    datediff,
    element_at,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    trunc,
    when,
)

from storecast.functions.calendar import (
    competitor_opening_date,
    parse_month_names,
    promo2_joining_date,
)
from storecast.operators.skew import attach

NOT_RUNNING = -1


def competitor_age() -> Column:
    """Return the days from `opened_on` to `sale_date`: 0 before the opening, null if unknown."""
    days = datediff("sale_date", "opened_on")
    return when(days < 0, 0).otherwise(days)


def with_competition_open_days(df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Add the nearest competitor's opening date (`opened_on`) and the days since (`open_days`)."""
    opening_dates_df = stores_df.select(
        "store", competitor_opening_date().alias("opened_on")
    )
    return attach(df, opening_dates_df, ["store"]).withColumn(
        "open_days", competitor_age()
    )


def with_promo2_since_days(df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Add the store's Promo2 start date (`joined_on`) and `since_days` (-1 if not running)."""
    start_dates_df = stores_df.select("store", promo2_joining_date().alias("joined_on"))
    return attach(df, start_dates_df, ["store"]).withColumn(
        "since_days", _days_since("joined_on")
    )


def with_promo_restart_days(df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Add the latest Promo2 restart date (`restarted_on`) and `since_days` (-1 if none)."""
    # For each calendar month, compute the number of months since the latest restart.
    month_offsets = transform(
        sequence(lit(1), lit(12)),
        lambda month: array_min(
            transform("restarts", lambda start: pmod(month - start, 12))
        ),
    )
    schedules_df = (
        stores_df.filter(col("promo2") == 1)
        .select("store", parse_month_names("promo_interval").alias("restarts"))
        .select("store", when(size("restarts") > 0, month_offsets).alias("months_back"))
    )
    month_offset = element_at("months_back", F.month("sale_date"))
    return (
        attach(df, schedules_df, ["store"])
        .withColumn(
            "restarted_on", add_months(trunc("sale_date", "month"), -month_offset)
        )
        .withColumn("since_days", _days_since("restarted_on"))
        .drop("months_back")
    )


def _days_since(start_col: str) -> Column:
    return greatest(datediff("sale_date", start_col), lit(NOT_RUNNING))
