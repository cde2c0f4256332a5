"""Date parts of `sale_date`, and dates derived from store attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    date_add,
    datediff,
    dayofmonth,
    lit,
    make_date,
    trunc,
    weekday,
    weekofyear,
    when,
)

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
WEEKDAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def calendar_parts() -> dict[str, Column]:
    """Return the calendar year (not the ISO week year), month, day and ISO week of `sale_date`."""
    return {
        "sale_year": F.year("sale_date"),
        "sale_month": F.month("sale_date"),
        "sale_day": dayofmonth("sale_date"),
        "iso_week": weekofyear("sale_date"),
    }


def weekday_no() -> Column:
    """Return the ISO weekday of `sale_date`, from 1 (Monday) to 7 (Sunday)."""
    return weekday("sale_date") + 1


def period_key() -> Column:
    """Build a year-month-store key.

    Hyphens prevent collisions, such as month 1, store 11 with month 11, store 1.
    """
    return concat_ws("-", "sale_year", "sale_month", "store")


def is_late_arrival() -> Column:
    """Return whether a report was received more than one calendar day after its sale date."""
    return datediff(col("received_at").cast("date"), "sale_date") > 1


def competitor_opening_date() -> Column:
    """Return the first day of the competitor's opening month; null if month or year is invalid."""
    month = col("competition_open_since_month")
    year = col("competition_open_since_year")
    return when(
        month.between(1, 12) & year.between(1, 9999), make_date(year, month, lit(1))
    )


def promo2_joining_date() -> Column:
    """Return the Monday of the ISO week in which a store joined `promo2`, or null if it did not."""
    week = col("promo2_since_week")
    year = col("promo2_since_year")
    has_valid_start = (col("promo2") == 1) & week.between(1, 53) & year.between(1, 9998)
    first_monday = trunc(make_date(year, lit(1), lit(4)), "week")
    return when(has_valid_start, date_add(first_monday, (week - 1) * 7))


def parse_month_names(column: str) -> Column:
    """Parse a list such as `Mar,Jun,Sept,Dec` into month numbers by three-letter prefix."""
    return array_compact(
        array(
            [
                when(col(column).rlike(rf"(?i)(?:\A|,) *{name}"), month)
                for month, name in enumerate(MONTH_NAMES, start=1)
            ]
        )
    )
