"""Row filters and cleaning transformations for the sales history and store tables."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from storecast.functions.encoding import assortment_code, type_code
from storecast.functions.missing import is_missing
from storecast.operators.imputation import fill_with_median
from storecast.operators.skew import attach
from storecast.sources.tables import create_small_dataframe


def is_closed() -> Column:
    """Return whether the store was closed. A null flag is treated as open."""
    return col("is_open").eqNullSafe(0)


def is_trading() -> Column:
    """Return whether the store was open and had positive sales."""
    return (col("sales") > 0) & ~is_closed()


def is_encodable() -> Column:
    """Return whether a store's type and assortment are both known categories."""
    return type_code().isNotNull() & assortment_code().isNotNull()


def filter_trading_rows(history: DataFrame, keep_zero_sales: bool = False) -> DataFrame:
    """Filter the history to the rows used to train and evaluate forecasters.

    `keep_zero_sales` also keeps closed and zero-sales days, dropping only null and negative sales.
    """
    return history.filter(col("sales") >= 0 if keep_zero_sales else is_trading())


def with_day_index(df: DataFrame) -> DataFrame:
    """Add `day_index`, the number of days since the earliest date in the DataFrame."""
    first_date = df.agg(F.min("sale_date")).scalar()
    return df.withColumn("day_index", datediff("sale_date", first_date))


def encode_stores(stores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop sparse columns, encode categories and impute missing distances with the median.

    `by` lists the grouping columns of independent store lists; the median is computed per group.
    """
    encoded = stores.select(
        *by,
        "store",
        type_code().alias("type_code"),
        assortment_code().alias("assortment_code"),
        is_encodable().alias("encodable"),
        "competition_distance",
        is_missing(stores, "competition_distance").alias("distance_filled"),
        "promo2",
    )
    return fill_with_median(encoded, "competition_distance", by)


def build_development_set(
    df: DataFrame, stores: DataFrame, n_stores: int = 2
) -> DataFrame:
    """Return rows for the lowest store ids, joined with attributes imputed from all stores."""
    selected_stores = (
        fill_with_median(stores, "competition_distance")
        .orderBy("store")
        .limit(n_stores)
    )
    return attach(df, selected_stores, ["store"], "inner")


def collect_distinct_dates(df: DataFrame) -> list[datetime.date]:
    """Collect the distinct dates in ascending order. The date range bounds the result size."""
    return sorted(row.sale_date for row in df.select("sale_date").distinct().collect())


def filter_by_dates(
    df: DataFrame, dates: datetime.date | Iterable[datetime.date]
) -> DataFrame:
    """Filter to one or more dates, adding each date's zero-based list index as `list_place`."""
    unique_dates = (
        [dates] if isinstance(dates, datetime.date) else list(dict.fromkeys(dates))
    )
    date_indices = create_small_dataframe(
        df.sparkSession, enumerate(unique_dates), "list_place int, sale_date date"
    )
    return attach(
        df.filter(col("sale_date").isin(unique_dates)),
        date_indices,
        ["sale_date"],
        "inner",
    )
