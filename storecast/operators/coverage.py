"""Row counts and data coverage reports by date and store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    nvl2,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from storecast.operators.cleaning import is_closed, is_trading, filter_trading_rows
from storecast.sources.scratch import checkpoint


def summarize(history: DataFrame, stores: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row with exact counts of raw and cleaned rows, stores, dates and requests."""
    trading_date = when(is_trading(), col("sale_date"))
    trading_stores = filter_trading_rows(history).select("store").distinct()
    store_counts = trading_stores.join(
        _flag_listed_stores(stores), "store", "left"
    ).agg(struct(count("*").alias("trading"), count("listed").alias("listed")))
    counts = (
        history.groupBy(trading_date.alias("trading_date"), is_closed().alias("closed"))
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("n_raw_rows"),
            zeroifnull(F.sum(when(col("closed"), col("count")))).alias("n_closed_rows"),
            zeroifnull(F.sum(nvl2("trading_date", "count", lit(0)))).alias(
                "n_trading_rows"
            ),
            count("trading_date").alias("n_trading_dates"),
            F.min("trading_date").alias("first_date"),
            F.max("trading_date").alias("last_date"),
        )
        .withColumn("stores", store_counts.scalar())
    )
    n_unsold_rows = col("n_raw_rows") - col("n_closed_rows") - col("n_trading_rows")
    return counts.select(
        "n_raw_rows",
        "n_closed_rows",
        n_unsold_rows.alias("n_unsold_rows"),
        "n_trading_rows",
        stores.agg(count("*")).scalar().alias("n_listed_stores"),
        col("stores.trading").alias("n_trading_stores"),
        (col("stores.trading") - col("stores.listed")).alias("n_unlisted_stores"),
        "n_trading_dates",
        "first_date",
        "last_date",
        requests.agg(count("*")).scalar().alias("n_future_rows"),
    )


def calendar_coverage(df: DataFrame) -> DataFrame:
    """Return row and store counts for every date in the data's range, including empty dates."""
    daily_counts = checkpoint(
        df.groupBy("sale_date").agg(
            count("*").alias("n_rows"), count_distinct("store").alias("n_stores")
        )
    )
    date_range = sequence(F.min("sale_date"), F.max("sale_date"))
    date_spine = daily_counts.agg(
        date_range.alias("dates"),
        (size(date_range) == count("*")).alias("calendar_complete"),
    ).select(explode("dates").alias("sale_date"), "calendar_complete")
    return date_spine.join(daily_counts, "sale_date", "left").select(
        "sale_date",
        zeroifnull("n_rows").alias("n_rows"),
        zeroifnull("n_stores").alias("n_stores"),
        col("n_rows").isNotNull().alias("has_data"),
        "calendar_complete",
    )


def store_spans(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the date range and number of missing days for each store in either input."""
    first_date = F.min("sale_date")
    last_date = F.max("sale_date")
    spans = (
        df.groupBy("store", "sale_date")
        .count()
        .groupBy("store")
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            F.sum("count").alias("n_rows"),
            count("*").alias("n_dates"),
            (datediff(last_date, first_date) + 1 - count("*")).alias("missing_days"),
        )
    )
    all_stores = _flag_listed_stores(stores).join(spans, "store", "full")
    return all_stores.fillna({"listed": False, "n_rows": 0, "n_dates": 0})


def _flag_listed_stores(stores: DataFrame) -> DataFrame:
    return stores.select("store", lit(True).alias("listed"))
