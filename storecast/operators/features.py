"""The two feature sets: compact (15 values) and wide (29 values, with one-hot categories).

The mean features include each row's own sales, which is appropriate for descriptive analysis.
Forecasters compute their means from training rows only; see `storecast.forecasters.inputs`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    log,
    map_from_entries,
    struct,
    trunc,
    try_divide,
    when,
)

from storecast.functions.calendar import calendar_parts
from storecast.functions.encoding import (
    ASSORTMENTS,
    NO_HOLIDAY,
    STORE_TYPES,
    holiday_code,
    one_hot,
)
from storecast.operators.cleaning import encode_stores, is_encodable
from storecast.operators.series import StoreSeries
from storecast.operators.skew import attach, fits_broadcast, materialize_unless_small

# The compact feature set. The twelve planned features are known in advance; the means are not.
PLANNED_FEATURES = (
    "day_of_week",
    "promo",
    "holiday_code",
    "school_holiday",
    "sale_year",
    "sale_month",
    "sale_day",
    "iso_week",
    "type_code",
    "assortment_code",
    "competition_distance",
    "promo2",
)
COMPACT_FEATURES = ("store", *PLANNED_FEATURES, "avg_log_sales", "avg_customers")
LABEL = "log_sales"
STORE_MONTH = ("store", "sale_year", "sale_month")


def with_day_features(df: DataFrame) -> DataFrame:
    """Add the calendar parts and the holiday code."""
    return df.withColumns({**calendar_parts(), "holiday_code": holiday_code()})


def compute_monthly_means(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and mean sales, log sales and customers per store and month."""
    return (
        df.withColumns(calendar_parts())
        .groupBy(*by, *STORE_MONTH)
        .agg(
            count("*").alias("n_rows"),
            avg("sales").alias("avg_sales"),
            avg(log("sales")).alias("avg_log_sales"),
            avg("customers").alias("avg_customers"),
        )
    )


def build_store_features(stores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build store-level features, dropping stores that cannot be encoded."""
    return (
        encode_stores(stores, by)
        .filter("encodable")
        .drop("encodable", "distance_filled")
    )


def find_rows_without_features(
    df: DataFrame, stores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows excluded from the feature sets, with a `reason` column."""
    join_keys = [*by, "store"]
    joined = attach(
        df, stores.select(*join_keys, is_encodable().alias("encodable")), join_keys
    )
    encodable = col("encodable")
    reason = when(encodable.isNull(), "unknown store").otherwise(
        "unknown type or assortment"
    )
    return joined.filter(~encodable.eqNullSafe(True)).select(
        *df.columns, reason.alias("reason")
    )


def with_planned_features(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `PLANNED_FEATURES`, keeping only rows of encodable stores. Sales are not required."""
    return attach(
        with_day_features(df), build_store_features(stores), ["store"], "inner"
    )


def _join_stores_and_means(
    df: DataFrame, stores: DataFrame, means: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join store attributes and means by store and period, shuffling `df` at most once."""
    store_keys = [key for key in join_keys if key in stores.columns]
    if fits_broadcast(stores):
        return attach(
            attach(df, materialize_unless_small(means), join_keys, "inner"),
            stores,
            store_keys,
            "inner",
        )
    return attach(
        df, materialize_unless_small(means.join(stores, store_keys)), join_keys, "inner"
    )


def with_compact_features(
    df: DataFrame, stores: DataFrame, by: Sequence[str] = (), whole_stores: bool = False
) -> DataFrame:
    """Add `COMPACT_FEATURES` and the label to the trading rows of encodable stores.

    `by` lists the grouping columns of independent datasets. Set `whole_stores` if `df` is already
    partitioned by store, so that the means can be computed without another shuffle.
    """
    daily_df = with_day_features(df)
    keys = [*by, *STORE_MONTH]
    store_features = build_store_features(stores, by)
    if whole_stores:
        mean_inputs = {"avg_log_sales": log("sales"), "avg_customers": col("customers")}
        means = {
            name: avg(expr).over(Window.partitionBy(keys))
            for name, expr in mean_inputs.items()
        }
        features = (
            daily_df.dropna(subset=keys)
            .withColumns(means)
            .join(store_features, [*by, "store"])
        )
    else:
        monthly_means = compute_monthly_means(df, by).drop("n_rows", "avg_sales")
        features = _join_stores_and_means(daily_df, store_features, monthly_means, keys)
    return features.withColumn(LABEL, log("sales"))


def build_compact_series(df: DataFrame, stores: DataFrame) -> StoreSeries:
    """Like `with_compact_features`, but return a numbered series.

    The means reuse the series' shuffle by store.
    """
    store_features = build_store_features(stores)
    month_window = Window.partitionBy("store", "month_start")

    def monthly_mean(sum_col: str, count_col: str) -> Column:
        return try_divide(
            F.sum(sum_col).over(month_window), F.sum(count_col).over(month_window)
        )

    def with_store_features(daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.withColumn(
                "month_start", trunc(date_from_unix_date("day_no"), "month")
            )
            .withColumn("avg_log_sales", monthly_mean("log_total", "n_sold"))
            .withColumn("avg_customers", monthly_mean("customer_total", "n_counted"))
            .drop("month_start")
            .join(store_features, "store")
        )

    return (
        StoreSeries.of(df)
        .numbered()
        .along_dates(
            with_store_features,
            log_total=("ln(sales)", F.sum),
            n_sold=("1", F.sum),
            customer_total=("double(customers)", F.sum),
            n_counted=("int(customers is not null)", F.sum),
        )
        .apply(
            lambda part_df: with_day_features(part_df).withColumn(LABEL, log("sales"))
        )
    )


def build_wide_features(
    df: DataFrame, stores: DataFrame, double_log: bool = False
) -> DataFrame:
    """Return `row_id` and the 29 wide feature values for the trading rows of encodable stores.

    `double_log` takes the log of the seasonal means twice, as some older models expect.
    """
    periods = ("day_of_week", "iso_week", "sale_month")

    def period_key(period: str) -> Column:
        return col(period).cast("bigint") * len(periods) + periods.index(period)

    def seasonal_log_mean(period: str) -> Column:
        log_mean = log(col("means")[period_key(period)])
        return log(log_mean) if double_log else log_mean

    # Each store-year has at most 7 + 53 + 12 means. Pack them into a map so one join is enough.
    daily_df = with_day_features(df)
    seasonal_means = (
        daily_df.withColumn(
            "slot", explode(array([period_key(period) for period in periods]))
        )
        .groupBy("store", "sale_year", "slot")
        .agg(avg("sales").alias("mean"))
        .groupBy("store", "sale_year")
        .agg(map_from_entries(collect_list(struct("slot", "mean"))).alias("means"))
    )
    return _join_stores_and_means(
        daily_df, build_store_features(stores), seasonal_means, ["store", "sale_year"]
    ).select(
        "row_id",
        one_hot("type_code", range(len(STORE_TYPES))).alias("type_hot"),
        one_hot("assortment_code", range(len(ASSORTMENTS))).alias("assortment_hot"),
        "competition_distance",
        "promo2",
        one_hot("day_of_week", range(1, 8)).alias("weekday_hot"),
        "promo",
        one_hot("holiday_code", range(NO_HOLIDAY + 1)).alias("holiday_hot"),
        "school_holiday",
        seasonal_log_mean("day_of_week").alias("log_weekday_mean"),
        seasonal_log_mean("iso_week").alias("log_week_mean"),
        *calendar_parts(),
        seasonal_log_mean("sale_month").alias("log_month_mean"),
    )
