"""Per-store time series operations, with rows ordered by date and then by `row_id`."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    lit,
    row_number,
    unix_date,
    when,
)

from storecast.operators.numbering import number_rows
from storecast.operators.skew import (
    attach,
    estimate_load,
    repartition_by_keys,
    materialize_unless_small,
)


def _store_day_window() -> WindowSpec:
    return Window.partitionBy("store").orderBy("day_no")


@dataclass(frozen=True)
class StoreSeries:
    """Per-store time series, split by whether a window over the store fits in one task.

    Regular stores (`ordinary`) are shuffled once and use standard window functions. A skewed
    store (`crowded`), such as a store number shared by thousands of counters, is never shuffled
    to a single partition: it is numbered by range partition, and its windows run over one
    aggregated row per date. Both paths produce the same values.
    """

    ordinary: DataFrame
    crowded: DataFrame | None
    # Estimated row count if the data is large and not yet partitioned by store, otherwise 0.
    n_scattered: float = 0

    @classmethod
    def of(cls, df: DataFrame) -> "StoreSeries":
        """Detect skewed stores and separate their rows from the rest."""
        n_rows, hot_keys = estimate_load(df, col("store"))
        df = df.withColumn("day_no", unix_date("sale_date"))
        if not hot_keys:
            return cls(df, None, n_rows)
        is_skewed = col("store").isin(hot_keys)
        return cls(df.filter(~is_skewed), df.filter(is_skewed), n_rows)

    def numbered(self) -> "StoreSeries":
        """Add the zero-based `series_pos` and the store's `series_length`."""
        regular_df = self.ordinary
        window = Window.partitionBy("store").orderBy("day_no", "row_id")
        if self.n_scattered:
            regular_df = repartition_by_keys(regular_df, ["store"], self.n_scattered)
        position = row_number().over(window).cast("bigint") - 1
        # Reuse the ordering so that a single window operator computes both columns.
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        regular_df = regular_df.withColumns(
            {"series_pos": position, "series_length": count("*").over(full_window)}
        )
        if self.crowded is None:
            return StoreSeries(regular_df, None)
        skewed_df = number_rows(self.crowded, ["day_no", "row_id"], within="store")
        renames = {"position": "series_pos", "total": "series_length"}
        return StoreSeries(regular_df, skewed_df.withColumnsRenamed(renames))

    def along_dates(
        self,
        transform: Callable[[DataFrame], DataFrame],
        **inputs: tuple[str, Callable],
    ) -> "StoreSeries":
        """Add the columns computed by `transform`, which must be constant per store and date.

        `transform` can read `store`, `day_no` and the `inputs`. Each input pairs a SQL expression
        with an aggregate function that reduces it to one value per date. If `transform` filters
        out a date, all rows for that date are dropped.
        """
        input_cols = {name: F.expr(expr) for name, (expr, _) in inputs.items()}
        regular_df = transform(self.ordinary.withColumns(input_cols)).drop(*inputs)
        if self.crowded is None:
            return StoreSeries(regular_df, None)
        daily_df = self.crowded.groupBy("store", "day_no").agg(
            *[
                agg_func(input_cols[name]).alias(name)
                for name, (_, agg_func) in inputs.items()
            ]
        )
        derived_df = materialize_unless_small(transform(daily_df).drop(*inputs))
        return StoreSeries(
            regular_df, attach(self.crowded, derived_df, ["store", "day_no"], "inner")
        )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> "StoreSeries":
        """Transform each subset separately, so joining or grouping by store adds no shuffle."""
        skewed_df = None if self.crowded is None else transform(self.crowded)
        return StoreSeries(transform(self.ordinary), skewed_df)

    def with_steps(self) -> "StoreSeries":
        """Add `days_since_start` and `step_days` (days since the store's previous row)."""

        def add_date_offsets(df: DataFrame) -> DataFrame:
            prior_window = _store_day_window().rangeBetween(
                Window.unboundedPreceding, -1
            )
            return df.withColumns(
                {
                    "days_since_start": col("day_no")
                    - F.min("day_no").over(_store_day_window()),
                    "date_step": col("day_no") - F.max("day_no").over(prior_window),
                    "opening_row": F.min("lowest_id").over(
                        _store_day_window().rangeBetween(0, 0)
                    ),
                }
            )

        def add_step_days(df: DataFrame) -> DataFrame:
            step = when(
                col("row_id") == col("opening_row"), col("date_step")
            ).otherwise(0)
            return df.withColumn("step_days", step).drop("date_step", "opening_row")

        return self.along_dates(add_date_offsets, lowest_id=("row_id", F.min)).apply(
            add_step_days
        )

    def with_lags(self, lag_days: Iterable[int]) -> "StoreSeries":
        """Add `lag_<n>` for each n: the store's mean sales exactly n calendar days earlier."""
        lag_cols = {f"lag_{lag}": lagged_mean("sold", lag) for lag in lag_days}
        return self.along_dates(
            lambda df: df.withColumns(lag_cols), sold=("sales", avg)
        )

    def rows(self) -> DataFrame:
        """Union the regular and skewed subsets into a single DataFrame."""
        df = (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )
        return df.drop("day_no")


def with_series_steps(df: DataFrame) -> DataFrame:
    """Add `series_pos`, `days_since_start` and `step_days` (days since the previous row)."""
    series_df = StoreSeries.of(df).numbered().with_steps().rows()
    return series_df.select(*df.columns, "series_pos", "days_since_start", "step_days")


def lagged_mean(column: str, lag_days: int) -> Column:
    """Return the store's mean of `column` exactly `lag_days` days earlier, or null if missing."""
    return avg(column).over(_store_day_window().rangeBetween(-lag_days, -lag_days))


def with_lagged_sales(df: DataFrame, n_lags: int = 7) -> DataFrame:
    """Add `lag_1` to `lag_n`: the store's mean sales on each of the preceding calendar days."""
    return StoreSeries.of(df).with_lags(range(1, n_lags + 1)).rows()


def with_run_numbers(df: DataFrame, max_step_days: int) -> DataFrame:
    """Add `step_days` and `run_no`, the store's running count of steps over `max_step_days`."""
    steps_df = df.withColumn(
        "step_days", col("day_no") - F.lag("day_no").over(_store_day_window())
    )
    gap_count = count_if(col("step_days") > max_step_days).over(_store_day_window())
    return steps_df.withColumn("run_no", gap_count.cast("int"))


def find_runs(df: DataFrame, max_step_days: int = 1) -> DataFrame:
    """Return one row per contiguous run of a store's dates, with the preceding gap's length.

    Only skewed stores are pre-aggregated by date before the shuffle. For other stores this would
    barely reduce the row count and would force each task to hold all its input rows in memory.
    """
    days_df = df.select("store", unix_date("sale_date").alias("day_no"))
    n_rows, hot_keys = estimate_load(days_df, col("store"))
    is_skewed = col("store").isin(hot_keys).eqNullSafe(True)
    regular_df = days_df.filter(~is_skewed).withColumn("count", lit(1))
    counts_df = regular_df.unionByName(
        days_df.filter(is_skewed).groupBy("store", "day_no").count()
    )

    is_duplicate_date = col("day_no").eqNullSafe(
        F.lag("day_no").over(_store_day_window())
    )
    is_new_date = ~is_duplicate_date | (row_number().over(_store_day_window()) == 1)
    dates_df = repartition_by_keys(counts_df, ["store"], n_rows).withColumn(
        "opens_date", is_new_date
    )
    return (
        with_run_numbers(dates_df, max_step_days)
        .groupBy("store", "run_no")
        .agg(
            date_from_unix_date(F.min("day_no")).alias("first_date"),
            date_from_unix_date(F.max("day_no")).alias("last_date"),
            count_if("opens_date").cast("int").alias("n_dates"),
            F.sum("count").alias("n_rows"),
            # A run's largest step is its first one, which spans the preceding gap.
            when(col("run_no") > 0, F.max("step_days") - 1).alias("gap_days"),
        )
    )


def get_latest_rows(df: DataFrame, n_rows: int = 50) -> DataFrame:
    """Return the latest `n_rows` rows for each store, with a one-based `recency_rank`.

    Spark pushes limits of up to 1,000 below the shuffle, so even a skewed store shuffles only
    `n_rows` rows from each input partition.
    """
    recency_window = Window.partitionBy("store").orderBy(
        desc("sale_date"), desc("row_id")
    )
    ranked_df = df.withColumn("recency_rank", row_number().over(recency_window))
    return ranked_df.filter(col("recency_rank") <= n_rows)
