"""Feature engineering for trained forecasters, shared between training and inference.

All statistics are computed from training rows only. A row's own sales are never read when its
features are added. Unknown stores and missing attributes are imputed with chain-wide defaults.
"""

import math
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    exp,
    lit,
    log1p,
    month,
    unix_date,
    weekofyear,
)

from storecast.forecasters.blocks import SHARD_ROWS, Blocks
from storecast.forecasters.persistence import Persistent
from storecast.forecasters.terms import FEATURES, Scales
from storecast.functions.encoding import (
    ASSORTMENTS,
    STORE_TYPES,
    assortment_code,
    holiday_code,
    type_code,
)
from storecast.functions.missing import finite_or_null
from storecast.operators.skew import join_store_lookup, fits_memory
from storecast.sources.scratch import materialize
from storecast.sources.tables import SCHEMAS, create_small_dataframe

# A pattern is a combination of weekday and promotion flag.
PATTERN = "weekday * 2 + on_promo"
N_PATTERNS = 14
# Values per lookup row: the store ID, four attributes, three level statistics and pattern effects.
PROFILE_SIZE = 8 + N_PATTERNS
# Prior weight, in rows, for shrinking a store's pattern effect toward the chain-wide effect.
PRIOR_ROWS = 4
# Regularize each store's trend with zero-slope pseudo-observations: a fixed set spanning years
# stabilizes sparse histories, and one per observed row spanning months stabilizes short ones.
TREND_DAMPING = "1e7 + 2500 * count(*)"
LOG_BASELINE = "store_level + usual_effect"
# Lower bound on parallelism, because a cluster that is still starting reports too few cores.
MIN_AGGREGATION_TASKS = 12


class UnusableTrainingData(ValueError):
    """Raised when the training data is empty or has a missing or non-finite feature or label."""


def day_features() -> dict[str, Column]:
    """Return column expressions for the calendar, promotion and holiday features."""
    return {
        "weekday": F.expr("pmod(day_of_week % 7 - 1, 7)"),
        "on_promo": F.expr("int(promo <=> 1)"),
        "month": month("sale_date"),
        "holiday_kind": holiday_code(),
        "school_out": F.expr("int(school_holiday <=> 1)"),
        "day": dayofmonth("sale_date"),
        "week": weekofyear("sale_date"),
        "day_number": unix_date("sale_date"),
    }


def baseline_sales() -> Column:
    """Return the store's baseline sales for the row's weekday and promotion pattern."""
    return exp(F.expr(LOG_BASELINE))


def store_attributes(stores: DataFrame, key: Sequence[str] = ("store",)) -> DataFrame:
    """Select the `key` columns and encoded store attributes, with nulls for unknown values."""
    return stores.select(
        *key,
        type_code().alias("type_no"),
        assortment_code().alias("assortment_no"),
        F.expr("int(promo2 <=> 1)").alias("long_promo"),
        log1p(finite_or_null("competition_distance")).alias("log_distance"),
    )


def _aggregate_store_history(df: DataFrame) -> DataFrame:
    """Compute each store's log sales mean and trend, plus row counts and residual sums by pattern.

    The trend is the least-squares slope of log sales (`y`) on the day number (`x`). Patterns use
    conditional aggregation, so each task holds and shuffles one row per store, not one per store
    and pattern. Any task may see every store, so task count scales with cores, not input size.
    """
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, MIN_AGGREGATION_TASKS
    )
    patterns = range(N_PATTERNS)
    counts_sql = ", ".join(f"sum(if(pattern = {i}, 1, 0))" for i in patterns)
    totals_sql = ", ".join(f"sum(if(pattern = {i}, y, 0d))" for i in patterns)
    store_stats_df = (
        df.withColumns(day_features())
        .selectExpr(
            "store",
            f"coalesce({PATTERN}, -1) as pattern",
            "double(day_number) as x",
            "ln(sales) as y",
        )
        .coalesce(n_tasks)
        .groupBy("store")
        .agg(
            F.expr("count(*) as n_rows"),
            F.expr(
                "count_if(pattern >= 0 and abs(x + y) < double('infinity')) as n_finite"
            ),
            F.expr("sum(x) / count(*) as mean_day"),
            F.expr("sum(y) / count(*) as mean_level"),
            F.expr(
                f"""(sum(x * y) - sum(x) * sum(y) / count(*))
                / (sum(x * x) - sum(x) * sum(x) / count(*) + {TREND_DAMPING}) as trend"""
            ),
            F.expr(f"array({counts_sql}) as pattern_rows"),
            F.expr(f"array({totals_sql}) as pattern_totals"),
        )
    )
    return store_stats_df.selectExpr(
        "* except (n_finite, pattern_totals)",
        "n_rows - n_finite as n_unusable",
        "zip_with(pattern_totals, pattern_rows, (y, n) -> y - n * mean_level) as pattern_excess",
    )


class FeatureSource(Persistent, ABC):
    """Provides features for a trained model, with `scales` computed from `n_rows` training rows."""

    n_rows: int
    scales: Scales

    @abstractmethod
    def attach(self, df: DataFrame) -> DataFrame:
        """Return `df` with the `FEATURES` columns."""

    def shuffles_rows(self) -> bool:
        """Return whether `attach` requires a shuffle."""
        return False

    def deal(
        self,
        df: DataFrame,
        n_rows: int,
        shard_rows: int = SHARD_ROWS,
        n_portions: int = 1,
    ) -> AbstractContextManager[Blocks]:
        """Partition the sales and features of approximately `n_rows` rows into cached blocks."""
        n_shards = math.ceil(n_rows / shard_rows)
        columns = ["sales", *FEATURES]
        return Blocks.deal(
            self.attach(df), columns, n_shards, n_portions, shard_rows, compact=True
        )


@dataclass(frozen=True, eq=False)
class StoreProfiles(FeatureSource):
    """Lookup table of per-store attributes and sales means, with chain-wide defaults."""

    table: DataFrame
    n_rows: int
    scales: Scales
    chain_effects: list[float]
    max_drift: float

    @classmethod
    def learn(
        cls, df: DataFrame, stores: DataFrame, max_drift: float
    ) -> "StoreProfiles":
        """Aggregate the training data by store and validate it in a single pass."""
        profiles_df = materialize(
            _aggregate_store_history(df).join(store_attributes(stores), "store", "full")
        )
        effects_sql = ", ".join(
            f"zeroifnull(try_divide(sum(pattern_excess[{i}]), sum(pattern_rows[{i}])))"
            for i in range(N_PATTERNS)
        )
        source_columns = {"store_level": "mean_level", "log_distance": "log_distance"}
        n_rows, n_invalid, mean_day, chain_effects, *stats = profiles_df.selectExpr(
            "sum(n_rows)",
            "sum(n_unusable)",
            "avg(mean_day)",
            f"array({effects_sql})",
            *map(_spread, source_columns.values()),
        ).first()
        if not n_rows:
            raise UnusableTrainingData("there are no training rows")
        if n_invalid:
            raise UnusableTrainingData(
                f"{n_invalid} rows lack a date, weekday or positive sales"
            )
        scales = Scales.around(
            mean_day, _validate_stats(dict(zip(source_columns, stats)))
        )
        return cls(
            profiles_df.drop("n_rows", "n_unusable"),
            n_rows,
            scales,
            chain_effects,
            max_drift,
        )

    def without_own_sales(self) -> "StoreProfiles":
        """Return profiles that keep store attributes but fall back to chain-wide sales means."""
        sales_columns = (
            "mean_day",
            "mean_level",
            "trend",
            "pattern_rows",
            "pattern_excess",
        )
        null_columns = {
            name: lit(None).cast(self.table.schema[name].dataType)
            for name in sales_columns
        }
        return replace(self, table=self.table.withColumns(null_columns))

    def isolated(self) -> "StoreProfiles":
        """Return profiles with each store's sales means computed independently of other stores."""
        # Shrinking toward the store's own effect equals scaling up its residuals with a zero prior.
        residuals_sql = f"""zip_with(pattern_excess, pattern_rows,
            (excess, n) -> zeroifnull(try_divide(excess * (n + {PRIOR_ROWS}), n)))"""
        profiles_df = self.table.withColumn("pattern_excess", F.expr(residuals_sql))
        return replace(self, table=profiles_df, chain_effects=[0.0] * N_PATTERNS)

    def store_sizes(self) -> DataFrame:
        """Return the row count (`n_rows`) of each `store` that has training data."""
        row_count_sql = "aggregate(pattern_rows, 0L, (total, n) -> total + n) as n_rows"
        return self.table.dropna(subset=["store", "mean_level"]).selectExpr(
            "store", row_count_sql
        )

    def shuffles_rows(self) -> bool:
        return not fits_memory(self.table, PROFILE_SIZE)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the `FEATURES` columns, imputing missing values so that none is null."""
        defaults = {
            "log_distance": self.scales.mean("log_distance"),
            "type_no": len(STORE_TYPES),
            "assortment_no": len(ASSORTMENTS),
            "long_promo": 0,
            "store_level": self.scales.mean("store_level"),
        }
        store_effects_sql = ", ".join(
            f"(pattern_excess[{i}] + {PRIOR_ROWS * effect}d) / (pattern_rows[{i}] + {PRIOR_ROWS})"
            for i, effect in enumerate(self.chain_effects)
        )
        lookup_df = self.table.selectExpr(
            "* except (pattern_excess, pattern_rows)",
            f"array({store_effects_sql}) as own_effects",
        )
        drift = "trend * (day_number - mean_day)"
        clipped_drift = (
            f"sign({drift}) * least(abs({drift}), double('{self.max_drift}'))"
        )
        return (
            join_store_lookup(df, lookup_df, PROFILE_SIZE)
            .withColumns(day_features())
            .withColumn("chain_effect", lit(self.chain_effects)[F.expr(PATTERN)])
            .withColumn(
                "usual_effect",
                F.expr(f"coalesce(own_effects[{PATTERN}], chain_effect)"),
            )
            .withColumn("store_level", F.expr(f"mean_level + {clipped_drift}"))
            .fillna(defaults)
            .select(*df.columns, *FEATURES)
        )


@dataclass(frozen=True, eq=False)
class GivenFeatures(FeatureSource):
    """Pass-through source for features precomputed by an upstream stage."""

    n_rows: int
    scales: Scales

    @classmethod
    def measure(cls, df: DataFrame) -> "GivenFeatures":
        """Compute scaling statistics and validate the features in a single pass."""
        if missing := [name for name in FEATURES if name not in df.columns]:
            raise UnusableTrainingData(
                f"no earlier stage has added {', '.join(missing)}"
            )
        column_exprs = {**{name: name for name in FEATURES}, "sales": "ln(sales)"}
        scaled_columns = ("store_level", "log_distance")
        filled_exprs = {
            name: f"coalesce({expr}, double('nan'))"
            for name, expr in column_exprs.items()
        }
        # The mean is enough to detect missing or non-finite values, and is cheaper than the stddev.
        agg_exprs = [
            _spread(expr) if name in scaled_columns else _mean(expr)
            for name, expr in filled_exprs.items()
        ]
        n_rows, *agg_values = df.selectExpr("count(*)", *agg_exprs).first()
        if not n_rows:
            raise UnusableTrainingData("there are no training rows")
        stats = _validate_stats(dict(zip(column_exprs, agg_values)))
        scaling_stats = {name: stats[name] for name in scaled_columns}
        return cls(n_rows, Scales.around(stats["day_number"][0], scaling_stats))

    def attach(self, df: DataFrame) -> DataFrame:
        return df


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Return each extra feature column's mean and stddev. Raises on null or non-finite values."""
    agg_exprs = [_spread(f"coalesce({name}, double('nan'))") for name in columns]
    return _validate_stats(dict(zip(columns, df.selectExpr(*agg_exprs).first())))


def _mean(value: str) -> str:
    return f"array(zeroifnull(avg({value})))"


def _spread(value: str) -> str:
    return f"array(zeroifnull(avg({value})), zeroifnull(stddev_pop({value})))"


def _validate_stats(stats: dict[str, list[float]]) -> dict[str, list[float]]:
    if invalid_columns := [
        name for name, values in stats.items() if not math.isfinite(sum(values))
    ]:
        raise UnusableTrainingData(
            f"missing or non-finite values in {', '.join(invalid_columns)}"
        )
    return stats


class TrainingSet:
    """Training data for trading days, with an optional stores table.

    Store profiles are computed lazily and shared by every forecaster fitted on this set.
    `max_drift` caps the trend's effect on a store's log sales at any date; `math.inf` disables the
    cap. If `own_sales` is false, stores are described only by their attributes, as in a cold start.
    """

    def __init__(
        self,
        df: DataFrame,
        stores: DataFrame | None = None,
        max_drift: float = 1.0,
        own_sales: bool = True,
    ) -> None:
        self.spark = df.sparkSession
        self.rows = df
        self.stores = stores
        self.max_drift = max_drift
        self.own_sales = own_sales
        self._profiles: StoreProfiles | None = None
        self._building = Lock()
        self._dealing = Lock()
        self._deals = {}
        self._n_users = Counter()

    def with_rows(self, df: DataFrame) -> "TrainingSet":
        """Return a new training set for `df` with the same stores and settings."""
        return type(self)(df, self.stores, self.max_drift, self.own_sales)

    @property
    def profiles(self) -> StoreProfiles:
        """The lazily computed store profiles. Raises `UnusableTrainingData` on invalid data."""
        with self._building:
            if self._profiles is None:
                self._profiles = self._learn()
            return self._profiles

    @property
    def features(self) -> DataFrame:
        """The training rows with their feature columns."""
        return self.profiles.attach(self.rows)

    @contextmanager
    def dealt(
        self, shard_rows: int = SHARD_ROWS, n_portions: int = 1
    ) -> Iterator[Blocks]:
        """Yield sales and features as cached blocks for iterative training.

        Concurrent fits with the same layout share the blocks, which are reference-counted and
        released when the last fit finishes.
        """
        profiles = self.profiles
        layout = (shard_rows, n_portions)
        with self._dealing:
            if layout not in self._deals:
                stack, blocks_context = ExitStack(), profiles.deal(
                    self.rows, profiles.n_rows, *layout
                )
                self._deals[layout] = stack, stack.enter_context(blocks_context)
            stack, blocks = self._deals[layout]
            self._n_users[layout] += 1
        try:
            yield blocks
        finally:
            with self._dealing:
                self._n_users[layout] -= 1
                if not self._n_users[layout]:
                    del self._deals[layout]
                    stack.close()

    def _learn(self) -> FeatureSource:
        stores = self.stores
        if stores is None:
            stores = create_small_dataframe(self.spark, [], SCHEMAS["stores"])
        profiles = StoreProfiles.learn(self.rows, stores, self.max_drift)
        return profiles if self.own_sales else profiles.without_own_sales()


class PreparedTrainingSet(TrainingSet):
    """Training set with precomputed features. Inference data must also include those features."""

    def _learn(self) -> FeatureSource:
        return GivenFeatures.measure(self.rows)
