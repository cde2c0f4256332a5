"""Means by store, year and period, with fallbacks for unseen periods and stores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    extract,
    lit,
    month,
    struct,
    try_divide,
    weekofyear,
    when,
)

from storecast.forecasters.folds import Folds
from storecast.forecasters.persistence import Persistent
from storecast.operators.skew import (
    attach,
    repartition_by_keys,
    materialize_unless_small,
)
from storecast.sources.scratch import materialize

# Sentinel year values for the map keys that roll up all years, and all of a store's rows.
ANY_YEAR = -(2**30)
ANY_PERIOD = ANY_YEAR - 1


@dataclass(frozen=True)
class Season(Persistent):
    """A grouping of dates by `weekday`, ISO `week` or `month` within a year.

    Unless `iso_year` is set, the calendar year is used, so late-December dates in ISO week 1 are
    grouped with January of the same year.
    """

    period: str
    iso_year: bool = False

    def keys(self) -> dict[str, Column]:
        """Return the `season_year` and `season_period` grouping expressions."""
        periods = {
            "weekday": col("day_of_week"),
            "week": weekofyear("sale_date"),
            "month": month("sale_date"),
        }
        year = extract(lit("YEAROFWEEK" if self.iso_year else "YEAR"), "sale_date")
        return {"season_year": year, "season_period": periods[self.period]}


def _group_keys() -> list[Column]:
    """Return the map keys of a row's groups within its store, from finest to coarsest."""
    year = col("season_year").cast("bigint")
    period = col("season_period")
    return [
        year * 2**32 + period,
        lit(ANY_YEAR * 2**32) + period,
        lit(ANY_PERIOD * 2**32),
    ]


@dataclass(frozen=True, eq=False)
class SeasonalMeans(Persistent):
    """Fitted seasonal means, stored as maps in one row per store so a lookup needs only one join.

    Lookups try (store, year, period), then fall back to (store, period), the store mean and
    finally the global mean.
    """

    season: Season
    names: Sequence[str]
    table: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        season: Season,
        measures: Mapping[str, Column],
        folds: Folds | None = None,
    ) -> "SeasonalMeans":
        """Compute the seasonal means of each expression in `measures`.

        If `folds` is given, means are computed per `fold`, still in a single pass over the data.
        """
        agg_exprs = {}
        for name, expr in measures.items():
            agg_exprs |= {
                f"{name}_sum": F.sum(expr.cast("double")),
                f"{name}_n": count(expr),
            }
        partial_agg_df = (
            df.withColumns(season.keys())
            .groupBy("store", *season.keys(), *(folds.columns if folds else []))
            .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        )
        fold_keys = ["fold"] if folds else []
        if folds:
            folds_df = folds.training_copies(materialize_unless_small(partial_agg_df))
            partial_agg_df = repartition_by_keys(
                folds_df, [*fold_keys, "store"], folds_df.count()
            )
        else:
            partial_agg_df = partial_agg_df.repartition("store")

        is_store_total = col("slot") == _group_keys()[-1]
        map_exprs = [
            f"map_from_entries(collect_list((slot, try_divide({name}_sum, {name}_n)))) as {name}_by_slot"
            for name in measures
        ]
        table = (
            partial_agg_df.withColumn("slot", explode(array(_group_keys())))
            .groupBy(*fold_keys, "store", "slot")
            .agg(*[F.sum(name).alias(name) for name in agg_exprs])
            .groupBy(*fold_keys, "store")
            .agg(
                *map(F.expr, map_exprs),
                *[
                    F.max(when(is_store_total, col(name))).alias(name)
                    for name in agg_exprs
                ],
            )
        )
        return cls(season, list(measures), materialize(table), fold_keys)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add a column for each mean, plus `<name>_basis` with the aggregation level used."""
        return attach_means(df, [self])

    def lookup(self) -> DataFrame:
        """Return the lookup table of join keys and map columns."""
        return self.table.select(*self.by, "store", *self._maps)

    def resolve(self, joined_df: DataFrame) -> DataFrame:
        """Replace the map columns joined from `lookup` with each row's most specific means."""
        levels = (f"year_{self.season.period}", self.season.period, "store")
        new_columns = []
        for name in self.names:
            means = [col(f"{name}_by_slot")[key] for key in _group_keys()]
            matched_levels = [
                when(mean.isNotNull(), level) for mean, level in zip(means, levels)
            ]
            new_columns.append(coalesce(*means, col("overall")[name]).alias(name))
            new_columns.append(
                coalesce(*matched_levels, lit("overall")).alias(f"{name}_basis")
            )
        enriched_df = self._with_overall(joined_df).withColumns(self.season.keys())
        return enriched_df.select(*joined_df.columns, *new_columns).drop(*self._maps)

    @property
    def _maps(self) -> list[str]:
        return [f"{name}_by_slot" for name in self.names]

    def _with_overall(self, df: DataFrame) -> DataFrame:
        means = [
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name)
            for name in self.names
        ]
        overall_df = self.table.groupBy(*self.by).agg(struct(means).alias("overall"))
        if self.by:
            return attach(df, materialize_unless_small(overall_df), self.by)
        return df.withColumn("overall", overall_df.scalar())


def attach_means(df: DataFrame, seasonal_means: Sequence[SeasonalMeans]) -> DataFrame:
    """Add several sets of seasonal means fitted on the same data, joining `df` only once."""
    join_keys = [*seasonal_means[0].by, "store"]
    first, *rest = [means.lookup() for means in seasonal_means]
    lookup_df = (
        materialize_unless_small(
            reduce(lambda acc, x: acc.join(x, join_keys), rest, first)
        )
        if rest
        else first
    )
    joined_df = attach(df, lookup_df, join_keys)
    for means in seasonal_means:
        joined_df = means.resolve(joined_df)
    return joined_df
