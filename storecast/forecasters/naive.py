"""Baselines that predict a store's mean sales for the same weekday or week of the year."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, zeroifnull

from storecast.forecasters.base import Forecaster, Model
from storecast.forecasters.folds import Folds
from storecast.forecasters.inputs import TrainingSet
from storecast.forecasters.persistence import Persistent
from storecast.forecasters.seasonal import Season, SeasonalMeans
from storecast.operators.skew import attach, materialize_unless_small


@dataclass(frozen=True, eq=False)
class ExactMeans(Persistent):
    """Mean sales by store, year and period, defaulting to 0 for unseen groups."""

    season: Season
    table: DataFrame

    @classmethod
    def learn(cls, df: DataFrame, season: Season) -> "ExactMeans":
        """Compute the mean sales of each group."""
        grouped = df.withColumns(season.keys()).groupBy("store", *season.keys())
        return cls(
            season,
            materialize_unless_small(grouped.agg(avg("sales").alias("season_mean"))),
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the `season_mean` column."""
        keys = self.season.keys()
        joined_df = attach(df.withColumns(keys), self.table, ["store", *keys])
        return joined_df.select(
            *df.columns, zeroifnull("season_mean").alias("season_mean")
        )


@dataclass(frozen=True, eq=False)
class SeasonalMeanModel(Model):
    """Predicts the fitted mean for each row's store and season."""

    def estimate(self) -> Column:
        return col("season_mean")

    def details(self) -> list[Column]:
        has_fallback = isinstance(self.inputs, SeasonalMeans)
        return [col("season_mean_basis").alias("basis")] if has_fallback else []


@dataclass(frozen=True)
class SeasonalMean(Forecaster):
    """Forecasts mean sales by store, year and period.

    If `fallback` is true, unseen groups use the mean at the next coarser level. Otherwise their
    prediction is 0.
    """

    period: ClassVar[str]
    keeps_stores_apart = True
    fallback: bool = True
    iso_year: bool = False

    def fit(self, training: TrainingSet) -> Model:
        return self._fit(training.rows)

    @classmethod
    def forecast_folds(
        cls, candidates: Sequence["SeasonalMean"], data: TrainingSet, folds: Folds
    ) -> DataFrame:
        """Forecast each fold's test rows, fitting all folds in a single aggregation."""
        if not all(candidate.fallback for candidate in candidates):
            return super().forecast_folds(candidates, data, folds)
        test_df = folds.test_rows(data.rows)
        forecasts = [
            candidate._fit(data.rows, folds)
            .transform(test_df)
            .select(*test_df.columns, lit(trial_no).alias("trial_no"), "prediction")
            for trial_no, candidate in enumerate(candidates, start=1)
        ]
        return reduce(DataFrame.unionByName, forecasts)

    def _fit(self, df: DataFrame, folds: Folds | None = None) -> Model:
        season = Season(self.period, self.iso_year)
        if not self.fallback:
            return SeasonalMeanModel(self.family, ExactMeans.learn(df, season))
        means = SeasonalMeans.learn(df, season, {"season_mean": col("sales")}, folds)
        return SeasonalMeanModel(self.family, means)


@dataclass(frozen=True)
class WeekdayMean(SeasonalMean):
    """Forecasts the store's mean sales for the same weekday and year."""

    family = "naive_weekday"
    period = "weekday"


@dataclass(frozen=True)
class WeekMean(SeasonalMean):
    """Forecasts the store's mean sales for the same ISO week and year."""

    family = "naive_week"
    period = "week"
