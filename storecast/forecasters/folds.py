"""Train/test fold assignment for cross-validation and backtesting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, explode


@dataclass(frozen=True, eq=False)
class Folds:
    """Assigns each row an array of training folds (`trains`) and a nullable test fold (`tests`).

    Both expressions depend only on `columns`, so rows can be pre-aggregated by those columns
    before being replicated across folds.
    """

    columns: Sequence[str]
    trains: Column
    tests: Column

    def training_copies(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per training `fold`."""
        return df.withColumn("fold", explode(self.trains))

    def training_rows(self, df: DataFrame, fold) -> DataFrame:
        """Return the training rows for the given fold."""
        return df.filter(array_contains(self.trains, fold))

    def test_rows(self, df: DataFrame) -> DataFrame:
        """Return all test rows with their assigned `fold`."""
        return df.withColumn("fold", self.tests).filter(col("fold").isNotNull())
