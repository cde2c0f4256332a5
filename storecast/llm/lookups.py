"""Narrow lookup tables of ids and numeric values for joining to much larger tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from storecast.operators.skew import attach
from storecast.sources.scratch import materialize

BROADCAST_ROWS_SETTING = "spark.storecast.broadcastLookupRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


class Lookup:
    """A lookup table with a few fixed-width columns, materialized to shared storage and counted.

    Because the columns are fixed-width, the row count bounds the table size. A lookup within the
    `BROADCAST_ROWS_SETTING` limit is broadcast to avoid shuffling the text on the other side of the
    join. Larger lookups use a shuffle join, salting keys that are skewed on the other side.
    """

    def __init__(self, df: DataFrame, key: str):
        self.rows = materialize(df)
        self.key = key
        self.size = self.rows.count()

    def onto(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table. `how` must be inner, left, left_semi or left_anti."""
        limit = df.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
        )
        if self.size <= int(limit):
            return df.join(broadcast(self.rows), self.key, how)
        return attach(df, self.rows, [self.key], how)
