"""The persisted table of training batches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from storecast.operators.batches import pack_batches, with_batch_ids
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.features import COMPACT_FEATURES, LABEL, build_compact_series
from storecast.operators.skew import attach, materialize_unless_small
from storecast.sources.stored import StoredTable

log = logging.getLogger(__name__)


class BatchTable:
    """A table with one record per batch: its store and 50 `rows` with features and label.

    Writes are atomic, so either all of a store's batches are saved or none are.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path)

    def load_or_build(
        self, history: DataFrame, stores: DataFrame, rebuild: bool = False
    ) -> DataFrame:
        """Return the saved batches with `batch_id`, building them if absent or `rebuild` is set."""
        if rebuild or not self.table.exists():
            self.table.replace(self._cut(history, stores))
        else:
            log.info("reusing the batches saved in %s", self.table.path)
        return with_batch_ids(self.table.read())

    def add_missing_stores(self, history: DataFrame, stores: DataFrame) -> None:
        """Build and append batches for the stores in `history` that have none yet.

        Call this on successive groups of stores to make a long build resumable.
        """
        if self.table.exists():
            history = attach(history, self._saved_stores(), ["store"], "left_anti")
        self.table.append(self._cut(history, stores))

    def resume(self, history: DataFrame, stores: DataFrame) -> DataFrame:
        """Resume an interrupted build and return all batches with `batch_id` and `origin`."""
        if not self.table.exists():
            return self.load_or_build(history, stores).withColumn(
                "origin", lit("fresh")
            )
        saved_stores = self._saved_stores().withColumn("origin", lit("saved"))
        self.add_missing_stores(history, stores)
        batches = attach(with_batch_ids(self.table.read()), saved_stores, ["store"])
        return batches.fillna({"origin": "fresh"})

    def _saved_stores(self) -> DataFrame:
        return materialize_unless_small(
            self.table.read().filter(col("batch_no") == 0).select("store")
        )

    @staticmethod
    def _cut(history: DataFrame, stores: DataFrame) -> DataFrame:
        series = build_compact_series(
            filter_trading_rows(history).drop("is_open", "received_at"), stores
        )
        return pack_batches(series, ["row_id", "sale_date", *COMPACT_FEATURES, LABEL])
