"""Exactly-once streaming sinks backed by stored tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from storecast.sources.stored import StoredTable

BatchTransform = Callable[[DataFrame], DataFrame]

MONTH_COLUMN = "month"


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable

    def drain(self) -> DataFrame:
        """Wait for the query to terminate and return the table without its partition columns."""
        self.query.awaitTermination()
        return self.table.read().drop(*self.table.partition_by)


@dataclass(frozen=True)
class Sink:
    """A stream's trigger interval and the folder that holds its `table` and `checkpoint`.

    With an `interval` such as `"10 minutes"`, the query runs until stopped. Otherwise it processes
    the available data and terminates. Restarting on the same folder resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def append(self, stream: DataFrame, transform: BatchTransform) -> LiveTable:
        """Transform and append each micro-batch, skipping replays of committed batches."""
        table = self._table(stream, key=[])

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.has_batch(batch_id):
                table.append(transform(batch_df), batch_id)

        return self._start(stream, "append", write_batch, table)

    def mirror(self, aggregate: DataFrame, key: list[str]) -> LiveTable:
        """Upsert the changed rows of a streaming aggregate. Replays are idempotent."""
        table = self._table(aggregate, key)
        return self._start(aggregate, "update", table.upsert, table)

    def accumulate(
        self,
        stream: DataFrame,
        transform: BatchTransform,
        key: list[str],
        merge_exprs: Mapping[str, Column],
    ) -> LiveTable:
        """Merge each micro-batch into the stored rows with matching keys.

        The table itself holds the state, which suits an unbounded key space. `transform` maps
        input rows to the table's columns plus a `sale_date`, whose month `key` must determine.
        `merge_exprs` aggregates those rows to one per key. The table is partitioned by `month`,
        and partitions with no updates are neither read nor rewritten.
        """
        key = [MONTH_COLUMN, *key]
        table = self._table(stream, key, partition_by=[MONTH_COLUMN])

        def merge_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*key).agg(
                *[expr.alias(name) for name, expr in merge_exprs.items()]
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                return
            updates = merge_by_key(
                transform(batch_df).withColumn(
                    MONTH_COLUMN, trunc("sale_date", "month")
                )
            )
            if not table.exists():
                table.upsert(table.laid_out(updates), batch_id)
                return
            try:
                months = [
                    month
                    for (month,) in updates.persist()
                    .select(MONTH_COLUMN)
                    .distinct()
                    .collect()
                ]
                existing = table.read(col(MONTH_COLUMN).isin(months)).join(
                    updates, key, "left_semi"
                )
                table.upsert(
                    table.laid_out(merge_by_key(updates.unionByName(existing))),
                    batch_id,
                )
            finally:
                updates.unpersist()

        return self._start(stream, "append", write_batch, table)

    def _table(self, stream: DataFrame, key: list[str], **table_options) -> StoredTable:
        return StoredTable(
            stream.sparkSession, f"{self.folder}/table", key, **table_options
        )

    def _start(
        self,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable,
        table: StoredTable,
    ) -> LiveTable:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        return LiveTable(query, table)
