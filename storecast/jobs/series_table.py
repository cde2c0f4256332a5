"""Time series bucketed by store, so the shuffle for window functions happens once, at write time.

Non-skewed stores are saved in a bucketed, sorted Parquet table. The catalog tells Spark that each
store is contained in one bucket, so windows, aggregations and joins by store need no exchange. A
skewed store would make its bucket too large for one task, so its rows are saved separately in files
partitioned by date range and handled through `StoreSeries.crowded`.
"""

from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from storecast.operators.series import StoreSeries
from storecast.operators.skew import get_shuffle_partitions
from storecast.sources.files import qualify_path
from storecast.sources.stored import StoredDocument

SORT_COLUMNS = ("store", "day_no", "row_id")


@dataclass(frozen=True)
class SeriesTable:
    """A bucketed table under `path` for rows with `store`, `sale_date` and `row_id` columns.

    Each write creates a new directory and is committed once the `_layout` document points to it.
    That document holds all the catalog metadata, so later sessions can open the table without a
    metastore.
    """

    spark: SparkSession
    path: str

    def replace(self, series: StoreSeries, n_buckets: int | None = None) -> StoreSeries:
        """Overwrite the table with `series`, using one bucket per shuffle partition by default."""
        n_buckets = n_buckets or get_shuffle_partitions(series.ordinary)
        name = f"series_{uuid4().hex}"
        table_dir = self._folder(name)
        # Partitioning and bucketing use the same hash, so each task writes one bucket as one file.
        writer = series.ordinary.repartition(n_buckets, "store").write.format("parquet")
        writer.bucketBy(n_buckets, "store").sortBy(*SORT_COLUMNS).saveAsTable(
            name, path=table_dir
        )
        if series.crowded is not None:
            range_partitioned = series.crowded.repartitionByRange(
                *SORT_COLUMNS
            ).sortWithinPartitions(*SORT_COLUMNS)
            range_partitioned.write.parquet(f"{table_dir}_crowded")

        metadata = {
            "name": name,
            "columns": series.ordinary.schema.toNullable().toDDL(),
            "n_buckets": n_buckets,
            "has_crowded": series.crowded is not None,
        }
        self._layouts.write(metadata)
        return self.series()

    def series(self) -> StoreSeries:
        """Return the current snapshot, ready for window functions. Later writes don't affect it."""
        metadata = self._layouts.read()
        if metadata is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        name = metadata["name"]
        schema_ddl = metadata["columns"]
        table_dir = self._folder(metadata["name"])
        location = table_dir.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet
            CLUSTERED BY (store) SORTED BY ({", ".join(SORT_COLUMNS)}) INTO {metadata["n_buckets"]} BUCKETS
            LOCATION '{location}'"""
        )
        if not metadata["has_crowded"]:
            return StoreSeries(self.spark.table(name), None)
        skewed = self.spark.read.schema(schema_ddl).parquet(f"{table_dir}_crowded")
        return StoreSeries(self.spark.table(name), skewed)

    @property
    def _layouts(self) -> StoredDocument:
        return StoredDocument(self.spark, f"{self.path}/_layout")

    def _folder(self, name: str) -> str:
        # The catalog would resolve a relative path against the warehouse directory.
        return f"{unquote(qualify_path(self.spark, self.path))}/{name}"
