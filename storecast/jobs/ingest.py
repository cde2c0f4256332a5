"""Jobs that ingest delivered CSV files into typed tables and feature tables."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, when

from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.features import (
    COMPACT_FEATURES,
    LABEL,
    with_compact_features,
    find_rows_without_features,
)
from storecast.session import run_concurrently
from storecast.sources.csv_layouts import HISTORY, REQUESTS, STORES, Layout
from storecast.sources.deliveries import DeliveredFiles, DeliveredLines
from storecast.sources.scratch import materialize
from storecast.sources.stored import StoredDocument, StoredTable

log = logging.getLogger(__name__)

DELIVERY_KEY = ("delivery_id",)


class DeliveryLoad:
    """An ingestion run over a set of deliveries, read from files or a DataFrame of raw lines.

    In every table under `out_dir`, the run replaces all rows for its own deliveries and leaves
    other deliveries unchanged. Reruns therefore create no duplicates, and a corrected delivery
    clears its quarantined rows. Methods return only this run's rows, read back from storage.
    """

    def __init__(self, source: DataFrame | DeliveredFiles, out_dir: str) -> None:
        self.source = (
            DeliveredLines(source) if isinstance(source, DataFrame) else source
        )
        self.deliveries = self.source.deliveries()
        self.spark = self.deliveries.sparkSession
        self.out_dir = out_dir

    @classmethod
    def of_folder(
        cls, spark: SparkSession, data_dir: str, out_dir: str
    ) -> "DeliveryLoad":
        """Create a run for the CSV files in `data_dir` or its subdirectories, with new line IDs."""
        last_id_doc = StoredDocument(spark, f"{out_dir}/last_line_id")
        files = DeliveredFiles(spark, data_dir, last_id_doc.read(0))
        last_id_doc.write(files.last_id)
        return cls(files, out_dir)

    def report_incomplete(self) -> DataFrame:
        """Save the deliveries that are missing an expected file, and log their count."""
        incomplete = self.store("incomplete_deliveries", self.source.incomplete())
        if n_incomplete := incomplete.count():
            log.warning(
                "%d deliveries lack an expected file; see %s",
                n_incomplete,
                self.out_dir,
            )
        return incomplete

    def ingest(self, layout: Layout) -> tuple[DataFrame, DataFrame]:
        """Ingest one file type and return the typed rows and the quarantined lines.

        Both are written in one pass, to the `status=accepted` and `status=quarantined` partitions.
        """
        parsed = self.source.scan(layout).select(
            *DELIVERY_KEY,
            "line_id",
            "line_no",
            *layout.names,
            when(~col("accepted"), col("line_text")).alias("line_text"),
            "reason",
            when(col("accepted"), "accepted").otherwise("quarantined").alias("status"),
        )
        saved = self.store(layout.table, parsed, partition_by=["status"])
        is_accepted = col("status") == "accepted"
        return (
            saved.filter(is_accepted).select("line_id", *DELIVERY_KEY, *layout.names),
            saved.filter(~is_accepted).select(
                "line_id", *DELIVERY_KEY, "line_no", "line_text", "reason"
            ),
        )

    def extract_features(self) -> DataFrame:
        """Compute each delivery's features and write them to the feature table.

        Each delivery is an independent dataset. For duplicate stores, the latest line is used.
        """
        (history, _), (raw_stores, _), _ = run_concurrently(
            self.spark,
            [
                lambda: self.ingest(HISTORY),
                lambda: self.ingest(STORES),
                self.report_incomplete,
            ],
        )
        stores = materialize(deduplicate_stores(raw_stores))
        trading_rows = filter_trading_rows(history)
        features = with_compact_features(trading_rows, stores, DELIVERY_KEY).select(
            "line_id", *DELIVERY_KEY, "sale_date", *COMPACT_FEATURES, LABEL
        )
        quarantined = find_rows_without_features(trading_rows, stores, DELIVERY_KEY)
        saved_features, _ = run_concurrently(
            self.spark,
            [
                lambda: self.store("features", features),
                lambda: self.store("features_quarantine", quarantined),
            ],
        )
        return saved_features

    def store(self, name: str, df: DataFrame, **table_options) -> DataFrame:
        """Upsert `df` into the named table, replacing all rows for this run's deliveries."""
        table = StoredTable(
            self.spark, f"{self.out_dir}/{name}", DELIVERY_KEY, **table_options
        )
        return table.upsert(df, keys=self.deliveries)


def deduplicate_stores(raw_stores: DataFrame) -> DataFrame:
    """Return the latest record, by `line_id`, for each delivery and store."""
    attributes = [
        max_by(name, "line_id").alias(name) for name in STORES.names if name != "store"
    ]
    return raw_stores.groupBy(*DELIVERY_KEY, "store").agg(*attributes)


def ingest_folder(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest the delivered files in `data_dir` or its subdirectories and return reject counts."""
    load = DeliveryLoad.of_folder(spark, data_dir, out_dir)
    load.report_incomplete()

    def ingest_and_get_rejects(layout: Layout) -> DataFrame:
        return load.ingest(layout)[1].withColumn("file_name", lit(layout.file_name))

    rejects = run_concurrently(
        spark,
        [
            partial(ingest_and_get_rejects, layout)
            for layout in (HISTORY, STORES, REQUESTS)
        ],
    )
    return reduce(DataFrame.unionByName, rejects).groupBy("file_name", "reason").count()


def extract_features_from_folder(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Build the feature table from the CSV files in `data_dir` or its subdirectories."""
    return DeliveryLoad.of_folder(spark, data_dir, out_dir).extract_features()
