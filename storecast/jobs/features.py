"""Jobs that write feature tables and update them incrementally with late-arriving data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from storecast.functions.calendar import calendar_parts
from storecast.jobs.series_table import SeriesTable
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.features import (
    COMPACT_FEATURES,
    LABEL,
    STORE_MONTH,
    with_compact_features,
    compute_monthly_means,
    find_rows_without_features,
)
from storecast.operators.series import StoreSeries
from storecast.operators.skew import (
    attach,
    get_shuffle_partitions,
    materialize_unless_small,
)
from storecast.session import run_concurrently
from storecast.sources.scratch import materialize
from storecast.sources.stored import StoredDocument, StoredTable

log = logging.getLogger(__name__)


def write_feature_table(
    history: DataFrame, stores: DataFrame, out_dir: str
) -> DataFrame:
    """Write the compact features, quarantined rows and counts, and return the saved features."""
    spark = history.sparkSession
    trading_rows = filter_trading_rows(history)

    def write_features() -> DataFrame:
        features = with_compact_features(trading_rows, stores)
        table = StoredTable(spark, f"{out_dir}/features")
        return table.replace(
            features.select("row_id", "sale_date", *COMPACT_FEATURES, LABEL)
        )

    def write_quarantine() -> int:
        table = StoredTable(spark, f"{out_dir}/features_quarantine")
        return table.replace(find_rows_without_features(trading_rows, stores)).count()

    features, n_quarantined = run_concurrently(
        spark, [write_features, write_quarantine]
    )
    n_rows, n_stores = features.agg(count("*"), count_distinct("store")).first()
    counts = {
        "n_rows": n_rows,
        "n_stores": n_stores,
        "n_features": len(COMPACT_FEATURES),
        "n_quarantined": n_quarantined,
    }
    StoredDocument(spark, f"{out_dir}/feature_counts").write(counts)
    log.info("wrote the feature table: %s", counts)
    return features


def write_features_by_store(
    history: DataFrame, stores: DataFrame, out_dir: str
) -> StoreSeries:
    """Write the compact features and sales bucketed by store, and return the saved series.

    Non-skewed stores are repartitioned first, so their rows shuffle only once, before the feature
    columns are added.
    """

    def with_features(df: DataFrame, whole_stores: bool) -> DataFrame:
        features = with_compact_features(df, stores, whole_stores=whole_stores)
        return features.select(
            "row_id", "sale_date", "sales", *COMPACT_FEATURES, LABEL, "day_no"
        )

    raw_series = StoreSeries.of(filter_trading_rows(history))
    repartitioned = raw_series.ordinary.repartition(
        get_shuffle_partitions(history), "store"
    )
    non_skewed = with_features(repartitioned, whole_stores=True)
    skewed = (
        None
        if raw_series.crowded is None
        else with_features(raw_series.crowded, whole_stores=False)
    )
    table = SeriesTable(history.sparkSession, f"{out_dir}/features_by_store")
    return table.replace(StoreSeries(non_skewed, skewed))


class MonthlyFeatureTable:
    """Trading rows with per-store monthly means, updated incrementally to match a full rebuild."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, key=STORE_MONTH)

    def build(self, history: DataFrame) -> DataFrame:
        """Rebuild the table from scratch and return it."""
        return self.table.replace(self._with_means(self._facts(history, "kept")))

    def merge(self, reports: DataFrame) -> DataFrame:
        """Insert the trading rows whose `row_id` is new, and return the table.

        Only the affected store-months are recomputed and upserted. `merge_action` records each
        row's latest action: `inserted`, `updated`, or `kept` if unchanged since the build.
        """
        existing = self.table.read()
        incoming = self._facts(reports, "inserted")
        # Filter the existing IDs by the small set of incoming IDs to avoid shuffling the table.
        matched_ids = existing.select("row_id").join(
            materialize_unless_small(incoming.select("row_id")), "row_id", "semi"
        )
        inserts = materialize(incoming.join(matched_ids, "row_id", "left_anti"))
        if inserts.isEmpty():
            return existing
        affected = attach(
            existing,
            materialize_unless_small(inserts.select(*STORE_MONTH).distinct()),
            STORE_MONTH,
            "semi",
        )
        updates = affected.withColumn("merge_action", lit("updated")).select(
            inserts.columns
        )
        self.table.upsert(
            self._with_means(inserts.unionByName(updates)).select(existing.columns)
        )
        return self.table.read()

    @staticmethod
    def _facts(history: DataFrame, action: str) -> DataFrame:
        return (
            filter_trading_rows(history)
            .withColumns({**calendar_parts(), "merge_action": lit(action)})
            .select(
                "row_id",
                *STORE_MONTH,
                "sale_date",
                "sales",
                "customers",
                "merge_action",
            )
        )

    @staticmethod
    def _with_means(facts: DataFrame) -> DataFrame:
        means = compute_monthly_means(facts).select(
            *STORE_MONTH, "avg_log_sales", "avg_customers"
        )
        return attach(facts, materialize_unless_small(means), STORE_MONTH, "inner")
