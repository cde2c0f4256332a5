"""Jobs that turn delivered CSV files into forecasts and into input tables for other jobs."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from storecast.forecasters.deliveries import (
    FAMILY,
    DeliveryModels,
    DeliveryWeights,
    fit_deliveries,
)
from storecast.jobs.ingest import DELIVERY_KEY, DeliveryLoad, deduplicate_stores
from storecast.operators.cleaning import filter_trading_rows
from storecast.session import run_concurrently
from storecast.sources.csv_layouts import HISTORY, REQUESTS, STORES, Layout
from storecast.sources.stored import StoredTable
from storecast.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

SUBMISSIONS = {
    "partition_by": DELIVERY_KEY,
    "file_format": "csv",
    "options": {"header": "true"},
}


def forecast_deliveries(load: DeliveryLoad) -> DataFrame:
    """Ingest each delivery, fit a forecaster on its history alone, and forecast its requests.

    Also writes `models`, one directory of CSV `submissions` per delivery, and the
    `untrained_deliveries` that have no trading rows. Their open-store requests get no prediction.
    """
    ingest_tasks = [
        partial(load.ingest, layout) for layout in (HISTORY, STORES, REQUESTS)
    ]
    (history, _), (raw_stores, _), (requests, _), _ = run_concurrently(
        load.spark, [*ingest_tasks, load.report_incomplete]
    )
    models = fit_deliveries(
        filter_trading_rows(history), deduplicate_stores(raw_stores)
    )

    def write_forecasts() -> DataFrame:
        columns = (
            "line_id",
            *DELIVERY_KEY,
            "forecast_id",
            "store",
            "sale_date",
            "n_train",
        )
        forecasts = load.store(
            "forecasts", models.transform(requests).select(*columns, "prediction")
        )
        submissions = forecasts.selectExpr(
            *DELIVERY_KEY, "forecast_id as Id", "prediction as Sales"
        )
        load.store(
            "submissions", submissions.hint("rebalance", *DELIVERY_KEY), **SUBMISSIONS
        )
        return forecasts

    def report_untrained() -> None:
        untrained = load.deliveries.join(
            models.inputs.deliveries, list(DELIVERY_KEY), "left_anti"
        )
        if n_untrained := load.store("untrained_deliveries", untrained).count():
            log.warning(
                "%d deliveries have nothing to train on; see %s",
                n_untrained,
                load.out_dir,
            )

    return run_concurrently(
        load.spark,
        [
            write_forecasts,
            report_untrained,
            partial(load.store, "models/stores", models.inputs.stores),
            partial(load.store, "models/deliveries", models.inputs.deliveries),
        ],
    )[0]


@dataclass(frozen=True)
class LoadedDelivery:
    """A reader for one delivery's ingestion and forecast outputs under `out_dir`."""

    spark: SparkSession
    out_dir: str
    delivery_id: int | str

    def model(self) -> DeliveryModels:
        """Load the delivery's saved model, which applies to rows with its `delivery_id`."""
        tables = self._read("models/stores"), self._read("models/deliveries")
        return DeliveryModels(FAMILY, DeliveryWeights(*tables))

    def submission(self) -> DataFrame:
        """Read the delivery's current submission from its CSV files."""
        return self._read("submissions", **SUBMISSIONS).select("Id", "Sales")

    def tables(self) -> dict[str, DataFrame]:
        """Return the accepted rows as input tables for the training and model selection jobs."""
        history = self._accepted(HISTORY).withColumns(
            {
                "row_id": col("line_id"),
                "received_at": col("sale_date").cast("timestamp_ntz"),
            }
        )
        tables = {
            "store_days": history,
            "stores": deduplicate_stores(self._accepted(STORES)),
            "future_days": self._accepted(REQUESTS),
        }
        return {
            name: df.select(StructType.fromDDL(SCHEMAS[name]).names)
            for name, df in tables.items()
        }

    def export(self, data_dir: str) -> None:
        """Write `tables` to a new data directory that any job or query can use as input."""
        for name, df in self.tables().items():
            df.write.parquet(f"{data_dir}/{name}.parquet")

    def _accepted(self, layout: Layout) -> DataFrame:
        return self._read(layout.table, partition_by=["status"]).filter(
            "status = 'accepted'"
        )

    def _read(self, name: str, **table_options) -> DataFrame:
        table = StoredTable(
            self.spark, f"{self.out_dir}/{name}", DELIVERY_KEY, **table_options
        )
        return table.read(col("delivery_id") == self.delivery_id)
