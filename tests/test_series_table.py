"""Tests for the series table bucketed by store: query plans, file layout and lifecycle."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from storecast.jobs.series_table import SORT_COLUMNS, SeriesTable
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.series import StoreSeries
from storecast.operators.skew import HOT_KEY_SETTING
from storecast.sources.tables import read_table
from tests.odd_tables import SKEWED_STORE
from tests.support import session_settings, values


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    history = filter_trading_rows(read_table(spark, odd_dir, "store_days"))
    return history.select("row_id", "store", "sale_date", "sales")


@pytest.fixture(scope="module")
def table(spark, rows, tmp_path_factory):
    """Write a series table, then drop its catalog entries to simulate a new session."""
    table = SeriesTable(spark, str(tmp_path_factory.mktemp("series") / "the chain's"))
    with session_settings(spark, {HOT_KEY_SETTING: "200"}):
        table.replace(StoreSeries.of(rows), n_buckets=4)
    for catalog_table in spark.catalog.listTables(pattern="series_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    return table


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_windows_over_non_skewed_stores_avoid_shuffle(rows, table):
    bucketed, unbucketed = (
        series.numbered().with_steps().with_lags([1, 7])
        for series in (table.series(), StoreSeries.of(rows))
    )
    assert "Exchange" not in get_executed_plan(
        bucketed.ordinary
    ) and "Exchange" in get_executed_plan(unbucketed.ordinary)
    columns = unbucketed.rows().columns
    assert values(bucketed.rows(), *columns) == values(unbucketed.rows(), *columns)


def test_each_bucket_is_one_sorted_file_and_excludes_skewed_store(table):
    series = table.series()
    assert set(values(series.crowded, "store")) == {SKEWED_STORE}
    files = [
        p
        for p in Path(table.path).glob("series_*/*.parquet")
        if "crowded" not in str(p)
    ]
    assert 1 < len(files) <= 4
    for bucket in map(pq.read_table, files):
        assert bucket == bucket.sort_by([(name, "ascending") for name in SORT_COLUMNS])
        assert SKEWED_STORE not in bucket["store"].to_pylist()


def test_replace_preserves_snapshot_for_existing_readers(spark, rows, out_dir):
    table = SeriesTable(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        table.series()
    snapshot = table.replace(StoreSeries.of(rows))
    table.replace(StoreSeries.of(rows.filter("store = -1")))
    assert (snapshot.rows().count(), table.series().rows().count()) == (rows.count(), 0)
