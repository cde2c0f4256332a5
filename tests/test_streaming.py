"""Streaming results must match batch results regardless of micro-batching, restarts and replays."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storecast.plans import get_equivalent_sql, streams
from storecast.sources.stored import StoredDocument
from storecast.sources.tables import stream_table
from storecast.streaming.reports import maintain_history
from storecast.streaming.sinks import Sink
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    report,
    run_sql,
    values,
    write_table,
)

SOURCES = {
    "stream_daily_profile": "store_days",
    "stream_monthly_means": "store_days",
    "stream_history_upsert": "store_days",
    "stream_error_monitor": "store_days",
    "stream_forecast_requests": "future_days",
    "stream_leaderboard": "search_trials",
}


def assign_deliveries(query_name: str, table) -> np.ndarray:
    """Assign each row to one of three input batches and return the batch IDs."""
    batch_ids = np.random.default_rng(5).integers(0, 3, len(table))
    if query_name == "stream_error_monitor":
        # The monitor freezes its model on the first run, which must see all training rows.
        age_days = (
            table["sale_date"].to_numpy().max() - table["sale_date"].to_numpy()
        ).astype(int)
        batch_ids[(age_days >= 42) | (age_days == 0)] = 0
    return batch_ids


@pytest.mark.parametrize("name", SOURCES)
def test_incremental_stream_matches_batch_result_after_failure_and_replay(
    spark, odd_dir, tmp_path, out_dir, monkeypatch, name
):
    source = f"{SOURCES[name]}.parquet"
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "in", ignore=shutil.ignore_patterns(source)
    )
    (data_dir / source).mkdir()
    table = pq.read_table(Path(odd_dir, source))
    batch_ids = assign_deliveries(name, table)

    def ingest_batch(batch_id: int):
        pq.write_table(
            table.filter(batch_ids == batch_id),
            data_dir / source / f"{batch_id}.parquet",
        )
        return getattr(streams, name)(spark, str(data_dir), out_dir)

    def write_then_fail(document, content, original_write=StoredDocument.write):
        original_write(document, content)
        raise OSError(
            "stopped after the table was written, but before the stream noted it"
        )

    ingest_batch(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredDocument, "write", write_then_fail)
        ingest_batch(1)
    assert_same_rows(
        ingest_batch(2).toArrow(), run_sql(odd_dir, get_equivalent_sql(name))
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, out_dir):
    source_dir = tmp_path / "in" / "store_days.parquet"
    source_dir.mkdir(parents=True)
    reports = stream_table(spark, str(source_dir.parent), "store_days")
    job = maintain_history(reports, Sink(out_dir, interval="100 milliseconds"))
    try:
        for row_id in (1, 2):
            write_table(
                tmp_path, "store_days", [report(1, day(0), 100 * row_id, row_id=row_id)]
            )
            (tmp_path / "store_days.parquet").rename(source_dir / f"{row_id}.parquet")
            # The first call may return on a directory listing that began before the file arrived.
            job.query.processAllAvailable()
            job.query.processAllAvailable()
            assert values(job.table.read(), "sales", "n_versions") == [
                (100 * row_id, row_id)
            ]
    finally:
        job.query.stop()


def test_micro_batches_do_not_rewrite_unchanged_month_partition(
    spark, tmp_path, out_dir
):
    source_dir = tmp_path / "in" / "store_days.parquet"
    source_dir.mkdir(parents=True)
    for batch_id in range(40):
        offsets = [30 + batch_id % 5] if batch_id else [0, 30]
        reports = [
            report(1, day(i), 100 + batch_id, row_id=100 * batch_id + i)
            for i in offsets
        ]
        pq.write_table(
            make_arrow_table("store_days", reports), source_dir / f"{batch_id}.parquet"
        )
        os.utime(source_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    stream = stream_table(
        spark, str(source_dir.parent), "store_days", files_per_batch=1
    )
    job = maintain_history(stream, Sink(out_dir))

    assert values(job.drain(), "sales", "n_versions") == [
        (100, 1),
        *zip(range(135, 140), [8] * 5),
    ]
    [january_partition] = Path(out_dir).glob("table/*/month=2021-01-01")
    assert job.table.has_batch(39) and len(job.table.current_paths()) < 10
    assert str(january_partition) in job.table.current_paths()
