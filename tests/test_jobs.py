"""Tests for batch job outputs, recovery after interruption, and reruns."""

import json
import logging
import math
from pathlib import Path

import pytest

from storecast.forecasters import TrainingSet, WeekdayMean
from storecast.jobs.batches import BatchTable
from storecast.jobs.features import MonthlyFeatureTable, write_feature_table
from storecast.jobs.forecasts import write_submission
from storecast.jobs.records import export_trial_logs, merge_leaderboards
from storecast.operators.features import COMPACT_FEATURES
from storecast.plans.forecasts import naive_weekday_forecast
from storecast.plans.splits import select_split_rows
from storecast.selection.leaderboards import select_best_entries
from storecast.sources.stored import StoredDocument, StoredTable
from storecast.sources.tables import read_tables
from tests.support import day, frame, make_store, report, values


def series(spark, day_counts: dict[int, int]):
    rows = [
        report(store, day(i), 100 * store)
        for store, n in day_counts.items()
        for i in range(n)
    ]
    return frame(spark, "store_days", rows)


def list_stored_files(spark, path: str, pattern: str) -> list[Path]:
    [folder] = StoredTable(spark, path).current_paths()
    return sorted(Path(folder).glob(pattern))


@pytest.fixture
def stores(spark):
    return frame(
        spark, "stores", [make_store(1), make_store(2), make_store(3, store_type="A")]
    )


def test_rows_without_features_are_quarantined_and_counted(spark, stores, out_dir):
    write_feature_table(series(spark, {1: 2, 2: 1, 3: 1, 4: 1}), stores, out_dir)
    quarantine_df = StoredTable(spark, f"{out_dir}/features_quarantine").read()
    assert values(quarantine_df, "store", "reason") == [
        (3, "unknown type or assortment"),
        (4, "unknown store"),
    ]
    counts = StoredDocument(spark, f"{out_dir}/feature_counts").read()
    assert counts == {"n_rows": 3, "n_stores": 2, "n_features": 15, "n_quarantined": 2}


def test_merge_rewrites_only_affected_months_and_is_idempotent(spark, out_dir):
    on_time_rows = [report(1, day(0), 100), report(1, day(40), 9), report(2, day(0), 9)]
    late_rows = [report(1, day(1), 400, row_id=4), report(2, day(1), 0, row_id=5)]
    features = MonthlyFeatureTable(spark, out_dir)
    features.build(frame(spark, "store_days", on_time_rows))
    for _ in range(2):
        merged = (
            features.merge(frame(spark, "store_days", late_rows))
            .orderBy("row_id")
            .toPandas()
        )
        assert list(merged.merge_action) == ["updated", "kept", "kept", "inserted"]
        assert list(merged.avg_log_sales.map(math.exp)) == pytest.approx(
            [200, 9, 9, 200]
        )
    _, delta_path = features.table.current_paths()
    assert values(spark.read.parquet(delta_path), "row_id") == [1, 4]


def test_saved_batches_are_reused_until_rebuild_is_forced(spark, stores, out_dir):
    table = BatchTable(spark, out_dir)
    longer_history = series(spark, {1: 100})
    [batch] = table.load_or_build(series(spark, {1: 60}), stores).collect()
    assert [row.sale_date for row in batch.rows] == [day(i) for i in range(50)]
    assert {*COMPACT_FEATURES, "log_sales"} <= set(batch.rows[0].asDict())
    assert table.load_or_build(longer_history, stores).count() == 1
    assert table.load_or_build(longer_history, stores, rebuild=True).count() == 2


def test_resume_adds_only_missing_stores(spark, stores, out_dir):
    table = BatchTable(spark, out_dir)
    table.add_missing_stores(series(spark, {2: 50}), stores)
    # Simulate a write that was interrupted before committing its manifest.
    uncommitted_df = table.table.read().selectExpr("1L as store", "batch_no", "rows")
    uncommitted_df.write.parquet(f"{out_dir}/version=2")

    history = series(spark, {1: 100, 2: 100, 3: 100})
    resumed = values(
        table.resume(history, stores), "batch_id", "store", "batch_no", "origin"
    )
    assert resumed == [(0, 1, 0, "fresh"), (1, 1, 1, "fresh"), (2, 2, 0, "saved")]
    rerun = values(table.resume(history, stores), "batch_id", "store", "batch_no")
    assert rerun == [batch[:3] for batch in resumed]


def test_rerun_overwrites_submission(spark, out_dir):
    model = WeekdayMean().fit(TrainingSet(series(spark, {1: 7})))
    requests = [report(1, day(7), None), report(1, day(8), None, is_open=0)]
    write_submission(model, frame(spark, "future_days", requests * 2), out_dir)
    write_submission(model, frame(spark, "future_days", requests), out_dir)
    files = [
        path.read_text().split()
        for path in list_stored_files(spark, f"{out_dir}/submission", "*.csv")
    ]
    assert {lines[0] for lines in files} == {"Id,Sales"}
    assert sorted(line for lines in files for line in lines[1:]) == ["1,100.0", "2,0.0"]


def test_masked_predictions_and_rejected_splits_are_logged(spark, odd_dir, caplog):
    with caplog.at_level(logging.WARNING, "storecast"):
        n_masked = naive_weekday_forecast(spark, odd_dir).where("masked").count()
        select_split_rows(spark, odd_dir)
    assert f"{n_masked} predictions for closed stores" in caplog.text
    assert "refused split 'clash'" in caplog.text


def test_trial_logs_are_plain_json_per_model(spark, out_dir):
    def make_trial(model, params):
        return {"model": model, "trial_no": 1, "params": params, "score": math.inf}

    trials = [
        make_trial("svr", '{"gamma": "auto",\n "epsilon": 2}'),
        make_trial("network", "{}"),
    ]
    for rows in (trials, [], trials):
        assert export_trial_logs(
            frame(spark, "search_trials", rows), out_dir
        ).count() == len(rows)
    [log_file] = list_stored_files(spark, f"{out_dir}/trial_logs", "log=svr/part-*")
    assert json.loads(log_file.read_text()) == {
        "run_id": 1,
        "model": "svr",
        "trial_no": 1,
        "score": None,
        "params": {"gamma": "auto", "epsilon": 2},
    }


def test_merging_leaderboards_keeps_entries_and_is_idempotent(spark, odd_dir, out_dir):
    leaderboards, trials = read_tables(
        spark, odd_dir, "leaderboard_files", "search_trials"
    )
    merged_df = merge_leaderboards(leaderboards, trials, out_dir)
    quarantine_df = StoredTable(spark, f"{out_dir}/leaderboards_quarantine").read()
    assert values(quarantine_df, "run_id") == [5, 6, 7, 8, 9]

    bodies = values(merged_df, "run_id", "body")
    first_leaderboard = json.loads(bodies[0][1])
    assert first_leaderboard["svr"] == {"score": 0.2}
    assert set(first_leaderboard['../"x"']) == {"hyper_parameters", "score"}
    assert (
        values(merge_leaderboards(merged_df, trials, out_dir), "run_id", "body")
        == bodies
    )


def test_duplicate_json_key_keeps_first_position_and_last_value(spark):
    body = '{"a": {"score": 0.1}, "b": {"score": 0.5}, "a": {"score": 0.5}}'
    best_entries = select_best_entries(
        frame(spark, "leaderboard_files", [{"body": body}])
    )
    assert values(best_entries, "n_entries", "model", "score") == [(2, "a", 0.5)]
