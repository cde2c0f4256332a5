"""Tests for operator behavior and options against hand-computed results."""

import datetime
import math
from functools import partial

import numpy as np
import pytest

from storecast.forecasters import TrainingSet, WeekMean
from storecast.functions.errors import abs_mean_error, rmspe, score
from storecast.operators.batches import count_batches, sample_batches, with_batches
from storecast.operators.cleaning import filter_by_dates, filter_trading_rows
from storecast.operators.features import with_compact_features, build_wide_features
from storecast.operators.validation import validate_inputs
from storecast.sources.tables import read_table, create_small_dataframe
from tests.support import day, frame, make_store, report, values


def history(spark, *rows):
    return frame(spark, "store_days", list(rows))


def test_trading_filter_keeps_open_days_with_sales(spark):
    cases = [(1, 10), (0, 0), (1, 0), (0, 5), (None, 7), (1, None), (1, -3)]
    df = history(
        spark, *[report(1, day(0), sales, is_open=flag) for flag, sales in cases]
    )
    assert values(filter_trading_rows(df), "sales") == [7, 10]
    assert values(filter_trading_rows(df, keep_zero_sales=True), "sales") == [
        0,
        0,
        5,
        7,
        10,
    ]


def test_filter_by_dates_accepts_single_date_or_list(spark):
    df = history(spark, *[report(1, day(i), i) for i in range(4)])
    assert values(filter_by_dates(df, day(2)), "sales") == [2]
    filtered_df = filter_by_dates(df, [day(3), day(9), day(1), day(3)])
    assert values(filtered_df, "sales", "list_place") == [(1, 2), (3, 0)]
    assert filter_by_dates(df, []).isEmpty()


def test_store_month_keys_do_not_collide(spark):
    january = datetime.date(2013, 1, 15)
    november = datetime.date(2013, 11, 15)
    df = history(spark, report(11, january, 100), report(1, november, 9))
    features = with_compact_features(
        df, frame(spark, "stores", [make_store(1), make_store(11)])
    )
    assert values(features, "avg_log_sales") == pytest.approx(
        [math.log(9), math.log(100)]
    )


def test_seasonal_means_support_double_log_transform(spark):
    df = history(spark, report(1, day(0), 100))
    stores = frame(spark, "stores", [make_store(1)])
    feature_row = build_wide_features(df, stores, double_log=True).first()
    assert feature_row.log_week_mean == pytest.approx(math.log(math.log(100)))
    assert sum(np.size(value) for value in feature_row[1:]) == 29


@pytest.mark.parametrize("iso_year, means", [(False, [200, 200]), (True, [100, 300])])
def test_iso_year_controls_grouping_of_week_one_dates_in_december(
    spark, iso_year, means
):
    dates = datetime.date(2013, 1, 2), datetime.date(2013, 12, 30)
    df = history(spark, report(1, dates[0], 100), report(1, dates[1], 300))
    model = WeekMean(iso_year=iso_year).fit(TrainingSet(df))
    assert values(model.transform(df), "prediction") == means


@pytest.mark.parametrize(
    "drop_last_full, counts",
    [(False, {50: 1, 51: 1, 100: 2, 101: 2}), (True, {51: 1, 100: 1, 101: 2})],
)
def test_trailing_partial_batch_is_dropped(spark, drop_last_full, counts):
    rows = [
        report(size, day(i), 1) for size in (49, 50, 51, 100, 101) for i in range(size)
    ]
    batched_df = with_batches(history(spark, *rows), drop_last_full=drop_last_full)
    assert dict(values(count_batches(batched_df), "store", "n_batches")) == counts


def test_batch_sampling_covers_full_range_of_large_store(spark):
    counts = create_small_dataframe(
        spark, [(7, 250_001), (8, 2)], "store bigint, n_batches bigint"
    )
    sample = values(sample_batches(counts, 1000), "batch_no")
    assert len(set(sample)) == 1000 and max(sample) <= 250_000
    assert np.mean(sample) == pytest.approx(125_000, rel=0.1)


def test_error_metrics(spark):
    df = create_small_dataframe(
        spark, [(100, 110.0), (200, 180.0)], "sales bigint, prediction double"
    )
    metrics = [
        *[partial(rmspe, offset=offset) for offset in (0, 0.1, 1)],
        abs_mean_error,
    ]
    expected = [0.1, 0.100177307, 0.101973047, 0.000724413]
    assert list(df.agg(*map(score, metrics)).first()) == pytest.approx(
        expected, abs=1e-9
    )


def test_empty_input_fails_validation_without_raising(spark):
    empty_df = history(spark).join(frame(spark, "stores", []), "store")
    assert values(validate_inputs(empty_df), "n_rows", "passed") == [(0, False)] * 9
