"""Tests for when per-store lookups may shuffle the sales history."""

import math

import pytest

from storecast.forecasters import TrainingSet, inputs
from storecast.operators import skew
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.imputation import with_competitor
from storecast.sources.tables import read_tables
from tests.support import day, frame, report, session_settings, values

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def training(spark, odd_dir):
    history, stores = read_tables(spark, odd_dir, "store_days", "stores")
    return TrainingSet(filter_trading_rows(history), stores)


def count_shuffles(df) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_history_is_shuffled_only_when_profiles_cannot_be_broadcast(
    spark, training, monkeypatch
):
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "-1"}):
        assert count_shuffles(training.features)
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "1"}):
        unshuffled = training.features
        assert not count_shuffles(unshuffled)
        monkeypatch.setattr(skew, "HEAP_SHARE", 1e-9)
        shuffled = training.features
        assert count_shuffles(shuffled)
        assert values(unshuffled, *unshuffled.columns) == values(
            shuffled, *unshuffled.columns
        )


def test_competitor_lookup_avoids_shuffle(spark, training):
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "1"}):
        assert not count_shuffles(with_competitor(training.rows, training.stores))


def test_store_history_is_aggregated_in_one_shuffle(spark):
    reports = [
        report(1, day(0), 100),
        report(1, day(7), 100),
        report(1, day(1), 800, promo=1),
    ]
    aggregated = inputs._aggregate_store_history(frame(spark, "store_days", reports))
    assert count_shuffles(aggregated) == 1
    [store] = aggregated.collect()
    assert store.mean_level == pytest.approx(math.log(200))
    assert store.pattern_rows == [2, 0, 0, 1] + [0] * 10
    assert store.pattern_excess == pytest.approx(
        [-math.log(4), 0, 0, math.log(4)] + [0] * 10
    )
