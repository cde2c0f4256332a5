"""Tests for validation of features precomputed by an upstream stage."""

import pytest

from storecast.forecasters import UnusableTrainingData, inputs
from storecast.forecasters.terms import FEATURES


def test_validates_all_features_but_computes_stddev_only_for_scaled_features(
    spark, monkeypatch
):
    def spread_spy(value):
        calls.append(value)
        return original_spread(value)

    calls, original_spread = [], inputs._spread
    monkeypatch.setattr(inputs, "_spread", spread_spy)
    df = spark.range(1, 4, 2).selectExpr(
        *[f"id as {name}" for name in ("sales", *FEATURES)]
    )
    stats = inputs.GivenFeatures.measure(df)
    assert len(calls) == 2 and stats.scales.mean("day_number") == 2
    assert (
        stats.scales.spreads["store_level"]
        == stats.scales.spreads["log_distance"]
        == [2, 1]
    )
    for bad_value in ("null", "double('nan')", "double('-inf')"):
        invalid_df = df.selectExpr(
            "* except (week)", f"if(week = 1, {bad_value}, week) as week"
        )
        with pytest.raises(UnusableTrainingData, match="values in week$"):
            inputs.GivenFeatures.measure(invalid_df)
