"""Each forecaster must learn a synthetic signal that the store's baseline sales cannot capture."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, expr

from storecast.forecasters import (
    TrainingSet,
)
from storecast.forecasters.inputs import baseline_sales
from storecast.functions.errors import rmspe
from storecast.operators.splits import hold_out_latest
from storecast.sources.scratch import materialize
from tests.support import MONDAY, frame, values

NOISE = "(1 + 0.07 * (pmod(xxhash64(row_id, 'noise'), 1000) / 1000 - 0.5))"


def history(spark, factor: str, n_stores: int = 40, n_days: int = 730):
    """Generate daily sales: a per-store level times the SQL expression `factor`, with 2% noise."""
    store_days = spark.range(n_stores * n_days).selectExpr(
        "id as row_id",
        f"id % {n_stores} as store",
        f"date_add(date '{MONDAY}', int(id div {n_stores})) as sale_date",
        "weekday(sale_date) + 1 as day_of_week",
        "int(pmod(xxhash64(id), 4) = 0) as school_holiday",
        *("1 as is_open", "0 as promo", "'0' as state_holiday"),
    )
    sales = expr(f"bigint((4000 + 100 * store) * {factor} * {NOISE})")
    return materialize(store_days.withColumn("sales", sales))


def baseline_rmspe(training: TrainingSet, test_df) -> float:
    return (
        training.profiles.attach(test_df)
        .agg(rmspe(baseline_sales(), col("sales")))
        .first()[0]
    )


@pytest.fixture(scope="module")
def holiday_effect(spark):
    train_df, test_df = hold_out_latest(
        history(spark, "if(school_holiday = 1, 1.4, 1)")
    )
    training = TrainingSet(train_df)
    return training, test_df, baseline_rmspe(training, test_df) / 3


def test_trend_extrapolation_is_capped_by_max_drift(spark):
    history_df = history(spark, "exp(row_id / 1000)", n_stores=1)
    future_df = history_df.limit(1).withColumn(
        "sale_date", date_add("sale_date", 10_000)
    )
    no_drift, capped, uncapped = (
        TrainingSet(history_df, max_drift=drift)
        .profiles.attach(future_df)
        .first()
        .store_level
        for drift in (0, 1, float("inf"))
    )
    assert capped == pytest.approx(no_drift + 1) and uncapped > no_drift + 5
