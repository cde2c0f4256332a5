"""Contract tests for trainable forecasters, using the edge-case tables."""

import numpy as np
import pytest

from storecast.forecasters import (
    Linear,
    NotFittedError,
    TrainingSet,
)
from storecast.operators.splits import hold_out_latest
from storecast.sources.tables import read_table, read_tables


@pytest.fixture(scope="module")
def training(spark, odd_dir):
    history, stores = read_tables(spark, odd_dir, "store_days", "stores")
    return TrainingSet(hold_out_latest(history)[0], stores)


@pytest.fixture(scope="module")
def held_out(spark, odd_dir):
    return hold_out_latest(read_table(spark, odd_dir, "store_days"))[1]


def test_transform_before_fit_raises_not_fitted_error(held_out):
    with pytest.raises(NotFittedError):
        Linear().transform(held_out)
