"""Tests for the memory footprint of cached training rows."""

import numpy as np

from storecast.forecasters import TrainingSet
from storecast.forecasters.blocks import Blocks
from tests.support import day, frame, report


def test_cached_training_rows_average_under_31_bytes(spark):
    records = [report(i % 3, day(i), 1000 + i) for i in range(200)]
    with TrainingSet(frame(spark, "store_days", records)).dealt() as blocks:
        assert sum(len(row.block) for row in blocks.frame.collect()) < 31 * 200


def test_compact_blocks_preserve_values(spark):
    exprs = [
        "id % 256",
        "id % 257",
        "id % 5 - 1",
        "id % 9 / 2",
        "double('nan')",
        "id % 2",
    ]
    aliased_exprs = [f"{expr} as x_{i}" for i, expr in enumerate(exprs)]
    df = spark.range(601, numPartitions=2).selectExpr("id as row_id", *aliased_exprs)
    results = []
    for compact in (False, True):
        with Blocks.deal(df, df.columns, n_shards=1, compact=compact) as blocks:
            results.append(blocks.total(lambda block: np.array(list(block.values()))))
    assert len(results[0]) == 601 * 7
    np.testing.assert_array_equal(*results)
