"""Tests that dataset splits and epoch schedules are exact, deterministic and pseudorandom."""

import math

import pytest

from storecast.operators.splits import (
    assign_minibatches,
    draw_sides,
    split_randomly,
    split_in_order,
)
from storecast.plans import splits
from tests.support import values


def ids(spark, n: int):
    return spark.range(n).selectExpr("id * 3 - 20 as row_id")


def assert_uncorrelated(left, right):
    assert abs(left.corr(right)) <= 5 / math.sqrt(len(left))


@pytest.mark.parametrize("descending", [False, True])
def test_ordered_split_assigns_expected_train_validation_and_test_rows(
    spark, descending
):
    split_df = split_in_order(ids(spark, 11), ["row_id"], descending=descending)
    expected = ["train"] * 6 + ["validation"] * 2 + ["test"] * 3
    actual = [split_label for _, split_label in values(split_df, "row_id", "side")]
    assert actual == (expected[::-1] if descending else expected)


@pytest.mark.parametrize(
    "n, share, n_train",
    [
        (0, 0.7, 0),
        (1, 0.7, 0),
        (90, 0.7, 63),
        (5, 1.0, 5),
        (100, 1 - 0.33, 67),
        (300_001, 0.75, 225_000),
    ],
)
def test_sampled_train_split_has_exact_size(spark, n, share, n_train):
    df = ids(spark, n)
    assert df.where(draw_sides(df, ["row_id"], share) == "train").count() == n_train


def test_sampling_is_independent_of_row_order_and_partitioning(spark):
    def collect_assignments(df):
        split_df = split_randomly(df).withColumn(
            "exact", draw_sides(df, ["row_id"], 0.7)
        )
        assignments = assign_minibatches(split_df, epochs=2)
        return values(assignments, *assignments.columns)

    df = ids(spark, 500)
    assert collect_assignments(df) == collect_assignments(
        df.orderBy(-df.row_id).repartition(3)
    )


def test_random_row_split_is_balanced_by_store_and_date(spark, odd_dir):
    split_pdf = splits.split_rows_random(spark, odd_dir).toPandas().assign(everything=1)
    for key in ("everything", "store", "sale_date"):
        for _, group in split_pdf.groupby(key):
            n_test = (group.side == "test").sum()
            assert abs(n_test - 0.33 * len(group)) <= 3 * math.sqrt(len(group))


def test_random_batch_split_has_exact_proportions(spark, data_dir):
    batches = splits.split_batches_random(spark, data_dir).toPandas()
    assert (batches.search_side == "train").sum() == len(batches) * 7 // 10
    assert (batches.final_side == "train").sum() == len(batches) * 3 // 4
    assert_uncorrelated(batches.search_side.eq("train"), batches.store.rank())


@pytest.mark.parametrize(
    "query, keys",
    [
        (splits.epoch_shuffle_batches, ["store", "batch_no"]),
        (splits.epoch_shuffle_stores, ["store"]),
    ],
)
def test_each_epoch_is_an_independent_permutation(spark, data_dir, query, keys):
    schedule = query(spark, data_dir).toPandas()
    order = schedule.pivot(
        index=keys, columns="epoch_no", values="visit_no"
    ).reset_index(drop=True)
    assert list(order) == [1, 2, 3] and not order[1].equals(order[2])
    for epoch in order:
        assert sorted(order[epoch]) == list(range(len(order)))
        assert_uncorrelated(order[epoch], order.index.to_series())
        assert_uncorrelated(order[epoch], order[epoch % 3 + 1])


def test_all_minibatches_except_last_are_full(spark, odd_dir):
    assignments = splits.epoch_shuffle_rows(spark, odd_dir).toPandas()
    minibatch_ids = assignments.pivot(
        index="row_id", columns="epoch_no", values="minibatch_no"
    )
    for epoch in (1, 2):
        assert sorted(minibatch_ids[epoch]) == [
            i // 50 for i in range(len(minibatch_ids))
        ]
    assert_uncorrelated(minibatch_ids[1], minibatch_ids[2])
