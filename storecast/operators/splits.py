"""Ordered splits, random splits and epoch schedules, deterministic for any input partitioning."""

import datetime
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftright,
    when,
)

from storecast.functions.draws import DEFAULT_SEED, random_order, uniform
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.numbering import number_rows

# Fractions of the data used for training during a search, for the final fit and for validation.
SEARCH_TRAIN_FRACTION = 0.7
FINAL_TRAIN_FRACTION = 0.75
VALIDATION_FRACTION = 0.33
HORIZON_DAYS = 42
BITS_PER_PASS = 12


def _to_fraction(share: float) -> Fraction:
    return Fraction(share).limit_denominator(10_000)


def _fraction_of_total(share: float) -> Column:
    """Return `share` of the `total` column, rounded down using exact integer arithmetic."""
    return expr(
        f"total * {_to_fraction(share).numerator} div {_to_fraction(share).denominator}"
    )


def split_in_order(
    items: DataFrame,
    order_by: Sequence[str],
    train_share: float = 0.6,
    validation_share: float = 0.2,
    descending: bool = False,
) -> DataFrame:
    """Split sorted items into train, validation and test sets, adding `position` and `side`."""
    numbered_df = number_rows(items, order_by)
    position = col("position")
    if descending:
        numbered_df = numbered_df.withColumn("position", col("total") - 1 - position)
    n_train = _fraction_of_total(train_share)
    split_label = (
        when(position < n_train, "train")
        .when(position < n_train + _fraction_of_total(validation_share), "validation")
        .otherwise("test")
    )
    return numbered_df.withColumn("side", split_label).drop("total")


def draw_sides(
    items: DataFrame, keys: Sequence[str], train_share: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return a column that randomly labels each item as `train` or `test`.

    Exactly `train_share` of the items, rounded down, are labelled `train`: those whose random key
    is below a threshold. The threshold is found by radix selection, which avoids a sort. The
    column depends only on `keys`, so it can also label an item's rows without a join.
    """
    random_key = random_order(seed, *keys)
    threshold, n_remaining = 0, None
    for shift in range(64 - BITS_PER_PASS, 0, -BITS_PER_PASS):
        histogram = sorted(
            items.groupBy(shiftright(random_key, shift)).count().collect()
        )
        if n_remaining is None:
            n_remaining = int(
                _to_fraction(train_share) * sum(count for _, count in histogram)
            )
        for prefix, count in histogram:
            if count > n_remaining:
                # The threshold falls in this bucket, so restrict the next pass to it.
                threshold = prefix << shift
                items = items.filter(shiftright(random_key, shift) == prefix)
                break
            threshold = (prefix + 1) << shift
            n_remaining = n_remaining - count
        if n_remaining == 0:
            break
    return when(random_key < min(threshold, 2**63 - 1), "train").otherwise("test")


def split_randomly(
    df: DataFrame, test_share: float = VALIDATION_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `side`, labelling approximately `test_share` of the rows `test` without a shuffle."""
    split_label = when(uniform(seed, "row_id") < test_share, "test").otherwise("train")
    return df.withColumn("side", split_label)


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets according to the `side` column."""
    return df.filter(col("side") == "train"), df.filter(col("side") == "test")


def get_latest_date(history_df: DataFrame) -> datetime.date | None:
    """Return the latest date, including non-trading days, or None if the history is empty."""
    return history_df.agg(F.max("sale_date")).first()[0]


def in_horizon(
    last_date: datetime.date | str | None, days: int = HORIZON_DAYS
) -> Column:
    """Return whether `sale_date` falls in or after the `days`-day period ending on `last_date`."""
    return col("sale_date") > date_sub(lit(last_date).cast("date"), days)


def hold_out_latest(
    history_df: DataFrame, days: int = HORIZON_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split trading rows into a training set and a holdout of the history's last `days` days."""
    trading_df = filter_trading_rows(history_df)
    is_holdout = in_horizon(get_latest_date(history_df), days)
    return trading_df.filter(~is_holdout), trading_df.filter(is_holdout)


def build_epoch_schedule(
    items: DataFrame, keys: Sequence[str], epochs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repeat the items once per epoch in a new random order, adding `epoch_no` and `visit_no`.

    Items may be rows, batches or whole stores; `keys` must uniquely identify each item.
    """
    exploded_df = items.withColumn("epoch_no", explode(sequence(lit(1), lit(epochs))))
    numbered_df = number_rows(
        exploded_df, [random_order(seed, "epoch_no", *keys), *keys], "epoch_no"
    )
    return numbered_df.select(
        "epoch_no", *items.columns, col("position").alias("visit_no")
    )


def assign_minibatches(
    df: DataFrame, epochs: int, batch_size: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign rows to random mini-batches in each epoch. An epoch's last batch may be smaller."""
    schedule_df = build_epoch_schedule(df, ["row_id"], epochs, seed)
    return schedule_df.withColumn(
        "minibatch_no", floor(col("visit_no") / batch_size)
    ).drop("visit_no")
