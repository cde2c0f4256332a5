"""Queries that split rows, batches and stores for training and build epoch schedules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from storecast.operators.batches import BATCH_KEY, list_batches, with_batches
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.picks import accepted_splits, check_splits, picked_rows
from storecast.operators.splits import (
    FINAL_TRAIN_FRACTION,
    SEARCH_TRAIN_FRACTION,
    assign_minibatches,
    draw_sides,
    build_epoch_schedule,
    split_randomly,
    split_in_order,
)
from storecast.session import run_concurrently
from storecast.sources.scratch import materialize
from storecast.sources.tables import read_table


def _read_dated_rows(spark: SparkSession, data_dir: str, *value_cols: str) -> DataFrame:
    trading_df = filter_trading_rows(read_table(spark, data_dir, "store_days"))
    return trading_df.select("row_id", "store", "sale_date", *value_cols)


def split_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the train and test batches of each user-defined split do not overlap."""
    return check_splits(read_table(spark, data_dir, "split_picks"))


def select_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test rows of each valid user-defined split."""
    split_picks = read_table(spark, data_dir, "split_picks")
    batched_df = with_batches(_read_dated_rows(spark, data_dir, "sales"))
    selected_df = picked_rows(batched_df, split_picks, accepted_splits(split_picks))
    return selected_df.select(
        "split_name", "row_id", "side", *BATCH_KEY, "sale_date", "sales"
    )


def split_rows_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history chronologically into 60% train, 20% validation and the remainder test."""
    split_df = split_in_order(
        _read_dated_rows(spark, data_dir), ["sale_date", "row_id"]
    )
    return split_df.withColumnRenamed("position", "row_pos")


def split_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each store to the train, validation or test set and include its row count."""
    split_df = split_in_order(
        read_table(spark, data_dir, "stores").select("store"), ["store"]
    )
    row_counts = _read_dated_rows(spark, data_dir).groupBy("store").count()
    return split_df.join(row_counts, "store", "left").select(
        "store",
        col("position").alias("store_pos"),
        "side",
        zeroifnull("count").alias("n_rows"),
    )


def split_batches_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split whole batches: exactly 70% train for the search and 75% for the final fit."""
    batches = materialize(list_batches(with_batches(_read_dated_rows(spark, data_dir))))
    split_actions = [
        partial(draw_sides, batches, BATCH_KEY, fraction)
        for fraction in (SEARCH_TRAIN_FRACTION, FINAL_TRAIN_FRACTION)
    ]
    search_side, final_side = run_concurrently(spark, split_actions)
    return batches.withColumns({"search_side": search_side, "final_side": final_side})


def split_rows_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random third of the trading rows to monitor training."""
    return split_randomly(_read_dated_rows(spark, data_dir))


def epoch_shuffle_batches(
    spark: SparkSession, data_dir: str, epochs: int = 3
) -> DataFrame:
    """Schedule every batch once per epoch, reshuffling the order each epoch."""
    batches = materialize(list_batches(with_batches(_read_dated_rows(spark, data_dir))))
    return build_epoch_schedule(batches, BATCH_KEY, epochs)


def epoch_shuffle_stores(
    spark: SparkSession, data_dir: str, epochs: int = 3
) -> DataFrame:
    """Schedule every store's full series once per epoch, reshuffling the store order each epoch."""
    stores = (
        _read_dated_rows(spark, data_dir)
        .groupBy("store")
        .agg(count("*").alias("n_rows"))
    )
    return build_epoch_schedule(stores, ["store"], epochs)


def epoch_shuffle_rows(
    spark: SparkSession, data_dir: str, epochs: int = 2
) -> DataFrame:
    """Randomly assign all trading rows to mini-batches of 50 for each epoch."""
    return assign_minibatches(
        _read_dated_rows(spark, data_dir).drop("sale_date"), epochs
    )
