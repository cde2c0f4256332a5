"""Jobs that train, load and apply forecasters, and write the submission."""

import logging
from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from storecast.forecasters import Forecaster, Model, ModelStore, Network, TrainingSet
from storecast.forecasters.base import materialize_and_log_masked, zero_if_closed
from storecast.forecasters.stored_layers import predict_with_stored_models
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.features import (
    with_planned_features,
    find_rows_without_features,
)
from storecast.operators.skew import attach, materialize_unless_small
from storecast.operators.splits import hold_out_latest, get_train_test, split_in_order
from storecast.sources.scratch import materialize
from storecast.sources.stored import StoredTable

log = logging.getLogger(__name__)


def load_or_train(
    model_store: ModelStore,
    forecaster: Forecaster,
    load_training_set: Callable[[], TrainingSet],
    retrain: bool = False,
) -> Model:
    """Load the family's latest model, or train and save one if none exists or `retrain` is set.

    `load_training_set` is called only when training is needed.
    """
    if not retrain and (name := model_store.latest(forecaster.family)):
        log.info("loading the saved model %s", name)
        return model_store.load(name)
    model = forecaster.fit(load_training_set())
    model_store.save(model)
    return model


def forecast_holdout(
    forecaster: Forecaster,
    history: DataFrame,
    stores: DataFrame | None = None,
    save_to: ModelStore | None = None,
) -> DataFrame:
    """Fit on all but the latest six weeks, and predict the trading rows in that holdout period."""
    train, test = hold_out_latest(history)
    model = forecaster.fit(TrainingSet(train, stores))
    if save_to:
        save_to.save(model)
    return model.transform(test).select(
        "row_id", "store", "sale_date", "sales", "prediction"
    )


def forecast_unseen_stores(
    forecaster: Forecaster, history: DataFrame, stores: DataFrame
) -> DataFrame:
    """Fit on the first 60% of `stores`, and predict the trading rows of the last 20%.

    The model represents a store by its attributes alone. The middle 20% are reserved for tuning.
    """
    split = materialize_unless_small(
        split_in_order(stores.select("store"), ["store"]).select("store", "side")
    )
    train, test = get_train_test(
        attach(filter_trading_rows(history), split, ["store"], "inner")
    )
    model = forecaster.fit(TrainingSet(train, stores, own_sales=False))
    return model.transform(test).select(
        "row_id", "store", "sale_date", "sales", "prediction"
    )


def write_submission(
    model: Model | Transformer, requests: DataFrame, out_dir: str
) -> DataFrame:
    """Forecast every request and overwrite the CSV submission under `out_dir` with the results."""
    forecasts = materialize(model.transform(requests))
    spark = requests.sparkSession
    path = f"{out_dir}/submission"
    submission = StoredTable(spark, path, file_format="csv", options={"header": "true"})
    submission.replace(
        forecasts.select(
            col("forecast_id").alias("Id"), col("prediction").alias("Sales")
        )
    )
    log.info("wrote the submission to %s", *submission.current_paths())
    return forecasts


def train_with_history(
    network: Network, history: DataFrame, stores: DataFrame, out_dir: str
) -> DataFrame:
    """Train a network, validating on the latest six weeks, and return its saved loss curves.

    The checkpoints and the model with the best weights are also saved under `out_dir`.
    """
    spark = history.sparkSession
    train, validation = hold_out_latest(history)
    run = network.train(
        TrainingSet(train, stores), validation, f"{out_dir}/checkpoints"
    )
    ModelStore(spark, f"{out_dir}/models").save(run.model)
    return StoredTable(spark, f"{out_dir}/losses").replace(run.losses)


def forecast_with_stored_models(
    requests: DataFrame, stores: DataFrame, models: DataFrame, out_dir: str
) -> DataFrame:
    """Forecast with every valid stored model, quarantining requests that cannot be encoded."""
    quarantine = StoredTable(requests.sparkSession, f"{out_dir}/requests_quarantine")
    quarantine.replace(find_rows_without_features(requests, stores))
    forecasts = predict_with_stored_models(
        with_planned_features(requests, stores), models
    )
    return materialize_and_log_masked(forecasts).withColumn(
        "prediction", zero_if_closed()
    )
