"""Queries that fit forecasters and produce in-sample, holdout or future predictions."""

from functools import cache, reduce

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from storecast.forecasters import (
    BoostedTrees,
    Forecaster,
    Linear,
    LogLinear,
    ModelStore,
    Network,
    RecursiveLag,
    SparkML,
    StoreExperts,
    SupportVector,
    TrainingSet,
    WeekdayMean,
    WeekMean,
)
from storecast.forecasters.base import (
    is_masked,
    materialize_and_log_masked,
    zero_if_closed,
)
from storecast.forecasters.stored_layers import predict_with_stored_models
from storecast.functions.draws import DEFAULT_SEED
from storecast.functions.errors import rmspe
from storecast.jobs.forecasts import (
    forecast_holdout,
    forecast_unseen_stores,
    forecast_with_stored_models,
    load_or_train,
    write_submission,
)
from storecast.operators.cleaning import filter_trading_rows
from storecast.operators.features import with_planned_features
from storecast.operators.splits import VALIDATION_FRACTION
from storecast.sources.scratch import output_folder
from storecast.sources.tables import read_table, read_tables

REQUEST_COLUMNS = ("forecast_id", "store", "sale_date")


def _predict_in_sample(
    spark: SparkSession, data_dir: str, forecaster: Forecaster
) -> DataFrame:
    history_df = read_table(spark, data_dir, "store_days")
    predictions_df = forecaster.fit(
        TrainingSet(filter_trading_rows(history_df))
    ).transform(history_df)
    columns = ("row_id", "store", "sale_date", "raw_prediction")
    materialized_df = materialize_and_log_masked(
        predictions_df.select(*columns, "is_open")
    )
    prediction = zero_if_closed().alias("prediction")
    return materialized_df.select(*columns, prediction, is_masked().alias("masked"))


def _load_full_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    history_df, stores_df = read_tables(spark, data_dir, "store_days", "stores")
    return TrainingSet(filter_trading_rows(history_df), stores_df)


def _open_model_store(spark: SparkSession, out_dir: str | None) -> ModelStore:
    return ModelStore(spark, f"{output_folder(spark, out_dir)}/models")


def naive_weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an in-sample baseline: the store's mean by weekday and year, or 0 if closed."""
    return _predict_in_sample(spark, data_dir, WeekdayMean(fallback=False))


def naive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an in-sample baseline: the store's mean by week and year, or 0 if closed."""
    return _predict_in_sample(spark, data_dir, WeekMean(fallback=False))


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the six-week holdout with a linear model."""
    return forecast_holdout(
        Linear(), *read_tables(spark, data_dir, "store_days", "stores")
    )


def log_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the six-week holdout with a log-linear (multiplicative) model."""
    return forecast_holdout(
        LogLinear(), *read_tables(spark, data_dir, "store_days", "stores")
    )


def network_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the six-week holdout with a feed-forward neural network."""
    return forecast_holdout(
        Network(), *read_tables(spark, data_dir, "store_days", "stores")
    )


def svr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the six-week holdout with support vector regression."""
    return forecast_holdout(
        SupportVector(), *read_tables(spark, data_dir, "store_days", "stores")
    )


def boosted_trees_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the six-week holdout with gradient-boosted trees and save the model."""
    history_df, stores_df = read_tables(spark, data_dir, "store_days", "stores")
    return forecast_holdout(
        BoostedTrees(), history_df, stores_df, _open_model_store(spark, out_dir)
    )


def spark_ml_trees_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the six-week holdout with a `GBTRegressor` configured to match `BoostedTrees`."""
    reference = BoostedTrees()
    regressor = GBTRegressor(
        maxIter=reference.max_trees,
        maxDepth=reference.max_depth,
        maxBins=reference.max_bins,
        # Spark ML fits trees to twice the residuals and regularizes with a minimum leaf size.
        stepSize=reference.learning_rate / 2,
        minInstancesPerNode=50,
        validationTol=0.0,
        seed=DEFAULT_SEED,
    )
    forecaster = SparkML(regressor, watch_share=VALIDATION_FRACTION)
    return forecast_holdout(
        forecaster, *read_tables(spark, data_dir, "store_days", "stores")
    )


def per_store_expert_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the six-week holdout with one model per store and save the models."""
    history_df = read_table(spark, data_dir, "store_days")
    return forecast_holdout(
        StoreExperts(), history_df, save_to=_open_model_store(spark, out_dir)
    )


def recursive_lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the six-week holdout one day at a time, using earlier predictions as lags."""
    return forecast_holdout(RecursiveLag(), read_table(spark, data_dir, "store_days"))


def unseen_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast stores excluded from training using their attributes (cold start)."""
    return forecast_unseen_stores(
        Linear(), *read_tables(spark, data_dir, "store_days", "stores")
    )


def forecast_future(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast every request with the weekday baseline and write the submission."""
    history_df, requests_df = read_tables(spark, data_dir, "store_days", "future_days")
    model = WeekdayMean().fit(TrainingSet(filter_trading_rows(history_df)))
    forecasts_df = write_submission(model, requests_df, output_folder(spark, out_dir))
    return forecasts_df.select(*REQUEST_COLUMNS, "basis", "prediction")


def forecast_future_trained(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forecaster: Forecaster | None = None,
) -> DataFrame:
    """Train a model (linear by default) on the full history, save it and write the submission."""
    out_dir = output_folder(spark, out_dir)
    model = (forecaster or Linear()).fit(_load_full_training_set(spark, data_dir))
    _open_model_store(spark, out_dir).save(model)
    forecasts_df = write_submission(
        model, read_table(spark, data_dir, "future_days"), out_dir
    )
    return forecasts_df.select(*REQUEST_COLUMNS, "prediction")


def load_or_train_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each request with a newly trained model and with the same model reloaded.

    Shows that the save/load round trip is lossless for the linear and neural network forecasters.
    """
    model_store = _open_model_store(spark, out_dir)
    requests_df = read_table(spark, data_dir, "future_days")
    load_training_set = cache(lambda: _load_full_training_set(spark, data_dir))

    def predict_round_trip(forecaster: Forecaster) -> DataFrame:
        result_df = requests_df.withColumn("model", lit(forecaster.family))
        for column in ("trained_prediction", "loaded_prediction"):
            predictions_df = load_or_train(
                model_store, forecaster, load_training_set
            ).transform(result_df)
            result_df = predictions_df.select(
                *result_df.columns, col("prediction").alias(column)
            )
        return result_df.select(
            "model", *REQUEST_COLUMNS, "trained_prediction", "loaded_prediction"
        )

    return reduce(DataFrame.unionByName, map(predict_round_trip, [Linear(), Network()]))


def saved_model_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast every request with each valid model in the `saved_models` table."""
    tables = read_tables(spark, data_dir, "future_days", "stores", "saved_models")
    forecasts_df = forecast_with_stored_models(*tables, output_folder(spark, out_dir))
    return forecasts_df.select(
        "model_id", "forecast_id", "raw_prediction", "prediction"
    )


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each valid model in the `saved_models` table on each store's full history."""
    history_df, stores_df, models_df = read_tables(
        spark, data_dir, "store_days", "stores", "saved_models"
    )
    predictions_df = predict_with_stored_models(
        with_planned_features(filter_trading_rows(history_df), stores_df), models_df
    )
    return predictions_df.groupBy("model_id", "store").agg(
        count("*").alias("n_rows"),
        avg("raw_prediction").alias("mean_prediction"),
        rmspe(col("raw_prediction"), col("sales")).alias("rmspe"),
    )
