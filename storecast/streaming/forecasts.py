"""Streaming inference for forecast requests."""

from pyspark.sql import DataFrame

from storecast.forecasters import ModelStore
from storecast.streaming.sinks import LiveTable, Sink


def stream_forecasts(
    requests: DataFrame, models: ModelStore, name: str, sink: Sink
) -> LiveTable:
    """Append one prediction per request, using a saved model loaded once at startup."""
    model = models.load(name)

    def predict_batch(batch_df: DataFrame) -> DataFrame:
        return model.transform(batch_df).select(
            "forecast_id", "store", "sale_date", "prediction"
        )

    return sink.append(requests, predict_batch)
