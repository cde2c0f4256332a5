"""Forecaster families, shared features and model persistence."""

from storecast.forecasters.base import Forecaster, Model, NotFittedError
from storecast.forecasters.inputs import TrainingSet, UnusableTrainingData
from storecast.forecasters.linear import Linear
from storecast.forecasters.naive import WeekdayMean, WeekMean
from storecast.forecasters.persistence import ModelStore, load_model

__all__ = [
    "FORECASTERS",
    "Forecaster",
    "Linear",
    "Model",
    "ModelStore",
    "NotFittedError",
    "TrainingSet",
    "UnusableTrainingData",
    "WeekMean",
    "WeekdayMean",
    "load_model",
]

# Registry of forecasters that can be built from a family name and JSON hyperparameters.
FORECASTERS: dict[str, type[Forecaster]] = {
    forecaster.family: forecaster
    for forecaster in (
        WeekdayMean,
        WeekMean,
        Linear,
    )
}
