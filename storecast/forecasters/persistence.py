"""Save, look up and load fitted models as plain JSON and Parquet."""

import datetime
import json
import logging
from dataclasses import dataclass, fields

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storecast.sources.files import list_folder, create_text_file, exists, read_text

log = logging.getLogger(__name__)

STATE_FILE = "model.json"


class Persistent:
    """Base class for serializable dataclasses.

    Fields may be primitives, arrays, DataFrames, Spark ML pipeline models, other `Persistable`
    objects, or lists and dicts of these. Deserialization instantiates only these types and never
    executes stored code.
    """


def _subclasses(base: type) -> dict[str, type]:
    """Return `base` and all its subclasses by name.

    A class-level registry is avoided because it would be serialized to tasks with each instance.
    """
    classes = {base.__name__: base}
    for subclass in base.__subclasses__():
        classes |= _subclasses(subclass)
    return classes


@dataclass(frozen=True)
class ModelStore:
    """A directory of fitted models, each named by its family and save timestamp."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named model."""
        return f"{self.folder}/{name}"

    def save(self, model: Persistent) -> str:
        """Save the model's fitted state and return its generated name."""
        now = datetime.datetime.now(datetime.timezone.utc)
        name = f"{model.family}-{now:%Y%m%dT%H%M%S%fZ}"
        save_model(self.spark, model, self.path(name))
        log.info("saved the model %s", self.path(name))
        return name

    def load(self, name: str):
        """Load the named model."""
        return load_model(self.spark, self.path(name))

    def latest(self, family: str) -> str | None:
        """Return the name of the family's latest fully saved model, or None if there is none."""
        for name in reversed(list_folder(self.spark, self.folder)):
            if name.rpartition("-")[0] == family and is_saved_model(
                self.spark, self.path(name)
            ):
                return name
        return None


def is_saved_model(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at `path`."""
    return exists(spark, f"{path}/{STATE_FILE}")


def save_model(spark: SparkSession, model, path: str) -> None:
    """Save a model or any supported field value, writing the state file last as a commit marker."""
    create_text_file(spark, f"{path}/{STATE_FILE}", json.dumps(_to_state(model, path)))


def load_model(spark: SparkSession, path: str):
    """Load the model saved at `path`."""
    return _from_state(
        json.loads(read_text(spark, f"{path}/{STATE_FILE}")), spark, path
    )


def _to_state(value, path: str):
    """Convert a value to JSON-compatible state, writing DataFrames and pipelines under `path`."""
    if isinstance(value, Persistent):
        field_values = {
            field.name: getattr(value, field.name) for field in fields(value)
        }
        return {"@class": type(value).__name__, "fields": _to_state(field_values, path)}
    if isinstance(value, DataFrame):
        value.write.parquet(path)
        return {"@table": value.schema.jsonValue()}
    if isinstance(value, PipelineModel):
        value.save(path)
        return {"@spark_ml": value.uid}
    if isinstance(value, np.ndarray):
        return {"@array": value.tolist(), "dtype": value.dtype.name}
    if isinstance(value, dict):
        return {name: _to_state(item, f"{path}/{name}") for name, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_state(item, f"{path}/{i}") for i, item in enumerate(value)]
    return value


def _from_state(state, spark: SparkSession, path: str):
    match state:
        case {"@class": name, "fields": field_values}:
            return _subclasses(Persistent)[name](
                **_from_state(field_values, spark, path)
            )
        case {"@table": schema}:
            return spark.read.schema(StructType.fromJson(schema)).parquet(path)
        case {"@spark_ml": _}:
            return PipelineModel.load(path)
        case {"@array": values, "dtype": dtype}:
            return np.array(values, dtype)
        case dict():
            return {
                name: _from_state(state[name], spark, f"{path}/{name}")
                for name in state
            }
        case list():
            return [
                _from_state(item, spark, f"{path}/{i}") for i, item in enumerate(state)
            ]
    return state
