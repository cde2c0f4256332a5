"""Batch inference with linear and neural network models whose layers are stored in a table."""

import logging
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    forall,
    inline,
    lit,
    struct,
    when,
)

from storecast.forecasters.blocks import Block, apply_block_udf
from storecast.forecasters.network import Layers, activations
from storecast.operators.features import PLANNED_FEATURES

log = logging.getLogger(__name__)

# Maximum number of weights (32 MB) sent to the tasks for one pass over the data.
WEIGHTS_PER_PASS = 4_000_000


def fits_layout(n_inputs: int) -> Column:
    """Check that `layers` maps `n_inputs` inputs to one output, with valid shapes and no nulls."""

    def is_valid(values: Column, size: Column) -> Column:
        return (array_size(values) == size) & forall(
            values, lambda value: value.isNotNull()
        )

    def get_output_size(input_size: Column, layer: Column) -> Column:
        size = array_size(layer.biases)
        is_rectangular = forall(layer.weights, lambda row: is_valid(row, size))
        return when(
            is_valid(layer.biases, size)
            & is_valid(layer.weights, input_size)
            & is_rectangular,
            size,
        )

    return aggregate("layers", lit(n_inputs), get_output_size).eqNullSafe(1)


def predict_with_stored_models(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score `df` with every valid model, returning one row per input row and model.

    `df` must contain `PLANNED_FEATURES`. Adds `model_id` and `raw_prediction`. Models that are
    incompatible with the features are logged and skipped. Models are batched to share a pass over
    the data, up to `WEIGHTS_PER_PASS` weights per batch.
    """
    is_valid = fits_layout(len(PLANNED_FEATURES))
    validated_df = models_df.select(
        "model_id", when(is_valid, col("layers")).alias("layers")
    )
    batches: list[list[Column]] = []
    remaining_capacity = 0
    for model_id, stored_layers in validated_df.toLocalIterator():
        if stored_layers is None:
            log.warning("skipped model %d: its layers don't fit the features", model_id)
            continue
        layers = [
            (np.reshape(weights, (len(weights), len(biases))), np.array(biases))
            for weights, biases in stored_layers
        ]
        n_params = sum(weights.size + biases.size for weights, biases in layers)
        if n_params > remaining_capacity:
            batches.append([])
            remaining_capacity = WEIGHTS_PER_PASS
        remaining_capacity -= n_params
        output = apply_block_udf(partial(_forward_pass, layers), PLANNED_FEATURES)
        prediction = when(col("competition_distance").isNotNull(), output)
        batches[-1].append(struct(lit(model_id).cast("bigint"), prediction))

    schema = "array<struct<model_id: bigint, raw_prediction: double>>"
    dfs = [
        df.withColumn("outputs", array(batch).cast(schema)) for batch in batches or [[]]
    ]
    return reduce(DataFrame.unionByName, dfs).select(*df.columns, inline("outputs"))


def _forward_pass(layers: Layers, block: Block) -> np.ndarray:
    inputs = np.column_stack(list(block.values()))
    return activations(layers, inputs)[-1][:, 0]
