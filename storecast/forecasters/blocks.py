"""Distributed passes over training data, using NumPy for the computation within each task.

Tasks process rows as blocks: dicts mapping column names to arrays. A pass returns only aggregated
sums, whose size depends on the model rather than on the data volume.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor

from storecast.forecasters.lots import apply_per_bucket
from storecast.functions.draws import random_order

Block = dict[str, np.ndarray]

SHARD_ROWS = 25_000
MAX_PARTITION_SHARDS = 32
# Shards are shuffled together in buckets of up to this many rows.
BUCKET_ROWS = 500_000
# Dense matrix operations on this many rows at a time fit in the CPU cache.
SLICE_ROWS = 2048
MERGE_FAN_IN = 16
SHARDING_SEED = 101


@dataclass(frozen=True, eq=False)
class Blocks:
    """Numeric columns prepared for distributed passes. Construct with `scan` or `deal`."""

    frame: DataFrame
    names: Sequence[str]
    n_packed_partitions: int | None = None
    compact: bool = False

    @classmethod
    def scan(cls, df: DataFrame, col_names: Sequence[str]) -> "Blocks":
        """Read the existing partitions for a single pass, without shuffling or caching."""
        return cls(df.selectExpr(*[f"double({name})" for name in col_names]), col_names)

    @classmethod
    @contextmanager
    def deal(
        cls,
        df: DataFrame,
        col_names: Sequence[str],
        n_shards: int,
        n_portions: int = 1,
        shard_rows: int = SHARD_ROWS,
        compact: bool = False,
    ) -> Iterator["Blocks"]:
        """Randomly shard rows into cached float32 blocks for repeated passes.

        A hash of `row_id` determines each row's shard (of `n_shards`), its mini-batch within that
        shard (of `n_portions`) and its position in the resulting block. Blocks are therefore
        identical on any cluster and are recomputed with the same rows after an executor failure.
        The data is unpersisted when the context exits.

        With `compact`, category codes and flags are stored losslessly in one byte each.
        """
        cores = df.sparkSession.sparkContext.defaultParallelism
        # Each pass waits for its slowest task, so balance tasks evenly across cores.
        n_partitions = min(
            n_shards, cores * math.ceil(n_shards / MAX_PARTITION_SHARDS / cores)
        )
        n_buckets = n_partitions * math.ceil(
            n_shards / n_partitions / max(1, BUCKET_ROWS // shard_rows)
        )
        bucketed_df = df.withColumn(
            "draw", random_order(SHARDING_SEED, "row_id")
        ).selectExpr(
            f"int(pmod(draw, {n_shards}) % {n_buckets}) as lot",
            "draw",
            *(f"float({name}) as number_{i}" for i, name in enumerate(col_names)),
        )
        pack = partial(_pack, n_shards, n_portions, compact)
        packed_df = apply_per_bucket(
            bucketed_df, n_partitions, pack, "portion bigint, block binary"
        ).persist()
        try:
            yield cls(packed_df, col_names, n_partitions, compact)
        finally:
            packed_df.unpersist()

    def portion(self, index: int) -> "Blocks":
        """Select one mini-batch of the sharded rows. A pass over it does not read the others."""
        return replace(self, frame=self.frame.filter(f"portion = {index}"))

    def map_partitions(
        self, func: Callable[[Iterator[Block]], Iterator[dict]], schema: str
    ) -> DataFrame:
        """Apply `func` to each partition's blocks. It must yield dicts of equal-length columns."""
        col_names = self.names
        is_packed = self.n_packed_partitions is not None
        compact = self.compact

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                if not is_packed:
                    yield _as_block(col_names, batch.columns)
                    continue
                for blob in batch["block"]:
                    yield dict(
                        zip(
                            col_names,
                            _unpack(blob.as_buffer(), len(col_names), compact),
                        )
                    )

        return self.frame.mapInArrow(
            lambda it: map(pa.record_batch, func(unpack(it))), schema
        )

    def total(self, agg_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Sum `agg_fn` over all blocks as a flat array, using tree aggregation to limit fan-in."""

        def sum_partition(blocks: Iterator[Block]) -> Iterator[dict]:
            total = sum(agg_fn(block).astype(np.float64) for block in blocks)
            if isinstance(total, np.ndarray):
                yield {
                    "part": [TaskContext.get().partitionId()],
                    "total": [total.tobytes()],
                }

        def merge_partial_sums(group: pa.Table) -> pa.Table:
            total = sum(map(np.frombuffer, group.sort_by("part")["total"].to_pylist()))
            return pa.table({"part": group["parent"][:1], "total": [total.tobytes()]})

        schema = "part bigint, total binary"
        totals_df = self.map_partitions(sum_partition, schema)
        n_partials = self.n_packed_partitions or totals_df.rdd.getNumPartitions()
        if not self.n_packed_partitions and n_partials > MERGE_FAN_IN:
            # Counting partitions already ran the shuffles. Reuse the RDD to avoid rerunning them.
            totals_df = totals_df.sparkSession.createDataFrame(totals_df.rdd, schema)
        while n_partials > MERGE_FAN_IN:
            keyed_df = totals_df.withColumn("parent", floor(col("part") / MERGE_FAN_IN))
            totals_df = keyed_df.groupBy("parent").applyInArrow(
                merge_partial_sums, schema
            )
            n_partials = math.ceil(n_partials / MERGE_FAN_IN)
        return sum(np.frombuffer(row.total) for row in sorted(totals_df.collect()))


@dataclass(frozen=True, eq=False)
class HeldBlock:
    """Task-local equivalent of sharded `Blocks`, holding randomly ordered rows in memory."""

    block: Block
    n_portions: int = 1

    def portion(self, index: int) -> "HeldBlock":
        """Select one mini-batch of the rows."""
        return HeldBlock(
            {name: arr[index :: self.n_portions] for name, arr in self.block.items()}
        )

    def total(self, agg_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Cast the block to float32, apply `agg_fn` and return a flat float64 array."""
        float32_block = {
            name: values.astype(np.float32) for name, values in self.block.items()
        }
        return agg_fn(float32_block).astype(np.float64).ravel()


def _pack(n_shards: int, n_portions: int, compact: bool, lot: Block) -> pa.Table:
    """Serialize a bucket into column-major blocks, appending column byte widths if `compact`."""
    hashes, *columns = lot.values()
    if compact:
        columns = list(map(_downcast, columns))
    widths = bytes(column.itemsize for column in columns) if compact else b""
    block_ids = hashes % (n_shards * n_portions)
    unique_ids, counts = np.unique(block_ids, return_counts=True)
    blocks = []
    for row_indices in np.split(block_ids.argsort(), counts.cumsum()[:-1]):
        sorted_indices = row_indices[hashes[row_indices].argsort()]
        blocks.append(
            b"".join(column[sorted_indices].tobytes() for column in columns) + widths
        )
    return pa.table({"portion": unique_ids // n_shards, "block": blocks})


def _downcast(column: np.ndarray) -> np.ndarray:
    """Downcast the column to uint8 if the conversion is lossless."""
    fits_uint8 = (
        0 <= column.min() and column.max() <= 255 and (column == column.round()).all()
    )
    return column.astype(np.uint8) if fits_uint8 else column


def _unpack(buffer: pa.Buffer, n_columns: int, compact: bool) -> Sequence[np.ndarray]:
    if not compact:
        return np.frombuffer(buffer, np.float32).reshape(n_columns, -1)
    payload, widths = np.split(np.frombuffer(buffer, np.uint8), [-n_columns])
    end_offsets = widths.cumsum(dtype=int)
    columns = np.split(payload, end_offsets[:-1] * (len(payload) // end_offsets[-1]))
    dtypes = (np.uint8 if width == 1 else np.float32 for width in widths)
    return [
        column.view(dtype).astype(np.float32) for column, dtype in zip(columns, dtypes)
    ]


def _as_block(col_names: Sequence[str], arrays: Sequence[pa.Array]) -> Block:
    return {
        name: arr.to_numpy(zero_copy_only=False) for name, arr in zip(col_names, arrays)
    }


def slice_block(block: Block) -> Iterator[Block]:
    """Split a block into chunks small enough to expand into wide matrices."""
    for start in range(0, max(map(len, block.values())), SLICE_ROWS):
        yield {
            name: values[start : start + SLICE_ROWS] for name, values in block.items()
        }


def apply_block_udf(
    predict_fn: Callable[[Block], np.ndarray], col_names: Sequence[str]
) -> Column:
    """Apply `predict_fn` to blocks of the given columns using an Arrow UDF."""

    @arrow_udf("double")
    def predict_udf(*arrays: pa.Array) -> pa.Array:
        predictions = [
            predict_fn(chunk) for chunk in slice_block(_as_block(col_names, arrays))
        ]
        return pa.array(np.concatenate(predictions), pa.float64())

    return predict_udf(*col_names)
