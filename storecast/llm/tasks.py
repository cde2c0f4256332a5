"""Helpers for processing text with NumPy and Arrow inside Spark tasks, in bounded memory."""

import gc
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

T = TypeVar("T")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

SLICE_BYTES = 4 << 20


def sanitize_text(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that evaluates `factory(*args)` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. A worker reuses the
    broadcast value across tasks, which also preserves the instance and anything it has cached.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            # Free the objects from this worker's previous job, which are no longer referenced.
            gc.collect()
            pa.default_memory_pool().release_unused()
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def slice_by_size(
    rows: Rows, sizes: pa.Array | np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split rows into slices whose total size exceeds `limit` by at most one row.

    After each slice, Arrow's unused pooled memory is released to the operating system.
    """
    sizes = np.asarray(sizes, np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(rows)]):
        yield rows.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def numbered_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple[int, pa.Table]]:
    """Group a partition's `text` rows into tables of about `limit` bytes, each with a unique id."""
    chunk_id = TaskContext.get().partitionId() << 32
    buffered = []
    n_bytes = 0
    for batch in batches:
        for rows in slice_by_size(
            batch, pc.binary_length(batch["text"]), max(1, limit // 4)
        ):
            buffered.append(rows)
            n_bytes += rows.nbytes
            if n_bytes >= limit:
                yield chunk_id, pa.Table.from_batches(buffered)
                chunk_id, buffered, n_bytes = chunk_id + 1, [], 0
    if buffered:
        yield chunk_id, pa.Table.from_batches(buffered)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, col_name: str = "text"
) -> Column:
    """Apply `func` as an Arrow UDF to slices of a text column, treating nulls as empty strings."""

    def convert_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slice_by_size(texts, pc.binary_length(texts)))

    return arrow_udf(convert_texts, return_type)(sanitize_text(col_name))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray | pa.Array) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
