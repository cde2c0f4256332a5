"""Shuffle numeric data as compressed chunks, which are far smaller than individual rows."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

BUFFER_ROWS = 500_000


def apply_per_bucket(
    df: DataFrame,
    n_partitions: int,
    bucket_fn: Callable[[dict], pa.Table],
    schema: str,
    bin_edges: Mapping[str, np.ndarray] | None = None,
) -> DataFrame:
    """Group by the bucket ID `lot` and call `bucket_fn` with the other columns as a dict of arrays.

    Bucket IDs start at 0, and each bucket must fit in a task's memory. All columns must be numeric
    and non-null. Columns in `bin_edges` are shuffled and passed on as uint8 bin indices: the
    number of edges less than or equal to the value.
    """
    bin_edges = bin_edges or {}
    arrow_schema = to_arrow_schema(df.drop("lot").schema)
    dtypes = {
        field.name: np.dtype(field.type.to_pandas_dtype()) for field in arrow_schema
    }
    dtypes |= dict.fromkeys(bin_edges, np.dtype(np.uint8))
    *offsets, row_size = np.cumsum(
        [dtype.itemsize for dtype in dtypes.values()]
    ).tolist()

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            if any(column.null_count for column in table.columns):
                raise ValueError("rows with missing values cannot be packed")
            bucket_ids = table["lot"].to_numpy()
            order = bucket_ids.astype(np.min_scalar_type(bucket_ids.max())).argsort(
                kind="stable"
            )
            # Byte stream split: one plane per byte position, since similar bytes compress well.
            planes = np.empty((row_size, len(table)), np.uint8)
            for name, column_planes in zip(dtypes, np.split(planes, offsets)):
                values = table[name].to_numpy()
                if name in bin_edges:
                    values = (
                        bin_edges[name].searchsorted(values, "right").astype(np.uint8)
                    )
                column_planes[:] = (
                    values[order].view(np.uint8).reshape(len(table), -1).T
                )
            unique_ids, counts = np.unique(bucket_ids, return_counts=True)
            chunks = np.split(planes, counts.cumsum()[:-1], axis=1)
            compressed = [
                pa.compress(chunk.tobytes(), "zstd", asbytes=True) for chunk in chunks
            ]
            yield pa.record_batch(
                {"lot": unique_ids, "n_rows": counts, "piece": compressed}
            )

    def process_bucket(compressed: pa.Table) -> pa.Table:
        buffers = [
            pa.decompress(chunk.as_buffer(), n_rows.as_py() * row_size, "zstd")
            for n_rows, chunk in zip(compressed["n_rows"], compressed["piece"])
        ]
        planes = np.hstack(
            [np.frombuffer(buf, np.uint8).reshape(row_size, -1) for buf in buffers]
        )
        columns = (
            np.stack(list(group), axis=1).ravel() for group in np.split(planes, offsets)
        )
        return bucket_fn(
            {name: column.view(dtypes[name]) for name, column in zip(dtypes, columns)}
        )

    chunks_df = df.mapInArrow(compress_batches, "lot int, n_rows bigint, piece binary")
    return (
        chunks_df.repartitionById(n_partitions, "lot")
        .groupBy("lot")
        .applyInArrow(process_bucket, schema)
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BUFFER_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
