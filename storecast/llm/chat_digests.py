"""Compute counts and SHA-256 digests of unpacked conversations."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from storecast.sources.scratch import materialize

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
# Maps each digest column to the text column it hashes.
DIGEST_SOURCE_COLUMNS = {"turns_sha256": "spelled", "loss_sha256": "loss_text"}
OUTPUT_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)


def digest_conversations(unpacked: DataFrame) -> DataFrame:
    """Return one row of `OUTPUT_COLUMNS` per conversation in the output of `unpack_conversations`.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. Partial SHA-256
    digests cannot be combined, so multipart conversations are hashed incrementally in part order.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn.role, lit("\n"), turn.text, lit("\n"))

    is_single_part = col("n_parts") == 1
    sequences = materialize(
        unpacked.withColumn(
            "spelled", array_join(transform("turns", serialize_turn), "")
        ).select(
            "conv_id",
            "part_no",
            "n_parts",
            size("turns").cast("bigint").alias("n_turns"),
            length("loss_text").cast("bigint").alias("loss_chars"),
            length("formatted").cast("bigint").alias("formatted_chars"),
            *[
                when(is_single_part, sha2(source, 256)).alias(name)
                for name, source in DIGEST_SOURCE_COLUMNS.items()
            ],
            *[
                when(~is_single_part, col(source)).alias(source)
                for source in DIGEST_SOURCE_COLUMNS.values()
            ],
        )
    )
    single_part_digests = sequences.where(is_single_part).select(*OUTPUT_COLUMNS)
    schema = to_arrow_schema(single_part_digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_digest(parts)}], schema
            )

    parts = sequences.where(col("n_parts") > 1).repartition("conv_id")
    sorted_parts = parts.sortWithinPartitions("conv_id", "part_no")
    return single_part_digests.union(
        sorted_parts.mapInArrow(digest_partition, single_part_digests.schema)
    )


def _digest(parts: Iterator[dict]) -> dict:
    counts = dict.fromkeys(COUNT_COLUMNS, 0)
    hashers = {name: sha256() for name in DIGEST_SOURCE_COLUMNS}
    for part in parts:
        for name in COUNT_COLUMNS:
            counts[name] += part[name]
        for name, source in DIGEST_SOURCE_COLUMNS.items():
            hashers[name].update(part[source].encode())
    return counts | {name: hasher.hexdigest() for name, hasher in hashers.items()}
