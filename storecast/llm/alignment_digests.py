"""Token alignment summaries: counts, links and a hash of the aligned groups."""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from storecast.llm.alignment import group_ends, encode_links, pack_links
from storecast.llm.tasks import to_list_array, lengths_to_offsets, slice_by_size

SUMMARY_COLUMN_TYPES = {
    **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "bigint"),
    "groups_sha256": "string",
    "links": "binary",
}
SLICE_TOKENS = 1 << 17


def summarize_alignments(df: DataFrame) -> DataFrame:
    """Replace the `alignment` column with the columns in `SUMMARY_COLUMN_TYPES`.

    `groups_sha256` hashes the groups' decimal token IDs, serialized as `a1,a2|b1;a3|b2,b3`. It is
    empty if there are no tokens. When called directly after `TokenAligner.align`, Spark runs both
    steps in one Python worker, so the token IDs never reach the JVM.
    """

    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_strings = pa.array([], pa.binary())
        for batch in batches:
            for alignments in slice_by_size(
                batch, batch.field("a_ids").value_lengths(), SLICE_TOKENS
            ):
                encodings = [alignments.field(name) for name in ("a_ids", "b_ids")]
                max_id = max(pc.max(ids.flatten()).as_py() or 0 for ids in encodings)
                if max_id >= len(id_strings):
                    id_strings = pa.array(
                        b"%d," % i for i in range(1 << max_id.bit_length())
                    )
                serialized = _serialize_groups(alignments, id_strings).to_pylist()
                digests = [
                    sha256(text[:-1]).hexdigest() if text else "" for text in serialized
                ]
                list_arrays = [
                    *encodings,
                    alignments.field("a_cuts"),
                    links := encode_links(alignments),
                ]
                counts = [
                    array.value_lengths().cast(pa.int64()) for array in list_arrays
                ]
                columns = [*counts, pa.array(digests), pack_links(links)]
                yield pa.StructArray.from_arrays(columns, list(SUMMARY_COLUMN_TYPES))

    schema_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in SUMMARY_COLUMN_TYPES.items()
    )
    summarized = df.withColumn(
        "alignment", arrow_udf(summarize, schema_ddl)("alignment")
    )
    return summarized.withColumns(
        {name: col("alignment")[name] for name in SUMMARY_COLUMN_TYPES}
    ).drop("alignment")


def _serialize_groups(alignments: pa.StructArray, id_strings: pa.Array) -> pa.Array:
    """Serialize each text's groups, terminating every group with a semicolon.

    Each entry in `id_strings` must end with a comma.
    """
    (a_ids, a_ends), (b_ids, b_ends) = (group_ends(alignments, side) for side in "ab")
    a_sizes = np.diff(a_ends, prepend=0)
    b_sizes = np.diff(b_ends, prepend=0)
    ids = np.empty(len(a_ids) + len(b_ids), np.int32)
    ids[np.arange(len(a_ids)) + (b_ends - b_sizes).repeat(a_sizes)] = a_ids
    ids[np.arange(len(b_ids)) + a_ends.repeat(b_sizes)] = b_ids

    _, offsets, data_buffer = id_strings.take(ids).buffers()
    starts = np.frombuffer(offsets, np.int32, len(ids) + 1)
    data = np.frombuffer(data_buffer, np.uint8).copy()
    data[starts[a_ends + b_ends - b_sizes] - 1] = ord("|")
    data[starts[a_ends + b_ends] - 1] = ord(";")
    delimited = pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets, pa.py_buffer(data)]
    )
    n_ids = pc.add(
        *[alignments.field(name).value_lengths() for name in ("a_ids", "b_ids")]
    )
    return pc.binary_join(to_list_array(lengths_to_offsets(n_ids), delimited), b"")
