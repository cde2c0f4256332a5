"""Token alignment between two tokenizers, for distillation or label transfer between models.

Both tokenizers encode the same bytes. Their shared token boundaries, found by `diagonals`, split
both sequences into groups that cover the same byte span. A link is the pair of tokens that ends a
group. Corpus-wide link counts determine which token of A best matches each token of B.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from zstandard import ZstdCompressor, ZstdDecompressor

from storecast.llm.diagonals import find_shared_boundaries
from storecast.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    read_tokenizer,
    tokenizer_path,
)
from storecast.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    slice_by_size,
    apply_text_udf,
)
from storecast.llm.tokenizer_pair import TokenizerPair

ALIGNMENT_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>"
)
ID_BITS = 32
PACKED_SLICE_BYTES = 2 << 20


def align_texts(tokenizers: TokenizerPair, texts: pa.Array) -> pa.StructArray:
    """Return an `ALIGNMENT_SCHEMA` struct for each text.

    The batch is aligned as one sequence, since every text ends on a group boundary.
    """
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    encodings, vocabularies = tokenizers.encode(prefixed), (
        tokenizers.a_bytes,
        tokenizers.b_bytes,
    )
    is_valid = pc.greater(pc.binary_length(texts), 0)
    for ids, vocab in zip(encodings, vocabularies):
        decoded = pc.binary_join(
            to_list_array(ids.offsets, vocab.take(ids.values)), b""
        )
        is_valid = pc.and_(is_valid, pc.equal(decoded, prefixed.cast(pa.binary())))
    encodings = [
        pc.if_else(is_valid, ids, pa.scalar([], ids.type)) for ids in encodings
    ]

    token_lengths = [
        pc.binary_length(vocab).take(ids.values)
        for ids, vocab in zip(encodings, vocabularies)
    ]
    boundary_masks = find_shared_boundaries(
        *[np.cumsum(lengths.to_numpy(), dtype=np.int32) for lengths in token_lengths]
    )
    cuts = [
        _cuts(mask, ids.offsets.to_numpy())
        for mask, ids in zip(boundary_masks, encodings)
    ]
    return pa.StructArray.from_arrays(
        [*encodings, *cuts], ["a_ids", "b_ids", "a_cuts", "b_cuts"]
    )


def _cuts(is_group_end: np.ndarray, text_starts: np.ndarray) -> pa.ListArray:
    """Return each group's exclusive end offset in tokens, relative to the start of its text."""
    last_token_indices = np.flatnonzero(is_group_end)
    list_offsets = np.searchsorted(last_token_indices, text_starts)
    relative_ends = (
        last_token_indices + 1 - text_starts[:-1].repeat(np.diff(list_offsets))
    )
    return to_list_array(list_offsets, relative_ends.astype(np.int32))


def group_ends(alignments: pa.StructArray, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs of side `a` or `b` and each group's exclusive end offset."""
    ids = alignments.field(f"{side}_ids")
    cuts = alignments.field(f"{side}_cuts")
    text_starts = lengths_to_offsets(ids.value_lengths())[:-1].repeat(
        cuts.value_lengths()
    )
    return ids.flatten().to_numpy(), text_starts + cuts.flatten().to_numpy()


def encode_links(alignments: pa.StructArray) -> pa.ListArray:
    """Encode each text's links as bigints, with B's ID in the low `ID_BITS` and A's ID above."""
    a_ids, b_ids = (
        ids[ends - 1] for ids, ends in (group_ends(alignments, side) for side in "ab")
    )
    links = a_ids.astype(np.int64) << ID_BITS | b_ids
    return to_list_array(
        lengths_to_offsets(alignments.field("a_cuts").value_lengths()), links
    )


def pack_links(links: pa.ListArray) -> pa.Array:
    """Sort and compress each text's links, to about two bytes per link."""
    compressor = ZstdCompressor(level=1)
    values = links.values.to_numpy()
    sorted_links = (
        np.sort(values[start:end]) for start, end in pairwise(links.offsets.to_numpy())
    )
    return pa.array(map(compressor.compress, sorted_links), pa.binary())


def unpack_links(batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
    """Decompress the output of `pack_links` in bounded chunks. Nulls become empty lists."""
    decompressor = ZstdDecompressor()
    for batch in batches:
        for chunk in slice_by_size(
            batch, pc.binary_length(batch).fill_null(0), PACKED_SLICE_BYTES
        ):
            buffers = [
                decompressor.decompress(blob) if blob else b""
                for blob in chunk.to_pylist()
            ]
            values = np.frombuffer(b"".join(buffers), np.int64)
            yield to_list_array(
                lengths_to_offsets([len(buf) // values.itemsize for buf in buffers]),
                values,
            )


@dataclass(frozen=True)
class TokenAligner:
    """Aligns tokens from a byte-level `tokenizers` file (A) and a SentencePiece BPE model (B).

    Both encode the text without special tokens and with a leading space, which SentencePiece adds
    by default. Relative paths are resolved against `$TOKENIZER_DIR`.
    """

    a_file: str = BYTE_TOKENIZER
    b_file: str = PIECE_TOKENIZER

    def align(self, docs: DataFrame) -> DataFrame:
        """Add an `alignment` struct (`ALIGNMENT_SCHEMA`) for each full `text`, without a shuffle.

        Group g spans `a_ids` from `a_cuts[g - 1]` up to `a_cuts[g]`, and likewise for `b_ids`. All
        four arrays are empty if the text is null, empty, or fails to round-trip through either
        tokenizer, such as text containing U+2581. Identical texts produce identical results.
        """
        files = read_tokenizer(self.a_file), tokenizer_path(self.b_file).read_bytes()
        if not TokenizerPair(*files).is_lossless():
            raise ValueError(
                f"{self.a_file} or {self.b_file} changes texts, so bytes don't align"
            )
        get_tokenizers = cache_per_worker(docs.sparkSession, TokenizerPair, *files)
        alignment = apply_text_udf(
            lambda texts: align_texts(get_tokenizers(), texts), ALIGNMENT_SCHEMA
        )
        return docs.withColumn("alignment", alignment)


@dataclass(frozen=True)
class LinkCounts:
    """Corpus statistics per `link`: `a_id`, `b_id`, `count` and `is_best` (top count for `b_id`).

    When two tokens end at the same offset, one is a suffix of the other. The two vocabularies
    therefore limit the table to about half a million rows, regardless of the corpus.
    """

    table: pa.Table

    @classmethod
    def count(cls, df: DataFrame) -> "LinkCounts":
        """Count the `links` produced by `pack_links`, pre-aggregating per task before the shuffle.

        Duplicate rows are each counted. All links tied for a `b_id`'s top count are marked best.
        """

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for links in unpack_links(batch["links"] for batch in batches):
                yield pa.record_batch(
                    links.values.value_counts().flatten(), ["link", "n"]
                )

        partial_counts = df.select("links").mapInArrow(
            count_partition, "link bigint, n bigint"
        )
        counts = partial_counts.groupBy("link").agg(F.sum("n").alias("count")).toArrow()
        a_ids, b_ids = np.divmod(counts["link"].to_numpy(), 1 << ID_BITS)
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, counts["count"].to_numpy())
        columns = {
            "link": counts["link"],
            "a_id": a_ids,
            "b_id": b_ids,
            "count": counts["count"],
        }
        return cls(
            pa.table(
                {**columns, "is_best": pc.equal(counts["count"], max_counts[b_ids])}
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `n_best`, the number of a row's `links` marked best, and `count_sum` over all of them.

        Unseen links contribute nothing, and rows with null or empty `links` get zeros.
        """
        broadcast_counts = df.sparkSession.sparkContext.broadcast(
            self.table.combine_chunks()
        )

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            link_counts = broadcast_counts.value
            for links in unpack_links(batches):
                indices = pc.index_in(links.values, link_counts["link"])
                totals = []
                for name in ("is_best", "count"):
                    values = (
                        link_counts[name].cast(pa.int64()).take(indices).fill_null(0)
                    )
                    totals.append(np.diff(lengths_to_offsets(values)[links.offsets]))
                yield pa.StructArray.from_arrays(totals, ["n_best", "count_sum"])

        totals = arrow_udf(score_batches, "n_best bigint, count_sum bigint")("links")
        return df.withColumns({name: totals[name] for name in ("n_best", "count_sum")})
