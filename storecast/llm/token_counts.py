"""Count tokens per section or field from a single tokenization of the whole document.

Tokenizing sections separately produces different tokens at the boundaries, so the totals would not
match training. Instead, the full text's tokens are joined to its sections by character span. Both
are sorted and in the same row, so the interval join is a binary search and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from storecast.llm.pieces import PieceCache, load_tokenizer
from storecast.llm.tables import BYTE_TOKENIZER, read_tokenizer
from storecast.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    slice_by_size,
    sanitize_text,
)

# Each rule maps a token's first and last character positions to the one that picks its section.
ATTRIBUTION_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

COUNTS_SCHEMA = """
    doc_id bigint, section_no bigint, section string, char_start bigint, char_end bigint,
    n_tokens bigint, n_crossing bigint"""


class SpanEncoder:
    """Computes token character spans using the offset mapping of the `tokenizers` library."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.cache = PieceCache(self.tokenizer, self._piece_spans)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character positions in the concatenated texts."""
        pieces = self.cache.pieces(texts).values
        spans = self.cache.by_piece(pieces)
        piece_starts = lengths_to_offsets(pc.utf8_length(pieces))[:-1].astype(np.int32)
        base_offsets = piece_starts.repeat(spans.value_lengths().to_numpy() // 2)
        start, end = spans.values.to_numpy().reshape(-1, 2).T
        return start + base_offsets, np.maximum(start, end - 1) + base_offsets

    def _piece_spans(self, pieces: list[str]) -> pa.ListArray:
        spans = [
            enc.offsets
            for enc in self.tokenizer.encode_batch(pieces, add_special_tokens=False)
        ]
        flat_spans = np.fromiter(chain.from_iterable(chain(*spans)), np.int32)
        return to_list_array(2 * lengths_to_offsets(list(map(len, spans))), flat_spans)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "middle",
    tokenizer_file: str = BYTE_TOKENIZER,
) -> DataFrame:
    """Count tokens per document section, returning one `COUNTS_SCHEMA` row for each.

    `sections` is an array of (name, length in code points) describing contiguous sections from the
    start of `text`. A token that crosses a boundary is attributed to the section containing its
    `first`, `middle` (rounded down) or `last` character, depending on `rule`, so `n_tokens` sums
    to the document's total. `n_crossing` counts the tokens that are only partly inside the
    section, regardless of attribution.

    Sections are clipped to the text, and null or negative lengths are treated as 0. Any remaining
    text forms a final section with a null name. A null or empty text without sections also gets
    such a section, with no tokens. Rows are counted independently, even with null or duplicate ids.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    get_encoder = cache_per_worker(
        docs.sparkSession, SpanEncoder, read_tokenizer(tokenizer_file)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch, pc.binary_length(batch["text"])):
                yield _assign_tokens_to_sections(
                    rows, *get_encoder().spans(rows["text"]), rule
                )

    input_sections = coalesce(
        sections.cast("array<struct<name: string, length: bigint>>"), array()
    )
    remainder = _section(lit(None).cast("string"), F.length(sanitize_text()))
    all_sections = concat(input_sections, array(remainder)).alias("sections")
    return docs.select(
        "doc_id", sanitize_text().alias("text"), all_sections
    ).mapInArrow(count_partition_tokens, COUNTS_SCHEMA)


def _assign_tokens_to_sections(
    rows: pa.RecordBatch, first_pos: np.ndarray, last_pos: np.ndarray, rule: str
) -> pa.RecordBatch:
    names, lengths = rows["sections"].flatten().flatten()
    row_offsets = lengths_to_offsets(rows["sections"].value_lengths())
    row_indices = np.arange(len(rows)).repeat(np.diff(row_offsets))
    section_no = np.arange(len(row_indices)) - row_offsets[row_indices]

    text_offsets = lengths_to_offsets(pc.utf8_length(rows["text"]))
    section_offsets = lengths_to_offsets(np.maximum(lengths.fill_null(0).to_numpy(), 0))
    spans = (
        np.stack([section_offsets[:-1], section_offsets[1:]])
        - section_offsets[row_offsets[row_indices]]
    )
    spans = np.minimum(spans, np.diff(text_offsets)[row_indices])
    start, end = (spans + text_offsets[row_indices]).astype(first_pos.dtype)

    anchor_pos = ATTRIBUTION_RULES[rule](first_pos, last_pos)
    n_tokens = np.searchsorted(anchor_pos, end) - np.searchsorted(anchor_pos, start)
    n_overlapping = np.searchsorted(first_pos, end) - np.searchsorted(last_pos, start)
    n_contained = np.maximum(
        np.searchsorted(last_pos, end) - np.searchsorted(first_pos, start), 0
    )
    counts = {
        "doc_id": rows["doc_id"].cast(pa.int64()).take(row_indices),
        "section_no": section_no,
        "section": names,
        "char_start": spans[0],
        "char_end": spans[1],
        "n_tokens": n_tokens,
        "n_crossing": np.where(end > start, n_overlapping - n_contained, 0),
    }
    is_remainder = np.diff(row_indices, append=len(rows)) > 0
    return pa.record_batch(counts).filter(
        ~is_remainder | (end > start) | (section_no == 0)
    )


def lead_and_paragraphs() -> Column:
    """Split `text` into sections: the first sentence as `lead`, then each line as a `paragraph`.

    Each section includes its trailing whitespace.
    """
    parts = regexp_extract_all(
        sanitize_text(), lit(r"\A[^\n]*?[.!?]\s+|[^\n]+\s*|\s+"), 0
    )
    return transform(
        parts,
        lambda part, i: _section(
            when(i == 0, "lead").otherwise("paragraph"), F.length(part)
        ),
    )


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "middle",
    tokenizer_file: str = BYTE_TOKENIZER,
) -> DataFrame:
    """Run `count_tokens` on `fields` concatenated with `separator`, with one section per field.

    Null fields are treated as empty. Each separator counts toward the preceding field.
    """
    parts = [concat(sanitize_text(name), lit(separator)) for name in fields[:-1]]
    parts.append(sanitize_text(fields[-1]))
    sections = [
        _section(lit(name), F.length(part))
        for name, part in zip(fields, parts, strict=True)
    ]
    docs_df = records.select(
        "doc_id", concat(*parts).alias("text"), array(*sections).alias("sections")
    )
    return count_tokens(docs_df, col("sections"), rule, tokenizer_file)


def _section(name: Column, length: Column) -> Column:
    return struct(name.alias("name"), length.cast("bigint").alias("length"))
