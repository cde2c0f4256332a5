"""Pack conversations into training sequences, deduplicating shared prefixes of turns.

Sorting conversations by their turns yields the depth-first order of their prefix tree, so each one
adds only the turns it doesn't share with the previous one. The sort uses range partitioning, which
spreads the work over many tasks even when most conversations share a prefix. First-turn hashes
identify up front the conversations that have no shared prefix. Those skip this shuffle and are
packed in the task that aggregated their turns.

A turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. The two special tokens take the first
two ids after the tokenizer's vocabulary. In text, every `<|` is escaped as `<\\|`, and sequences that
already look escaped get another backslash; roles are percent-encoded. This is reversible and
prevents content from injecting a special token.

Each output row is a pack with:

- `token_ids`, `position_ids` (the position within the conversation) and `loss_mask` (true for
  assistant text), all of equal length;
- `nodes`, one per distinct turn: its token range `start` to `end`, its `parent` node or -1, its
  `ancestors` intervals, and the `n_conversations` that contain it, for loss weighting. A token
  attends to its node's `ancestors` and, causally, to its own node;
- `conversations`: each `conv_id` with the node of its last turn, `leaf`.

A conversation too large for one task is split at turn boundaries into `n_parts`, indexed from 0 by
`part_no`, which may end up in different packs. The nodes of a later part also attend to all
`n_carried` tokens of the conversation's earlier parts, and their positions are offset by that count.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    least,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storecast.llm.bpe import spelled_bytes
from storecast.llm.lookups import Lookup
from storecast.llm.pieces import LibraryEncoder
from storecast.llm.tables import BYTE_TOKENIZER, read_tokenizer
from storecast.llm.tasks import (
    lengths_to_offsets,
    cache_per_worker,
    slice_by_size,
    sanitize_text,
)
from storecast.operators.numbering import number_rows
from storecast.operators.skew import attach
from storecast.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LOSS_ROLE = "assistant"
# Number of leading turns in the partition key. The sort within each partition uses all turns.
SORT_PREFIX_TURNS = 16
SLICE_BYTES = 1 << 20

PACKS_SCHEMA = """
    token_ids array<int>, position_ids array<bigint>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, ancestors: array<struct<start: int, end: int>>,
        n_conversations: int, n_carried: bigint>>,
    conversations array<struct<conv_id: bigint, leaf: int, part_no: int, n_parts: int>>"""
UNPACKED_SCHEMA = "conv_id bigint, part_no int, n_parts int, formatted string, loss_texts array<string>"
SEQUENCE_KEY = ["conv_id", "part_no", "n_parts"]


def escape_special_tokens(text: Column) -> Column:
    """Escape text by inserting a backslash into every `<|`, `<\\|`, `<\\\\|` and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undo `escape_special_tokens`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


@dataclass(frozen=True)
class Turn:
    """A tokenized turn. Equality compares only role and text."""

    role: str
    text: str
    token_ids: np.ndarray = field(compare=False)
    loss_mask: np.ndarray = field(compare=False)


class ChatTemplate:
    """Encodes escaped turns as tokens and decodes tokens back to text."""

    def __init__(self, tokenizer_json: str):
        self.encoder = LibraryEncoder(tokenizer_json)
        self.tokenizer = self.encoder.tokenizer
        if self.tokenizer.normalizer is not None or self.tokenizer.decoder is None:
            raise ValueError(
                "conversations need a tokenizer that decodes to the original text"
            )
        self.tokenizer.add_special_tokens([TURN_START, TURN_END])
        self.spellings = np.full(self.tokenizer.get_vocab_size(), b"", object)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.spellings[token_id] = spelled_bytes(token)
        self.closing = self._encode([f"{TURN_END}\n"])[0]

    def render(self, roles: list[str], texts: list[str]) -> list[Turn]:
        """Tokenize turns, encoding text and template separately so the loss mask aligns exactly."""
        headers = self._encode([f"{TURN_START}{role}\n" for role in roles])
        turns = []
        for role, text, header, body in zip(roles, texts, headers, self._encode(texts)):
            token_ids = np.concatenate([header, body, self.closing])
            loss_mask = np.zeros(len(token_ids), bool)
            loss_mask[len(header) : len(header) + len(body)] = role == LOSS_ROLE
            turns.append(Turn(role, text, token_ids, loss_mask))
        return turns

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode token ids to text, keeping special tokens."""
        return b"".join(self.spellings[token_ids].tolist()).decode()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        ids = self.encoder.encode(pa.array(texts, pa.string()))
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])


class PrefixTreePack:
    """A prefix tree of turns, built in depth-first order."""

    def __init__(self):
        self.turns: list[Turn] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[int] = []
        self.n_tokens = 0

    def new_tokens(self, turns: list[Turn], n_carried: int) -> int:
        """Count the tokens that a conversation would add to the pack."""
        return sum(
            len(turn.token_ids) for turn in turns[len(self._shared(turns, n_carried)) :]
        )

    def add(self, key: dict, turns: list[Turn], n_carried: int) -> None:
        """Add a conversation or one of its parts, reusing any prefix shared with the previous one."""
        self.path = self._shared(turns, n_carried)
        for turn in turns[len(self.path) :]:
            parent = self.path[-1] if self.path else -1
            span = {"start": self.n_tokens, "end": self.n_tokens + len(turn.token_ids)}
            self.path.append(len(self.nodes))
            context = {
                "parent": parent,
                "ancestors": self._up_to(parent),
                "n_carried": n_carried,
            }
            self.nodes.append({**span, **context, "n_conversations": 0})
            self.turns.append(turn)
            self.n_tokens = span["end"]
        for node_idx in self.path:
            self.nodes[node_idx]["n_conversations"] += 1
        self.conversations.append({**key, "leaf": self.path[-1]})

    def row(self) -> dict:
        """Return the pack as a row matching `PACKS_SCHEMA`."""
        positions = [
            np.arange(node["end"] - node["start"])
            + node["n_carried"]
            + sum(span["end"] - span["start"] for span in node["ancestors"])
            for node in self.nodes
        ]
        return {
            "token_ids": np.concatenate([turn.token_ids for turn in self.turns]),
            "position_ids": np.concatenate(positions),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }

    def _shared(self, turns: list[Turn], n_carried: int) -> list[int]:
        # A later part continues from turns outside the pack, so it cannot share a prefix.
        if n_carried or (self.nodes and self.nodes[-1]["n_carried"]):
            return []
        common_prefix = takewhile(
            lambda pair: self.turns[pair[0]] == pair[1], zip(self.path, turns)
        )
        return [node_idx for node_idx, _ in common_prefix]

    def _up_to(self, node_idx: int) -> list[dict]:
        """Return the token intervals of a node and its ancestors, merging adjacent ones."""
        if node_idx < 0:
            return []
        node = self.nodes[node_idx]
        spans = list(node["ancestors"])
        start = node["start"]
        if spans and spans[-1]["end"] == start:
            start = spans.pop()["start"]
        return [*spans, {"start": start, "end": node["end"]}]


def pack_conversations(
    turns: DataFrame,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
    tokenizer_file: str = BYTE_TOKENIZER,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into prefix trees matching `PACKS_SCHEMA`.

    A pack is flushed at `max_tokens` or `max_conversations`, and the next repeats the shared turns.
    Each conversation is one sequence; one that exceeds `max_tokens` gets its own pack. Partitioning
    affects which conversations share a pack, but not what each of them attends to.

    Only conversations larger than `part_bytes` (about a million tokens by default) are never
    aggregated in a single task. They are split at turn boundaries into parts of roughly that size.
    Their tokens keep the positions and context they have in the full conversation.

    A null role or text is treated as empty. Turns are ordered by `turn`, nulls last, with ties
    broken by role and text. Duplicate rows are kept as duplicate turns. Each row with a null
    `conv_id` is a separate conversation.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)
    get_template = cache_per_worker(turns.sparkSession, ChatTemplate, tokenizer_json)
    schema = to_arrow_schema(StructType.fromDDL(PACKS_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = PrefixTreePack()
        for rows in (
            chunk
            for batch in batches
            for chunk in slice_by_size(batch, batch["size"], SLICE_BYTES)
        ):
            roles, texts = rows["turns"].flatten().flatten()
            rendered = get_template().render(roles.to_pylist(), texts.to_pylist())
            turn_ranges = pairwise(lengths_to_offsets(rows["turns"].value_lengths()))
            completed_packs = []
            keys = rows.select(SEQUENCE_KEY).to_pylist()
            carried_counts = rows["n_carried"].to_pylist()
            for key, n_carried, (start, end) in zip(
                keys, carried_counts, turn_ranges, strict=True
            ):
                remaining_tokens = max(max_tokens - pack.n_tokens, 0)
                overflows = (
                    pack.n_tokens
                    and pack.new_tokens(rendered[start:end], n_carried)
                    > remaining_tokens
                )
                if overflows or len(pack.conversations) == max_conversations:
                    completed_packs.append(pack.row())
                    pack = PrefixTreePack()
                pack.add(key, rendered[start:end], n_carried)
            yield pa.RecordBatch.from_pylist(completed_packs, schema)
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], schema)

    @arrow_udf("bigint")
    def count_tokens(roles: pa.Array, texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"role": roles, "text": texts})
        token_counts = []
        for rows in slice_by_size(batch, pc.binary_length(texts), SLICE_BYTES):
            token_counts += [
                len(turn.token_ids)
                for turn in get_template().render(*rows.to_pydict().values())
            ]
        return pa.array(token_counts, pa.int64())

    sequences = _build_sequences(
        turns, part_bytes, count_tokens(*_escape_fields(col("entry")))
    )
    sequences = sequences.withColumn(
        "path", transform("turns", lambda turn: xxhash64(turn))
    )
    return (
        sequences.where("may_merge")
        .repartitionByRange(F.slice("path", 1, SORT_PREFIX_TURNS), "conv_id", "part_no")
        .sortWithinPartitions("path", "conv_id", "part_no")
        .union(sequences.where("not may_merge"))
        .mapInArrow(pack_partition, PACKS_SCHEMA)
    )


def _escape_fields(turn: Column) -> tuple[Column, Column]:
    return url_encode(turn.role).alias("role"), escape_special_tokens(turn.text).alias(
        "text"
    )


def _build_sequences(turns: DataFrame, part_bytes: int, n_tokens: Column) -> DataFrame:
    """Build one row per `SEQUENCE_KEY` with `n_carried`, sorted and escaped `turns`, and byte `size`.

    `may_merge` is false if no other conversation has the same first turn. `n_tokens` is the token
    count of a turn's `entry` and is evaluated only for oversized conversations.
    """
    text = sanitize_text().alias("text")
    is_last = col("turn").isNull().alias("is_last")
    entries = turns.select(
        col("conv_id").cast("bigint"),
        *_single_part_columns(),
        struct(is_last, "turn", sanitize_text("role").alias("role"), text).alias(
            "entry"
        ),
        (octet_length(text) + len(TURN_START + TURN_END)).alias("size"),
    )
    keyed_entries = entries.where("conv_id is not null")
    null_id_entries = entries.where("conv_id is null").withColumn(
        "entry", array("entry")
    )

    n_parts = (
        least(ceil(F.sum("size") / part_bytes), count("*")).cast("int").alias("n_parts")
    )
    summaries = _summarize_conversations(keyed_entries, n_parts)
    oversized = Lookup(summaries.where("n_parts > 1").select("conv_id"), "conv_id")
    parts = _split_oversized(keyed_entries, oversized, n_parts, n_tokens)
    # Flag mergeable conversations with null-entry marker rows. A join would shuffle the text again.
    markers = (
        _filter_shared_first_turn(summaries)
        .where("n_parts = 1")
        .select("conv_id", *_single_part_columns())
    )
    may_merge = bool_or(col("entry").isNull() | (col("n_parts") > 1))
    aggregated = (
        parts.unionByName(markers, allowMissingColumns=True)
        .groupBy(*SEQUENCE_KEY, "n_carried")
        .agg(collect_list("entry"), F.sum("size"), may_merge)
    )
    combined = aggregated.union(null_id_entries.select("*", lit(True)))
    sorted_turns = transform(
        sort_array("turns"), lambda turn: struct(*_escape_fields(turn))
    )
    sequences = combined.toDF(*SEQUENCE_KEY, "n_carried", "turns", "size", "may_merge")
    return sequences.withColumn("turns", sorted_turns)


def _single_part_columns() -> list[Column]:
    return [
        F.expr(expr) for expr in ("0 as part_no", "1 as n_parts", "0L as n_carried")
    ]


def _summarize_conversations(entries: DataFrame, n_parts: Column) -> DataFrame:
    """Compute each conversation's `n_parts` and first-turn hash, `opening` (the lowest on ties)."""
    entry = col("entry")
    turn = struct(
        entry.is_last, entry.turn, xxhash64(entry.role, entry.text).alias("hash")
    )
    hashed = entries.select("conv_id", "size", turn.alias("turn"))
    return materialize(
        hashed.groupBy("conv_id").agg(n_parts, F.min("turn").hash.alias("opening"))
    )


def _filter_shared_first_turn(summaries: DataFrame) -> DataFrame:
    shared_hashes = (
        summaries.groupBy("opening").count().where("count > 1").select("opening")
    )
    return Lookup(shared_hashes, "opening").onto(summaries, "left_semi")


def _split_oversized(
    entries: DataFrame, oversized: Lookup, n_parts: Column, n_tokens: Column
) -> DataFrame:
    """Split oversized conversations into turn ranges, setting `part_no`, `n_parts` and `n_carried`."""
    if not oversized.size:
        return entries

    # Rows that tie on this sort key are identical, so their relative order doesn't matter.
    numbered = number_rows(oversized.onto(entries, "left_semi"), ["conv_id", "entry"])
    spans = numbered.groupBy("conv_id").agg(
        n_parts, F.min("position").alias("opening"), count("*").alias("n_turns")
    )
    with_part_no = (
        Lookup(spans, "conv_id")
        .onto(numbered.drop("n_parts", "n_carried"))
        .withColumn(
            "part_no", F.expr("int((position - opening) * n_parts div n_turns)")
        )
    )
    part_key = ["conv_id", "part_no"]
    token_counts = (
        with_part_no.withColumn("n", n_tokens)
        .groupBy(part_key)
        .agg(F.sum("n").alias("n"))
    )
    n_carried = F.expr(
        "sum(n) over (partition by conv_id order by part_no) - n as n_carried"
    )
    with_offsets = attach(
        with_part_no,
        materialize(token_counts.select(*part_key, n_carried)),
        part_key,
        "inner",
    )
    return oversized.onto(entries, "left_anti").unionByName(
        with_offsets.select(entries.columns)
    )


def unpack_conversations(
    packs: DataFrame, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns `SEQUENCE_KEY`, the `formatted` text, the `turns` parsed from it as (role, text), and
    the `loss_text` selected by the loss mask. Turns and loss text are unescaped.
    """
    get_template = cache_per_worker(
        packs.sparkSession, ChatTemplate, read_tokenizer(tokenizer_file)
    )
    schema = to_arrow_schema(StructType.fromDDL(UNPACKED_SCHEMA))

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                batch, batch["token_ids"].value_lengths(), SLICE_BYTES
            ):
                unpacked = [
                    row
                    for pack in rows.to_struct_array()
                    for row in _read(pack, get_template())
                ]
                yield pa.RecordBatch.from_pylist(unpacked, schema)

    def parse_turn(turn: Column) -> Column:
        parts = split(substring_index(turn, TURN_END, 1), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescaped(parts[1]).alias("text")
        )

    raw_turns = array_remove(split("formatted", rf"\Q{TURN_START}\E"), "")
    projected = packs.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected.mapInArrow(unpack_partition, UNPACKED_SCHEMA).select(
        *SEQUENCE_KEY,
        "formatted",
        transform(raw_turns, parse_turn).alias("turns"),
        array_join(transform("loss_texts", unescaped), "").alias("loss_text"),
    )


def _read(pack: pa.StructScalar, template: ChatTemplate) -> Iterator[dict]:
    token_ids, loss_mask = (
        np.asarray(pack[name].values) for name in ("token_ids", "loss_mask")
    )
    for conversation in pack["conversations"].as_py():
        leaf = pack["nodes"][conversation["leaf"]].as_py()
        spans = [*leaf["ancestors"], leaf]
        indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in spans]
        )
        mask_boundaries = np.flatnonzero(
            np.diff(loss_mask[indices], prepend=False, append=False)
        )
        yield {
            **{name: conversation[name] for name in SEQUENCE_KEY},
            "formatted": template.decode(token_ids[indices]),
            "loss_texts": list(
                map(
                    template.decode, np.split(token_ids[indices], mask_boundaries)[1::2]
                )
            ),
        }
