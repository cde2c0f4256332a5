"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Every n-gram of `min_match` words in a document is a seed, which is joined to the benchmark's seeds.
The shared seeds give an upper bound on the document's coverage of an item. Pairs whose bound meets
the threshold are tiled: the longest common run of unmarked words is repeatedly found by its
Karp-Rabin fingerprint and marked in both. Tiles can occur in any order, so reordered items are
still detected.

Matching ignores case and punctuation.
"""

import logging
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline_outer,
    lit,
    md5,
    octet_length,
    size,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storecast.functions.names import unique_column_name
from storecast.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    apply_text_udf,
    sanitize_text,
)
from storecast.llm.words import (
    PUNCTUATION_TO_SPACES,
    RollingHashes,
    normalize_texts,
    hash_words,
)
from storecast.operators.skew import attach
from storecast.sources.scratch import materialize

log = logging.getLogger(__name__)

TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"
LEAKS_SCHEMA = (
    f"array<struct<item_id: bigint, coverage: double, tiles: {TILES_SCHEMA}>>"
)


def hash_word_sequences(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array of word hashes for each text."""
    return (
        hash_words(text.translate(PUNCTUATION_TO_SPACES).split())
        for text in normalize_texts(texts)
    )


class _TilingSequence:
    """Tiling state for one sequence: candidate start positions and the max tile length at each."""

    def __init__(self, hashes: RollingHashes, starts: np.ndarray):
        self.runs, self.starts = hashes, starts
        self.room = len(hashes.unshift) - starts

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = self.starts[self.room >= length]
        return starts, self.runs.at(starts, length)

    def mark(self, start: int, length: int) -> None:
        before_end = self.starts < start + length
        self.room[before_end] = np.minimum(self.room, start - self.starts)[before_end]


def greedy_tiles(
    item: RollingHashes, doc: RollingHashes, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, document start, length), longest first and leftmost on ties."""
    item_seeds = item.every(min_match)
    doc_seeds = doc.every(min_match)
    item_state = _TilingSequence(item, np.flatnonzero(np.isin(item_seeds, doc_seeds)))
    doc_state = _TilingSequence(doc, np.flatnonzero(np.isin(doc_seeds, item_seeds)))

    def find_first_match(length: int) -> tuple[int, int] | None:
        item_starts, item_hashes = item_state.unmarked(length)
        doc_starts, doc_hashes = doc_state.unmarked(length)
        match_idx = np.flatnonzero(np.isin(item_hashes, doc_hashes))
        if not len(match_idx):
            return None
        return int(item_starts[match_idx[0]]), int(
            doc_starts[np.argmax(doc_hashes == item_hashes[match_idx[0]])]
        )

    tiles, max_length = [], len(item.unshift)
    while True:
        lengths = range(min_match, max_length + 1)
        n_matching = bisect_left(
            lengths, True, key=lambda length: find_first_match(length) is None
        )
        if not n_matching:
            return tiles
        max_length = lengths[n_matching - 1]
        while match := find_first_match(max_length):
            item_state.mark(match[0], max_length)
            doc_state.mark(match[1], max_length)
            tiles.append((*match, max_length))


class SeedIndex:
    """A sorted index of benchmark item seeds, with a bitmap prefilter."""

    def __init__(self, items: pa.Array, min_match: int):
        self.min_match = min_match
        self.items = list(hash_word_sequences(items))
        self.bounds = lengths_to_offsets(list(map(len, self.items)))
        seeds = [RollingHashes(words).every(min_match) for words in self.items]
        positions = [
            offset + np.arange(len(item_seeds))
            for offset, item_seeds in zip(self.bounds, seeds)
        ]
        order = np.argsort(np.concatenate(seeds))
        self.seeds = np.concatenate(seeds)[order]
        self.places = np.concatenate(positions)[order]

        n_bits = max(20, len(order).bit_length() + 4)
        self.shift = 64 - n_bits
        self.may_hold = np.zeros(1 << n_bits, bool)
        self.may_hold[self.seeds >> self.shift] = True

    def matches(
        self, words: np.ndarray, min_coverage: float
    ) -> Iterator[tuple[int, float, list]]:
        """Yield (index, coverage, tiles) for each item that meets `min_coverage` in a document."""
        doc = RollingHashes(words)
        for item_idx in self._candidates(doc.every(self.min_match), min_coverage):
            item = self.items[item_idx]
            tiles = greedy_tiles(RollingHashes(item), doc, self.min_match)
            coverage = sum(length for *_, length in tiles) / len(item)
            if coverage >= min_coverage:
                yield item_idx, coverage, tiles

    def _candidates(self, seeds: np.ndarray, min_coverage: float) -> list[int]:
        """Find items whose seed coverage, an upper bound on tile coverage, meets `min_coverage`."""
        seeds = seeds[self.may_hold[seeds >> self.shift]]
        starts = self.seeds.searchsorted(seeds)
        ends = self.seeds.searchsorted(seeds, "right")
        match_ranges = {
            (start, end)
            for start, end in zip(starts.tolist(), ends.tolist())
            if end > start
        }
        if not match_ranges:
            return []
        positions = np.sort(
            np.concatenate([self.places[start:end] for start, end in match_ranges])
        )
        n_new_words = np.minimum(
            np.diff(positions, prepend=-self.min_match), self.min_match
        )
        item_indices, inverse = np.unique(
            self.bounds.searchsorted(positions, "right") - 1, False, True
        )
        item_lengths = self.bounds[item_indices + 1] - self.bounds[item_indices]
        return item_indices[
            np.bincount(inverse, n_new_words) / item_lengths >= min_coverage
        ].tolist()


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for contamination against a `benchmark` of `item_id` and `text`.

    A document leaks an item if tiles of at least `min_match` words cover at least `min_coverage` of
    the item's words. A benchmark of up to `broadcast_bytes` is broadcast, and documents are checked
    map-side. A larger one is joined on seeds in Spark, which scans the documents twice regardless
    of the benchmark's size.

    Null and empty texts never match. Neither do items shorter than `min_match` words, whose count
    is logged as a warning. Benchmark rows are deduplicated. Each document row is checked on its own
    full text, even if its id is null or duplicated. With an empty benchmark, all documents are clean.
    """

    benchmark: DataFrame
    min_match: int = 4
    min_coverage: float = 0.5
    broadcast_bytes: int = 16 << 20

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return one row per document and leaked item: `doc_id` and the `LEAKS_SCHEMA` fields."""
        with_leaks = self._with_leaks(docs.select("doc_id", "text"), "leaks")
        # With a plain `inline`, Spark would infer a filter that searches each text a second time.
        return with_leaks.select("doc_id", inline_outer("leaks")).dropna(
            subset="coverage"
        )

    def flag(self, docs: DataFrame) -> DataFrame:
        """Add `contaminated`, the leak count `n_items`, and the top match's `item_id` and `coverage`.

        The top match has the highest coverage, with ties broken by lowest id. Clean documents get a
        null `item_id` and a coverage of 0.
        """
        leaks_col = unique_column_name("leaks", docs)
        ranked_sql = f"transform({leaks_col}, it -> named_struct('rank', -it.coverage, 'leak', it))"
        top_leak = array_min(expr(ranked_sql))["leak"]
        flag_columns = {
            "contaminated": size(leaks_col) > 0,
            "n_items": size(leaks_col).cast("bigint"),
            "item_id": top_leak["item_id"],
            "coverage": coalesce(top_leak["coverage"], lit(0.0)),
        }
        return (
            self._with_leaks(docs, leaks_col).withColumns(flag_columns).drop(leaks_col)
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated documents, leaving the remaining rows unchanged."""
        leaks_col = unique_column_name("leaks", docs)
        return (
            self._with_leaks(docs, leaks_col)
            .where(size(leaks_col) == 0)
            .drop(leaks_col)
        )

    def _with_leaks(self, docs: DataFrame, leaks_col: str) -> DataFrame:
        """Add each row's leaked items as the column `leaks_col`, of type `LEAKS_SCHEMA`."""
        items = self.benchmark.select(
            col("item_id").cast("bigint"), sanitize_text().alias("text")
        )
        items = materialize(
            items.distinct().withColumn("seeds", _seed_hashes(self.min_match))
        )
        total_size = F.sum(octet_length("text") + 8)
        is_short = size("seeds") == 0
        n_bytes, n_short = items.agg(total_size, count_if(is_short)).first()
        if n_short:
            log.warning(
                "%d benchmark items have under %d words to match",
                n_short,
                self.min_match,
            )
        if not n_bytes:
            return docs.withColumn(leaks_col, array().cast(LEAKS_SCHEMA))
        if n_bytes <= self.broadcast_bytes:
            return docs.withColumn(leaks_col, self._leaks_by_broadcast(items))

        join_key = unique_column_name("text_key", docs)
        leaks = materialize(self._leaks_by_join(docs, items).toDF(join_key, leaks_col))
        joined = attach(
            docs.withColumn(join_key, _text_hash()), leaks, [join_key]
        ).drop(join_key)
        return joined.withColumn(leaks_col, coalesce(leaks_col, array()))

    def _leaks_by_broadcast(self, items: DataFrame) -> Column:
        spark = items.sparkSession
        min_coverage = self.min_coverage
        table = items.drop("seeds").toArrow()
        arrow_type = to_arrow_type(DataType.fromDDL(LEAKS_SCHEMA))
        get_index = cache_per_worker(
            spark, SeedIndex, table["text"].combine_chunks(), self.min_match
        )
        item_ids = spark.sparkContext.broadcast(table["item_id"].to_pylist())

        def find_leaks(texts: pa.Array) -> pa.Array:
            matches = (
                get_index().matches(words, min_coverage)
                for words in hash_word_sequences(texts)
            )
            matches_with_ids = [
                [(item_ids.value[idx], *leak) for idx, *leak in leaks]
                for leaks in matches
            ]
            return pa.array(matches_with_ids, arrow_type)

        return apply_text_udf(find_leaks, LEAKS_SCHEMA)

    def _leaks_by_join(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the hash and leaks of each distinct contaminated text. Skewed seeds are salted."""
        min_match = self.min_match
        arrow_type = to_arrow_type(DataType.fromDDL(TILES_SCHEMA))

        def compute_tiles(item_texts: pa.Array, doc_texts: pa.Array) -> pa.Array:
            pairs = zip(hash_word_sequences(item_texts), hash_word_sequences(doc_texts))
            return pa.array(
                [greedy_tiles(*map(RollingHashes, pair), min_match) for pair in pairs],
                arrow_type,
            )

        texts = docs.select(sanitize_text().alias("text")).distinct()
        texts = materialize(
            texts.withColumns({"key": _text_hash(), "seeds": _seed_hashes(min_match)})
        )
        items = items.select(
            struct("item_id", _text_hash().alias("key")).alias("item"),
            col("text").alias("item_text"),
            (size("seeds") + min_match - 1).alias("n_words"),
            "seeds",
        )
        doc_seeds = texts.select("key", explode(array_distinct("seeds")).alias("seed"))
        item_seeds = materialize(
            items.select("item", "n_words", explode("seeds").alias("seed"))
        )
        seed_matches = attach(doc_seeds, item_seeds, ["seed"], "inner")
        match_counts = seed_matches.groupBy("key", "item", "n_words").count()
        # Each shared seed covers at most `min_match` words of the item, which bounds the coverage.
        is_candidate = min_match * col("count") / col("n_words") >= self.min_coverage
        candidates = materialize(match_counts.where(is_candidate).select("key", "item"))

        with_item_text = attach(candidates, items.drop("seeds"), ["item"], "inner")
        text_pairs = attach(with_item_text, texts.drop("seeds"), ["key"], "inner")
        tiles = arrow_udf(compute_tiles, TILES_SCHEMA)("item_text", "text").alias(
            "tiles"
        )
        tiled = materialize(text_pairs.select("key", "item.item_id", "n_words", tiles))
        n_covered = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
        with_coverage = tiled.withColumn("coverage", n_covered / col("n_words"))
        leaks = collect_list(struct("item_id", "coverage", "tiles"))
        return (
            with_coverage.where(col("coverage") >= self.min_coverage)
            .groupBy("key")
            .agg(leaks)
        )


def _seed_hashes(min_match: int) -> Column:
    """Hash every n-gram of `min_match` words in the `text` column."""

    def hash_ngrams(texts: pa.Array) -> pa.Array:
        seeds = [
            RollingHashes(words).every(min_match)
            for words in hash_word_sequences(texts)
        ]
        return to_list_array(
            lengths_to_offsets(list(map(len, seeds))),
            np.concatenate(seeds).view(np.int64),
        )

    return apply_text_udf(hash_ngrams, "array<bigint>")


def _text_hash() -> Column:
    return unhex(md5(sanitize_text()))
