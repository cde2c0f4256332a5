"""Test decontamination by greedy string tiling against a brute-force reference."""

import re
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storecast.llm.decontamination import Decontaminator, greedy_tiles
from storecast.llm.queries import benchmark_leaks
from storecast.llm.tables import read_corpus_table
from storecast.llm.words import RollingHashes, hash_words
from tests.llm.support import (
    collect_sorted,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)
BENCHMARK_ITEM = generate_text("item", 40).split()
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 0], ids=["broadcast", "joined"]
)


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = [*item, object()], [*doc, object()], []

    def match_length(offsets: tuple[int, int]) -> int:
        pairs = zip(item[offsets[0] :], doc[offsets[1] :])
        return next(
            i for i, (item_word, doc_word) in enumerate(pairs) if item_word != doc_word
        )

    offset_pairs = list(product(range(len(item)), range(len(doc))))
    while (
        length := match_length(best_offsets := max(offset_pairs, key=match_length))
    ) >= min_match:
        tiles.append((*best_offsets, length))
        for words, start in zip((item, doc), best_offsets):
            words[start : start + length] = [object() for _ in range(length)]
    return tiles


@settings(max_examples=300, deadline=None)
@given(WORD_LISTS, WORD_LISTS, st.integers(1, 4))
def test_greedy_tiles_match_reference(item, doc, min_match):
    actual = greedy_tiles(
        RollingHashes(hash_words(item)), RollingHashes(hash_words(doc)), min_match
    )
    assert actual == reference_tiles(item, doc, min_match)


@PARAMETRIZE_JOIN_STRATEGY
def test_detects_reordered_and_reformatted_items_but_ignores_low_coverage(
    spark, broadcast_bytes
):
    chunks = [" ".join(BENCHMARK_ITEM[start : start + 5]) for start in range(0, 40, 5)]
    texts = [
        f"{generate_text(1, 100_000)} {' '.join(BENCHMARK_ITEM)}",
        " filler ".join(reversed(chunks)),
        "“" + ",\n".join(BENCHMARK_ITEM).upper() + "”",
        " ".join(BENCHMARK_ITEM[:20]),
        " ".join(BENCHMARK_ITEM[:19]),
        " filler ".join([chunks[0]] * 50),
        " ".join(reversed(BENCHMARK_ITEM)),
    ]
    items = benchmark(spark, [" ".join(BENCHMARK_ITEM)])
    docs = documents(spark, texts)
    matches = Decontaminator(items, broadcast_bytes=broadcast_bytes).matches(docs)
    actual = [
        (row["doc_id"], row["coverage"], len(row["tiles"]))
        for row in collect_sorted(matches)
    ]
    assert actual == [(0, 1.0, 1), (1, 1.0, 8), (2, 1.0, 1), (3, 0.5, 1)]
    assert collect_sorted(matches)[0]["tiles"] == [
        {"item_start": 0, "doc_start": 100_000, "length": 40}
    ]


def test_document_word_matches_at_most_one_item_word(spark):
    decontaminator = Decontaminator(benchmark(spark, ["a b c d " * 5]))
    flagged = decontaminator.flag(documents(spark, ["a b c d", "a b c d " * 20_000]))
    assert values(flagged, "doc_id", "contaminated") == [(0, False), (1, True)]


@PARAMETRIZE_JOIN_STRATEGY
def test_matches_equal_brute_force_tiling(spark, broadcast_bytes):
    rng = Random(1)
    items = [rng.choices("abc", k=12) for _ in range(6)]
    texts = [rng.choices("abc", k=25) for _ in range(30)]
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        coverage = sum(length for *_, length in reference_tiles(item, text, 4)) / len(
            item
        )
        expected += [(doc_id, item_id, coverage)] * (coverage >= 0.5)
    decontaminator = Decontaminator(
        benchmark(spark, map(" ".join, items)), broadcast_bytes=broadcast_bytes
    )
    matches = decontaminator.matches(documents(spark, map(" ".join, texts)))
    assert (
        values(matches, "doc_id", "item_id", "coverage") == expected
        and 10 < len(expected) < 170
    )


def test_join_strategy_handles_many_duplicate_and_null_rows(spark, as_if_huge_corpus):
    leak = " ".join(BENCHMARK_ITEM)
    docs = with_conflicting_columns(
        documents(spark, [(1, leak), (None, None)] * 600), "leaks"
    )
    flagged = Decontaminator(benchmark(spark, [leak]), broadcast_bytes=0).flag(docs)
    assert (
        values(flagged, "doc_id", "contaminated")
        == [(None, False)] * 600 + [(1, True)] * 600
    )
    assert preserves_conflicting_columns(flagged)


@PARAMETRIZE_JOIN_STRATEGY
def test_handles_nulls_duplicates_and_short_texts(
    spark, as_if_huge_corpus, broadcast_bytes, caplog
):
    leak = " ".join(BENCHMARK_ITEM)
    other = generate_text("other", 30)
    items = [
        (7, leak),
        (7, leak),
        (3, leak),
        (None, other),
        (8, None),
        (9, ""),
        (10, "too short"),
    ]
    decontaminator = Decontaminator(
        benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    texts = [
        None,
        "",
        "too short",
        (3, leak),
        (3, leak),
        (3, "clean"),
        (None, other),
        (None, "ok"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "item_id", "coverage", "text_hash"
    )

    flagged = decontaminator.flag(docs)
    assert flagged.count() == len(texts) and preserves_conflicting_columns(flagged)
    leaks = values(
        flagged.filter("contaminated"), "doc_id", "n_items", "item_id", "coverage"
    )
    assert leaks == [(None, 1, None, 1.0), (3, 2, 3, 1.0), (3, 2, 3, 1.0)]
    clean_docs = decontaminator.keep_clean(docs)
    assert values(clean_docs, "text") == [None, "", "clean", "ok", "too short"]
    assert (
        clean_docs.columns == docs.columns
        and "3 benchmark items have under 4 words" in caplog.text
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, ["one two three four"])
    assert Decontaminator(benchmark(spark, [])).keep_clean(docs).count() == 1
    assert Decontaminator(benchmark(spark, [None])).keep_clean(docs).count() == 1
    assert (
        Decontaminator(benchmark(spark, ["a b c d"])).flag(docs.limit(0)).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir, sample_docs):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(
        map(
            normalize_text,
            collect_sorted(read_corpus_table(spark, data_dir, "benchmark"), "item_id"),
        )
    )
    expected = [
        sum(item in normalize_text(doc) for item in items)
        for doc in collect_sorted(sample_docs)
    ]
    rows = collect_sorted(benchmark_leaks(spark, data_dir))
    assert any(expected) and [row["n_items"] for row in rows] == expected
    assert [row["contaminated"] for row in rows] == [n > 0 for n in expected]
