"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from storecast.llm import near_duplicates
from storecast.llm.components import connected_components
from storecast.llm.near_duplicates import NearDuplicateDetector
from storecast.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from storecast.llm.sketches import EMPTY_BIN, similarity_sketches
from storecast.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql_on_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_groups(texts: list) -> list[tuple]:
    shingles = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    labels = reference_connected_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def numbered(start: int, n_words: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + n_words))


@pytest.fixture(scope="module")
def hard_texts():
    rng = Random(1)
    original = generate_text(1, 150)
    passage = generate_text(2, 70)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("a b", "A\tB", "a b c", "É", "é", "a a a a a", "a a a a a a a"),
        # Pairs with Jaccard similarity exactly at and just below the 75% threshold.
        *(
            numbered(1000, 79),
            numbered(1000, 104),
            numbered(2000, 78),
            numbered(2000, 104),
        ),
        # A transitive chain in which only adjacent documents are similar.
        *(numbered(10 * step, 100) for step in range(25)),
        *[original] * 200,
        *(apply_random_edits(original, rng.randint(1, 7), rng) for _ in range(250)),
        *(
            f"{passage} {generate_text(seed, rng.randint(5, 30))}"
            for seed in range(100, 250)
        ),
        *(generate_text(3, 40_000), generate_text(3, 39_000)),
    ]
    rng.shuffle(texts)
    return texts, reference_groups(texts)


def collect_groups(detector: NearDuplicateDetector, docs) -> list[tuple]:
    return values(detector.groups(docs), "doc_id", "n_shingles", "component_id", "kept")


def test_groups_match_all_pairs_reference(spark, hard_texts):
    texts, expected = hard_texts
    assert collect_groups(NearDuplicateDetector(), documents(spark, texts)) == expected


def test_groups_match_reference_on_large_corpus_code_paths(
    spark, hard_texts, as_if_huge_corpus, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_ENTRY", 0)
    texts, expected = hard_texts
    assert collect_groups(NearDuplicateDetector(), documents(spark, texts)) == expected


def test_shared_passage_yields_few_candidate_pairs_and_no_duplicates(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = NearDuplicateDetector._confirmed

    def count_and_verify(detector, pairs, texts):
        pair_counts.append(pairs.count())
        return original_verify(detector, pairs, texts)

    monkeypatch.setattr(NearDuplicateDetector, "_confirmed", count_and_verify)
    texts = [f"{generate_text(0, 100)} {numbered(100 * i, 30)}" for i in range(2000)]
    assert (
        NearDuplicateDetector()
        .groups(documents(spark, texts))
        .filter("not kept")
        .isEmpty()
    )
    assert 0 < sum(pair_counts) < 20 * len(texts)


def test_candidate_pairs_are_bounded_and_unique_for_templated_and_repeated_texts(
    spark, monkeypatch
):
    batches = []
    original_verify = NearDuplicateDetector._confirmed
    rng = Random(4)

    def record_and_verify(detector, pairs, shingles):
        assert shingles.count() == shingles.select("doc_id").distinct().count()
        batches.append(list(map(frozenset, pairs.collect())))
        return original_verify(detector, pairs, shingles)

    def generate_templated_text() -> str:
        return " ".join(f"w{i}" + rng.choice("ab") * (i % 10 == 5) for i in range(400))

    monkeypatch.setattr(NearDuplicateDetector, "_confirmed", record_and_verify)
    texts = [generate_templated_text() for _ in range(400)]
    actual = collect_groups(
        NearDuplicateDetector(), documents(spark, 3 * list(enumerate(texts)))
    )
    assert actual == sorted(3 * reference_groups(texts)) and not all(
        is_kept for *_, is_kept in actual
    )
    verified_pairs = [pair for batch in batches for pair in batch]
    assert len(batches) <= 4 and len(set(verified_pairs)) == len(
        verified_pairs
    ) < 30 * len(texts)


@pytest.mark.parametrize("n_elements", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(n_elements):
    unions = np.random.default_rng(0).integers(0, 2**64, (300, n_elements), np.uint64)
    union_sketches = similarity_sketches(list(unions), 160)
    subset_sketches = similarity_sketches(list(unions[:, n_elements // 4 :]), 160)
    estimates = (union_sketches == subset_sketches).mean(axis=1)
    assert (union_sketches != EMPTY_BIN).all() and (subset_sketches != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.1 * (0.75 * 0.25 / 160) ** 0.5


def test_sketches_are_independent_of_batching():
    hash_sets = [np.arange(size, dtype=np.uint64) for size in (1, 0, 500, 3)]
    batch_sketches = similarity_sketches(hash_sets, 32)
    assert (
        batch_sketches
        == np.vstack([similarity_sketches([hashes], 32) for hashes in hash_sets])
    ).all()
    assert (batch_sketches[0] != EMPTY_BIN).all()


@pytest.mark.parametrize("links_per_block", [150, 10**6])
def test_connected_components_on_large_path_and_star_graphs(spark, links_per_block):
    nodes = Random(2).sample(range(-500, 500), 500)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:450]),
    ]
    edges += [(nodes[450], nodes[451]), (nodes[451], nodes[450])]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint"), links_per_block
    )
    roots = reference_connected_components(nodes, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert values(components_df, "node", "root") == sorted(expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 100)
    texts = [
        (4, text),
        (4, text),
        (9, f"{text} more"),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "fingerprint")
    assert values(
        NearDuplicateDetector().groups(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *[(4, 4, True)] * 2,
        (5, 5, True),
        (6, 6, True),
        (9, 4, False),
    ]
    deduplicated_df = NearDuplicateDetector().keep_one(docs)
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 4, 5, 6)
    ]
    assert deduplicated_df.columns == docs.columns


def test_query_matches_reference_sql(spark, data_dir, sample_docs):
    expected = run_sql_on_documents(sample_docs, NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(near_duplicate_groups(spark, data_dir).toArrow(), expected)
