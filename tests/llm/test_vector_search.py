"""Tests for exact top-k vector search against a brute-force reference."""

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storecast.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from storecast.llm.ranking import top_k_indices
from storecast.llm.tables import read_corpus_table
from storecast.llm.vector_search import ExactSearch, quantize_embedding
from storecast.sources.tables import create_small_dataframe
from tests.llm.support import run_sql_on_tables, with_conflicting_columns
from tests.support import assert_same_rows, values

COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector map<string, bigint>")


def brute_force_search(
    queries: dict, candidates: dict, k: int, exclude_self: bool = True
):
    rows = []
    for query_id, query in sorted(queries.items()):
        scored = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates.items()
            if not (exclude_self and vec_id == query_id)
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return rows


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3)), st.integers(1, 6))
def test_top_k_indices_match_stable_sort(scores, k):
    expected = sorted(range(len(scores)), key=lambda i: -scores[i])[:k]
    assert list(top_k_indices(np.array(scores, np.int64), k)) == expected


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    expected = run_sql_on_tables(NEAREST_EMBEDDINGS_SQL, embeddings=embeddings)
    assert len(expected) > 0
    assert_same_rows(nearest_embeddings(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("skip_own", [True, False])
def test_search_handles_sparse_vectors_and_ties_across_blocks(
    spark, as_if_huge_corpus, skip_own
):
    rng = Random(3)
    candidates = {
        i: {f"t{rng.randrange(40)}": rng.randint(-3, 3) for _ in range(i % 7)}
        | ({"common": rng.randint(-2, 2)} if i % 5 else {})
        for i in range(-10, 200)
    }
    candidates |= {i: {"t1": 9, "common": 1} for i in range(300, 400)}
    queries = {i: vec for i, vec in candidates.items() if i % 4 == 0} | {
        999: {"unheard": 5}
    }
    search = ExactSearch(4, skip_own, query_entries=90, candidate_entries=150)
    dfs = (
        make_vectors(spark, list(vectors.items())) for vectors in (queries, candidates)
    )
    input_dfs = (
        with_conflicting_columns(df, "entries", "query_block", "meta.url") for df in dfs
    )
    expected = brute_force_search(queries, candidates, 4, skip_own)
    assert values(search.search(*input_dfs), *COLUMNS) == expected


def test_search_ignores_nulls_and_deduplicates_ids(spark):
    rows = [
        (1, {"a": 2, "b": None}),
        (None, {"a": 9}),
        (2, None),
        (3, {"a": -1}),
        (3, {"a": 5}),
    ]
    df = make_vectors(spark, rows + 600 * [(4, {"b": 7})])
    actual = ExactSearch().search(df.filter("vec_id is null or vec_id != 3"), df)
    assert values(actual, *COLUMNS) == [
        (1, 1, 4, 0),
        (1, 2, 3, -2),
        (4, 1, 1, 0),
        (4, 2, 3, 0),
    ]


@pytest.mark.parametrize("weight", [2**14, 2**20, 2**40])
def test_large_weights_do_not_overflow(spark, weight):
    rows = {
        1: {"a": weight, "b": weight},
        2: {"a": 2**14 + 1, "b": 2**14},
        3: {"a": -3},
    }
    df = make_vectors(spark, list(rows.items()))
    assert values(ExactSearch().search(df, df), *COLUMNS) == brute_force_search(
        rows, rows, 5
    )


def test_quantize_floors_values_and_returns_null_for_invalid_embeddings(spark):
    arrays = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    df = create_small_dataframe(
        spark, enumerate(arrays), "vec_id bigint, embedding array<float>"
    )
    actual = [
        row[0]
        for row in df.orderBy("vec_id")
        .select(quantize_embedding("embedding"))
        .collect()
    ]
    assert actual == [{0: 128, 1: -1, 2: 0}, {}, *[None] * 5]


def test_empty_input_returns_no_rows_and_empty_vectors_score_zero(spark):
    empty_df = make_vectors(spark, [])
    zeros_df = make_vectors(spark, [(1, {}), (2, {})])
    assert ExactSearch().search(empty_df, zeros_df).isEmpty()
    assert ExactSearch().search(zeros_df, empty_df).isEmpty()
    assert values(ExactSearch().search(zeros_df, zeros_df), *COLUMNS) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]
    with pytest.raises(ValueError, match="k must be"):
        ExactSearch(k=0).search(zeros_df, zeros_df)
