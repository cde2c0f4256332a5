"""Exact top-k inner product search with term-at-a-time scoring.

A vector is a map from terms, or dimensions, to integer weights. Queries and candidates are hash
partitioned into blocks of bounded size, and each pair of blocks is a task's unit of work. The task
builds an inverted index of its candidates, with one posting list per term. For each query it
accumulates the weighted posting lists of the query's terms into a dense score array, and selects
the top k by partitioning that array. The per-block results are then merged.

Nothing is broadcast or collected, and a task emits only `k` rows per query and block.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from storecast.llm.ranking import merge_top_k, require_positive, top_k_indices
from storecast.llm.tasks import lengths_to_offsets
from storecast.operators.skew import get_shuffle_partitions
from storecast.sources.scratch import materialize

HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
BLOCK_KEY = ("query_block", "candidate_block")


def quantize_embedding(embedding_col: str, scale: int = 256) -> Column:
    """Quantize a float array into a map from dimension to floor(scale * component).

    Return null if the array is null, or if any component is null, not finite or overflows a bigint.
    """
    weights = transform(embedding_col, lambda x: scale * x.cast("double"))
    dimensions = transform(embedding_col, lambda _, i: i)
    is_valid = forall(weights, lambda x: F.abs(x) < float(2**63))
    floored = transform(weights, lambda x: floor(x))
    return when(is_valid, map_from_arrays(dimensions, floored))


class SparseRows:
    """Vectors in CSR layout, sorted by id.

    The slice `bounds[i]:bounds[i + 1]` selects the `terms` and `weights` of the i-th vector.
    """

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("vec_id")
        self.ids = vectors["vec_id"].to_numpy()
        self.terms = pc.list_flatten(vectors["terms"]).combine_chunks()
        self.weights = pc.list_flatten(vectors["weights"]).fill_null(0).to_numpy()
        self.bounds = lengths_to_offsets(pc.list_value_length(vectors["terms"]))
        self.owners = np.arange(len(self.ids)).repeat(np.diff(self.bounds))

    def largest_norm(self) -> float:
        """Return the largest L2 norm of the vectors, with a lower bound of 1."""
        return math.sqrt(
            np.bincount(self.owners, self.weights.astype(float) ** 2).max(initial=1)
        )

    def postings(self, dtype: type) -> tuple[pa.Array, list[tuple]]:
        """Return the distinct terms and a posting list of row indices and weights for each.

        Terms that occur in most rows get a dense, zero-padded list, so that scoring can use a
        slice instead of a scatter.
        """
        encoded_terms = self.terms.dictionary_encode()
        term_indices = encoded_terms.indices.to_numpy()
        order = np.argsort(term_indices, kind="stable")
        rows = self.owners[order]
        weights = self.weights[order].astype(dtype)
        posting_lists = []
        for start, end in pairwise(lengths_to_offsets(np.bincount(term_indices))):
            if 2 * (end - start) > len(self.ids):
                dense_weights = np.zeros(len(self.ids), dtype)
                dense_weights[rows[start:end]] = weights[start:end]
                posting_lists.append((slice(None), dense_weights))
            else:
                posting_lists.append((rows[start:end], weights[start:end]))
        return encoded_terms.dictionary, posting_lists


@dataclass(frozen=True)
class ExactSearch:
    """Finds the `k` candidates with the highest inner product for each query.

    `skip_own` excludes the candidate with the same id as the query. A block holds about
    `query_entries` or `candidate_entries` weights. Each side is shuffled once per block of the
    other.
    """

    k: int = 5
    skip_own: bool = True
    query_entries: int = 2_000_000
    candidate_entries: int = 1_000_000

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for inputs with `vec_id` and `vector`.

        Every candidate is scored, so zero and negative scores are ranked too. Ties are broken by
        lowest id. Missing terms and null weights count as 0. A score that overflows a bigint raises
        an error.

        Rows with a null id or vector are ignored. Inputs are deduplicated by id, keeping the first
        vector when ordered by terms and weights. If either input is empty, the result is empty.
        """
        require_positive(
            k=self.k,
            query_entries=self.query_entries,
            candidate_entries=self.candidate_entries,
        )
        query_blocks, n_query_blocks = _assign_blocks(
            queries, self.query_entries, "query_block"
        )
        candidate_blocks, n_candidate_blocks = _assign_blocks(
            candidates, self.candidate_entries, "candidate_block"
        )

        def replicate_and_group(
            vectors: DataFrame, other_block_col: str, n_other_blocks: int
        ):
            replicated = vectors.withColumn(
                other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
            )
            return replicated.repartition(n_partitions, *BLOCK_KEY).groupBy(*BLOCK_KEY)

        # Fix the partition count: AQE coalesces by byte size, which understates the compute cost.
        n_partitions = get_shuffle_partitions(queries)
        block_pairs = replicate_and_group(
            query_blocks, "candidate_block", n_candidate_blocks
        ).cogroup(replicate_and_group(candidate_blocks, "query_block", n_query_blocks))
        hits = block_pairs.applyInArrow(
            lambda left, right: self.search_block(left, right), HITS_SCHEMA
        )
        return merge_top_k(hits, "query_id", "vec_id", self.k)

    def search_block(
        self, query_block: pa.Table, candidate_block: pa.Table
    ) -> pa.Table:
        """Return the top `k` candidates in `candidate_block` for each query in `query_block`."""
        if not len(query_block) or not len(candidate_block):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
            )
        queries = SparseRows(query_block)
        candidates = SparseRows(candidate_block)
        # By the Cauchy-Schwarz inequality no partial sum exceeds this bound, so none overflows.
        score_bound = queries.largest_norm() * candidates.largest_norm()
        dtype = (
            np.int32
            if score_bound < 2**30
            else np.int64 if score_bound < 2**62 else object
        )
        terms, postings = candidates.postings(dtype)
        term_indices = pc.index_in(queries.terms, terms).fill_null(-1).to_numpy()

        hit_ids, hit_scores = [], []
        for query_id, (start, end) in zip(queries.ids, pairwise(queries.bounds)):
            scores = np.zeros(len(candidates.ids), dtype)
            entries = zip(
                term_indices[start:end].tolist(), queries.weights[start:end].tolist()
            )
            for term_index, weight in entries:
                if weight and term_index >= 0:
                    rows, weights = postings[term_index]
                    scores[rows] += weight * weights
            top_indices = top_k_indices(scores, self.k + self.skip_own)
            if self.skip_own:
                top_indices = top_indices[candidates.ids[top_indices] != query_id][
                    : self.k
                ]
            hit_ids.append(candidates.ids[top_indices])
            hit_scores.append(scores[top_indices].astype(np.int64))
        return pa.table(
            {
                "query_id": queries.ids.repeat(list(map(len, hit_ids))),
                "vec_id": np.concatenate(hit_ids),
                "score": np.concatenate(hit_scores),
            }
        )


def _assign_blocks(
    vectors: DataFrame, entries_per_block: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return one row per id with its `terms`, `weights` and block, plus the number of blocks."""
    entries = struct(
        map_keys("vector").alias("terms"),
        map_values("vector").cast("array<bigint>").alias("weights"),
    )
    deduplicated = materialize(
        vectors.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(when(col("vector").isNotNull(), entries)).alias("entries"))
        .filter(col("entries").isNotNull())
        .select("vec_id", "entries.*")
    )
    n_entries = deduplicated.agg(F.sum(size("weights") + 1)).first()[0] or 1
    n_blocks = math.ceil(n_entries / entries_per_block)
    return (
        deduplicated.withColumn(block_col, pmod(F.hash("vec_id"), lit(n_blocks))),
        n_blocks,
    )
