"""BM25 keyword search over an inverted index stratified by document length.

1. The first scan counts documents and terms, which determines each document's length normaliser.
2. The second scan builds one index segment per few megabytes of text; see `strata`.
3. A search joins the query terms to the postings and scores each (segment, query block) pair
   independently. The per-segment top-k results are then merged.

Text is never shuffled. A task holds one segment at a time, regardless of skew in terms, document
lengths or duplicate texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    ln,
    pmod,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storecast.llm.ranking import merge_top_k, require_positive
from storecast.llm.strata import Bm25, SegmentSearch, build_segment, terms_of
from storecast.llm.tasks import numbered_chunks, apply_text_udf, sanitize_text
from storecast.operators.skew import attach, fits_broadcast
from storecast.sources.scratch import materialize

INDEX_SCHEMA = """
    segment bigint, doc_ids array<bigint>, normalisers array<bigint>, term string,
    strata array<int>, frequencies array<int>, run_sizes array<int>, doc_nos array<int>"""
HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


def query_terms(queries: DataFrame) -> DataFrame:
    """Tokenize each query's `text` and materialize the distinct (`item_id`, `term`) pairs."""
    terms = explode(apply_text_udf(terms_of, "array<string>")).alias("term")
    return materialize(queries.select(col("item_id").cast("bigint"), terms).distinct())


@dataclass(frozen=True)
class StratifiedIndex:
    """An inverted index over `n_docs` documents that contain at least one term.

    `table` follows `INDEX_SCHEMA`, and each segment has a header row with a null `term`. To persist
    an index, write its table, then pass the reloaded table to this class with the same `n_docs`
    and `bm25`.
    """

    table: DataFrame
    n_docs: int
    bm25: Bm25 = Bm25()

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        bm25: Bm25 = Bm25(),
        only_for: DataFrame | None = None,
        segment_bytes: int = 12 << 20,
    ) -> "StratifiedIndex":
        """Index each row's full `text` by `doc_id` and materialize the index to shared storage.

        If `only_for` is a DataFrame of queries, terms that do not occur in them may be omitted.

        Every row is a document, including duplicates and rows with a null id. Null or empty texts
        have no terms, are excluded from corpus statistics and never match a query.
        """
        require_positive(segment_bytes=segment_bytes)
        length = apply_text_udf(
            lambda batch: terms_of(batch).value_lengths(), "int"
        ).alias("n")
        n_docs, n_terms = (
            docs.select(length).agg(count_if(col("n") > 0), F.sum("n")).first()
        )
        empty_table = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA)).empty_table()

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_id, rows in numbered_chunks(batches, segment_bytes):
                for part in build_segment(rows, bm25, n_docs, n_terms):
                    part = part.append_column(
                        "segment", pa.repeat(segment_id, len(part))
                    )
                    conformed = pa.concat_tables(
                        [empty_table, part], promote_options="default"
                    )
                    yield from conformed.to_batches(max_chunksize=50_000)

        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        table = texts.mapInArrow(index_partition, INDEX_SCHEMA)
        if only_for is not None and fits_broadcast(terms := query_terms(only_for)):
            term_flags = broadcast(
                terms.select("term", lit(True).alias("wanted")).distinct()
            )
            table = (
                table.join(term_flags, "term", "left")
                .where("wanted or term is null")
                .drop("wanted")
            )
        return cls(materialize(table), n_docs, bm25)

    def search(
        self, queries: DataFrame, k: int = 10, block_terms: int = 200_000
    ) -> DataFrame:
        """Return the top `k` matches for each query's `text`: `item_id`, `rank`, `doc_id`, `score`.

        Only positive scores are returned. Ties are broken by ascending id, nulls last. Each task
        processes queries in blocks of about `block_terms` terms.

        Terms are deduplicated per query. Rows with the same `item_id`, including null, form one
        query. No rows are returned for a query without terms or matches, or if the index is empty.
        """
        require_positive(k=k, block_terms=block_terms)
        terms, bm25 = query_terms(queries), self.bm25
        n_blocks = max(1, math.ceil(terms.count() / block_terms))

        blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
        headers = self.table.where(col("term").isNull()).select(
            col("segment").alias("own_segment"),
            blocks.alias("block"),
            "doc_ids",
            "normalisers",
        )
        postings = self.table.drop("doc_ids", "normalisers")
        matched = attach(postings, self._weighted(terms, n_blocks), ["term"], "inner")
        cogrouped = headers.groupBy("own_segment", "block").cogroup(
            matched.groupBy("segment", "block")
        )
        hits = cogrouped.applyInArrow(
            lambda left, right: _search_segment(left, right, bm25, k), HITS_SCHEMA
        )
        return merge_top_k(hits, "item_id", "doc_id", k)

    def _weighted(self, terms: DataFrame, n_blocks: int) -> DataFrame:
        """Return the IDF `weight` and query ids (`askers`) per indexed query `term` and `block`."""
        posting_counts = self.table.select("term", size("doc_nos").alias("n"))
        matched_counts = attach(
            posting_counts, terms.select("term"), ["term"], "left_semi"
        )
        idf_ratio = (2.0 * self.n_docs + 2) / (2 * F.sum("n") + 1)
        weights = matched_counts.groupBy("term").agg(
            floor(1000 * ln(idf_ratio)).alias("weight")
        )

        block = pmod(F.hash("item_id"), lit(n_blocks)).alias("block")
        query_ids = collect_list(struct("item_id")).alias("askers")
        queries_by_term = terms.groupBy("term", block).agg(query_ids)
        return materialize(
            queries_by_term.join(weights.where(col("weight") > 0), "term")
        )


def _search_segment(
    header: pa.Table, postings: pa.Table, bm25: Bm25, k: int
) -> pa.Table:
    """Return one segment's top `k` hits for each query in `askers`, following `HITS_SCHEMA`."""
    if not len(postings):
        return pa.table(
            dict.fromkeys(("item_id", "doc_id", "score"), np.empty(0, np.int64))
        )
    query_postings = {
        "item_id": pc.struct_field(pc.list_flatten(postings["askers"]), "item_id"),
        "row": pc.list_parent_indices(postings["askers"]),
    }
    queries = (
        pa.table(query_postings)
        .group_by("item_id", use_threads=False)
        .aggregate([("row", "list")])
    )
    segment = SegmentSearch(header, postings, bm25)
    doc_nos, scores = zip(
        *[segment.best(rows.values.to_numpy(), k) for rows in queries["row_list"]]
    )
    hits = {
        "item_id": queries["item_id"].take(
            np.arange(len(queries)).repeat(list(map(len, scores)))
        ),
        "doc_id": segment.doc_ids.take(np.concatenate(doc_nos)),
        "score": np.concatenate(scores),
    }
    return pa.table(hits)
