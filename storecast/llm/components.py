"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from storecast.llm.lookups import Lookup
from storecast.sources.scratch import materialize

EDGES_PER_BLOCK = 1_000_000
STARS_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component.

    Roots have no row of their own. Duplicate edges, reversed edges and self-loops are allowed,
    but nulls are not.

    Tasks first contract the edges into stars, `edges_per_block` at a time. Stars from different
    blocks are then merged with joins, which in practice takes a logarithmic number of iterations.
    Every step is materialized to shared storage, and high-degree nodes are salted.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, n_edges = [], 0
        for batch in batches:
            block.append(np.stack([column.to_numpy() for column in batch.columns]))
            n_edges += len(batch)
            if n_edges >= edges_per_block:
                yield _union_find(np.hstack(block))
                block, n_edges = [], 0
        if block:
            yield _union_find(np.hstack(block))

    edges = materialize(edges)
    n_blocks = max(1, math.ceil(edges.count() / edges_per_block))
    stars = materialize(
        edges.repartition(n_blocks).mapInArrow(contract_edges, STARS_SCHEMA)
    )
    while n_blocks > 1 and not _are_disjoint(stars):
        stars = materialize(_small_star(materialize(_large_star(stars))))
    return stars


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Run union-find on a 2 x n edge array, linking roots to smaller ones and compressing paths."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    stars = pa.record_batch({"node": nodes, "root": nodes[parents]})
    return stars.filter(parents != np.arange(len(nodes)))


def _are_disjoint(stars: DataFrame) -> bool:
    """Check that every node has exactly one root and is not itself a root."""
    endpoints = stars.select(posexplode(array("root", "node")).alias("is_node", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), count("*").alias("n")
    )
    return degrees.filter((col("is_node") == 1) & (col("n") > 1)).isEmpty()


def _build_min_root_lookup(stars: DataFrame, join_key: str) -> Lookup:
    min_roots = stars.groupBy("node").agg(F.min("root").alias("lowest"))
    return Lookup(min_roots.withColumnRenamed("node", join_key), join_key)


def _large_star(stars: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour."""
    joined = _build_min_root_lookup(stars, "root").onto(stars, "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    joined = _build_min_root_lookup(stars, "node").onto(stars)
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()
