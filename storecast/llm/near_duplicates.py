"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative's sketch is split into bands. Sketches that match on a band share a bucket.
3. Each bucket member is verified only against the bucket's pivot (its smallest id), and verified
   links are merged into connected components. This is linear in bucket size and resolves most
   buckets.
4. A bucket whose non-pivot members still span several components may contain more links. Its
   members go through prefix and positional filtering (Xiao et al., 2008). This has no false
   negatives, and prunes documents that only share boilerplate, or differ too much, before pairing.

No step caps bucket size, collects a bucket into one task, or enumerates the pairs within a
component. No pair is verified twice.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    posexplode,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from storecast.llm.components import connected_components
from storecast.llm.lookups import Lookup
from storecast.llm.sketches import (
    band_keys,
    parity_bitmap,
    shingle_set,
    similarity_sketches,
)
from storecast.llm.tasks import to_list_array, lengths_to_offsets, apply_text_udf
from storecast.llm.words import encode_utf8
from storecast.operators.skew import attach
from storecast.sources.scratch import materialize

# Above this many candidate pairs per entry, compare each posting list only against its pivot.
PAIRS_PER_ENTRY = 8
# Repeat pivot-only rounds only while each leaves at most this fraction of the candidate pairs.
STEP_REMAINDER = 0.8


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose `shingle_words`-word shingle sets are at least `min_percent` similar.

    The metric is Jaccard similarity, and every link is verified on the full sets. With the
    default bands, a pair at exactly 75% shares no bucket with probability (1 - 0.75**4)**40, or
    2.5e-7; a lower `min_percent` needs more or shorter bands.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 40
    band_size: int = 4

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

        `component_id` is the smallest id in the connected component, and that document is `kept`.
        Null or blank texts have no shingles and no links. Rows with a null id are never linked;
        they get a null component and are kept. Duplicate rows get the same result. If an id has
        several texts, a link from any of them may apply to the others.
        """
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        sketches = materialize(self._sketched(texts))
        representatives = materialize(
            sketches.filter(col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("doc_id"), first("bands").alias("bands"), _count()
            )
        )
        components = self._components(texts, _shared_buckets(representatives))

        duplicates = representatives.filter(col("n") > 1).select(
            "fingerprint", col("doc_id").alias("first")
        )
        members = (
            Lookup(duplicates, "fingerprint")
            .onto(sketches.drop("bands"), "left")
            .withColumns(
                {"member": col("doc_id"), "doc_id": coalesce("first", "doc_id")}
            )
        )
        return _assign_components(members, components).select(
            col("member").alias("doc_id"),
            "n_shingles",
            col("component").alias("component_id"),
            col("member").eqNullSafe(col("component")).alias("kept"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Return the original rows of the documents `groups` keeps, deduplicated by id and text."""
        assignments = self.groups(docs).filter(col("doc_id").isNotNull())
        by_id = assignments.groupBy("doc_id").agg(
            bool_or("kept").alias("kept"), _count()
        )
        duplicate_ids = Lookup(by_id.filter(~col("kept") | (col("n") > 1)), "doc_id")
        repeated_kept_ids = Lookup(duplicate_ids.rows.filter("kept"), "doc_id")

        rows = docs.select("doc_id", "text", struct("*").alias("row"))
        result = duplicate_ids.onto(rows, "left_anti").select("row")
        if repeated_kept_ids.size:
            deduped = repeated_kept_ids.onto(rows, "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
            result = result.union(deduped.select("row"))
        return result.select("row.*")

    def _sketched(self, texts: DataFrame) -> DataFrame:
        """Compute `n_shingles`, `bands` and, for linkable rows, a shingle set `fingerprint`."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = [
                shingle_set(text, self.shingle_words) for text in encode_utf8(texts)
            ]
            keys = band_keys(
                similarity_sketches(sets, self.n_bands * self.band_size), self.n_bands
            )
            fields = {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "fingerprint": pa.array([xxh3_128_digest(s.tobytes()) for s in sets]),
                "bands": to_list_array(
                    self.n_bands * np.arange(len(sets) + 1), keys.ravel()
                ),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        sketch = apply_text_udf(
            compute_sketches,
            "n_shingles bigint, fingerprint binary, bands array<bigint>",
        )
        can_link = col("doc_id").isNotNull() & (sketch["n_shingles"] > 0)
        return texts.select(
            "doc_id",
            sketch["n_shingles"].alias("n_shingles"),
            when(can_link, sketch["fingerprint"]).alias("fingerprint"),
            sketch["bands"].alias("bands"),
        )

    def _components(self, texts: DataFrame, buckets: DataFrame) -> Lookup:
        """Map each `doc_id` that is connected to a smaller id to its component's `root`."""
        sets = self._sets(texts, _build_id_lookup(buckets))
        checked_pairs = _star_pairs(buckets)
        components = _merge_components(self._confirmed(checked_pairs, sets))

        unresolved_ids = _build_id_lookup(_find_unresolved_members(buckets, components))
        if not unresolved_ids.size:
            return components
        sets = materialize(unresolved_ids.onto(sets, "left_semi"))
        entries = self._prefix_entries(sets)
        prev_n_pairs = math.inf
        while True:
            entries = materialize(_find_candidate_entries(entries, components))
            is_minority = col("component") != col("majority")
            pair_count = F.sum(when(is_minority, col("n")))
            n_entries, n_pairs = entries.agg(_count(), pair_count).first()
            if not n_pairs:
                return components
            if (
                not PAIRS_PER_ENTRY * n_entries
                < n_pairs
                <= STEP_REMAINDER * prev_n_pairs
            ):
                pairs = self._screened(
                    _cross_component_pairs(entries.filter(is_minority), entries), sets
                )
                return _merge_components(
                    self._confirmed(
                        _filter_unchecked_pairs(pairs, checked_pairs), sets
                    ),
                    components,
                )

            unlinked_entries = entries.filter(
                col("component") != col("pivot_component")
            )
            pairs = _filter_unchecked_pairs(
                _star_pairs(unlinked_entries), checked_pairs
            )
            components = _merge_components(self._confirmed(pairs, sets), components)
            entries = entries.filter(col("doc_id") != col("pivot"))
            checked_pairs = checked_pairs.union(pairs)
            prev_n_pairs = n_pairs

    def _sets(self, texts: DataFrame, ids: Lookup) -> DataFrame:
        """Compute the binary shingle `set`, `size` and `parity` for `ids`, deduplicating rows."""

        def compute_shingle_sets(texts: pa.Array) -> pa.Array:
            sets = [
                shingle_set(text, self.shingle_words) for text in encode_utf8(texts)
            ]
            fields = {
                "set": pa.array([s.tobytes() for s in sets]),
                "size": pa.array(map(len, sets), pa.int64()),
                "parity": pa.array([parity_bitmap(s).view(np.int64) for s in sets]),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        schema = "set binary, size bigint, parity array<bigint>"
        set_struct = apply_text_udf(compute_shingle_sets, schema).alias("it")
        shingled = ids.onto(texts, "left_semi").select("doc_id", set_struct)
        sets = materialize(shingled.select("doc_id", "it.*"))
        return materialize(sets.distinct()) if sets.count() > ids.size else sets

    def _screened(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Prune pairs by bitmap Hamming distance, a lower bound on their differing shingles."""
        bitmaps = materialize(sets.select("doc_id", "size", "parity"))
        distance = expr(
            "aggregate(zip_with(a_bits, b_bits, (a, b) -> bit_count(a ^ b)), 0L, (n, it) -> n + it)"
        )
        with_a = attach(
            materialize(pairs), bitmaps.toDF("doc_id", "a_size", "a_bits"), ["doc_id"]
        )
        joined = attach(with_a, bitmaps.toDF("pivot", "b_size", "b_bits"), ["pivot"])
        bound = (100 - self.min_percent) * (col("a_size") + col("b_size"))
        return joined.filter((100 + self.min_percent) * distance <= bound).select(
            "doc_id", "pivot"
        )

    def _confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the (`doc_id`, `pivot`) pairs that meet the exact Jaccard threshold."""

        def are_similar(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
            matches = []
            for pair in zip(left_sets, right_sets):
                left, right = (
                    np.frombuffer(shingles.as_buffer(), np.int64) for shingles in pair
                )
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                union_size = len(left) + len(right) - overlap
                matches.append(
                    overlap > 0 and 100 * overlap >= self.min_percent * union_size
                )
            return pa.array(matches, pa.bool_())

        # Join the pivot's set last to avoid shuffling it once per pair.
        pivots = sets.selectExpr("doc_id as pivot", "set as pivot_set")
        with_set = pairs.join(sets.select("doc_id", "set"), "doc_id")
        joined = attach(with_set, pivots, ["pivot"], "inner")
        is_similar = arrow_udf(are_similar, "boolean")("set", "pivot_set")
        return joined.filter(is_similar).select("doc_id", "pivot")

    def _prefix_entries(self, sets: DataFrame) -> DataFrame:
        """Index each `shingle` that could be the rarest a document shares with a near-duplicate.

        In that case, the overlap is at most that shingle and the more frequent ones. This gives an
        upper bound, `reach`, on the other document's set size. An entry is kept only if `reach`
        admits the smallest set that could be similar to a set of the document's `size`.
        """

        def unpack_sets(sets: pa.Array) -> pa.Array:
            shingles = [np.frombuffer(s.as_buffer(), np.int64) for s in sets]
            return to_list_array(
                lengths_to_offsets(list(map(len, shingles))), np.concatenate(shingles)
            )

        shingle_array = arrow_udf(unpack_sets, "array<bigint>")("set")
        shingles = sets.select(
            "doc_id", "size", explode(shingle_array).alias("shingle")
        )
        shared_shingles = shingles.groupBy("shingle").agg(_count()).filter(col("n") > 1)
        by_frequency_desc = sort_array(collect_list(struct("n", "shingle")), asc=False)
        ranked = (
            Lookup(shared_shingles, "shingle")
            .onto(shingles)
            .groupBy("doc_id", "size")
            .agg(by_frequency_desc["shingle"].alias("shingles"))
            .select(
                "doc_id", "size", posexplode("shingles").alias("n_before", "shingle")
            )
        )
        max_overlap = col("n_before").cast("bigint") + 1
        max_match_size = floor(
            (100 + self.min_percent) * max_overlap / self.min_percent
        ) - col("size")
        entries = ranked.select(
            "shingle", "doc_id", "size", max_match_size.alias("reach")
        )
        return materialize(
            entries.filter(100 * col("reach") >= self.min_percent * col("size"))
        )


def _count():
    return count("*").alias("n")


def _build_id_lookup(df: DataFrame) -> Lookup:
    return Lookup(df.select("doc_id").distinct(), "doc_id")


def _assign_components(df: DataFrame, components: Lookup) -> DataFrame:
    joined = components.onto(df, "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _merge_components(links: DataFrame, components: Lookup | None = None) -> Lookup:
    all_links = links.union(components.rows) if components else links
    return Lookup(connected_components(all_links).toDF("doc_id", "root"), "doc_id")


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of each `bucket` of size `n` > 1, with its smallest id as `pivot`."""
    members = representatives.select("doc_id", explode("bands").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), _count()
    )
    return materialize(
        Lookup(bucket_stats.filter(col("n") > 1), "bucket").onto(members)
    )


def _star_pairs(members: DataFrame) -> DataFrame:
    return (
        members.filter(col("doc_id") != col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )


def _filter_unchecked_pairs(pairs: DataFrame, checked_pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs that have not been checked in either order."""
    pair_key = sort_array(array("doc_id", "pivot")).alias("ends")
    unchecked = pairs.select("*", pair_key).join(
        checked_pairs.select(pair_key), "ends", "left_anti"
    )
    deduped = unchecked.groupBy("ends").agg(
        F.min(struct("doc_id", "pivot")).alias("pair")
    )
    return materialize(deduped.select("pair.*"))


def _find_unresolved_members(buckets: DataFrame, components: Lookup) -> DataFrame:
    """Return each bucket's non-pivot members if they still span several components."""
    non_pivots = buckets.filter((col("n") > 2) & (col("doc_id") != col("pivot")))
    is_split = F.min("component") < F.max("component")
    bucket_flags = (
        _assign_components(non_pivots, components)
        .groupBy("bucket")
        .agg(is_split.alias("is_split"))
    )
    return Lookup(bucket_flags.filter("is_split"), "bucket").onto(
        non_pivots, "left_semi"
    )


def _find_candidate_entries(entries: DataFrame, components: Lookup) -> DataFrame:
    """Return the entries that could still link two components, with posting list statistics.

    A shingle's posting list has `n` entries, and `majority` is its most common component. Its
    `pivot` is the document with the most slack (`reach` - `size`), which is the likeliest to match.
    """
    labelled = _assign_components(
        entries.select("shingle", "doc_id", "size", "reach"), components
    )
    slack = struct(col("reach") - col("size"), "doc_id", "component")
    by_component = labelled.groupBy("shingle", "component").agg(
        _count(),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.max(slack).alias("top"),
    )
    shingle_stats = by_component.groupBy("shingle").agg(
        count("*").alias("n_components"),
        F.sum("n").alias("n"),
        F.max(struct("n", "component"))["component"].alias("majority"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max("top")["doc_id"].alias("pivot"),
        F.max("top")["component"].alias("pivot_component"),
    )
    can_link = (col("n_components") > 1) & (col("most_reach") >= col("least_size"))
    in_bounds = (col("reach") >= col("least_size")) & (col("size") <= col("most_reach"))
    return (
        Lookup(shingle_stats.filter(can_link), "shingle")
        .onto(labelled)
        .filter(in_bounds)
    )


def _cross_component_pairs(
    minority_entries: DataFrame, entries: DataFrame
) -> DataFrame:
    """Pair minority entries with other components' entries by shingle, within the size bounds."""
    fields = struct("doc_id", "component", "size", "reach")
    joined = attach(
        entries.select("shingle", fields.alias("a")),
        minority_entries.select("shingle", fields.alias("b")),
        ["shingle"],
        "inner",
    )
    candidates = joined.filter("a.size <= b.reach and b.size <= a.reach")
    pair_exprs = (
        "greatest(a.doc_id, b.doc_id) as doc_id",
        "least(a.doc_id, b.doc_id) as pivot",
    )
    return (
        candidates.filter("a.component != b.component")
        .selectExpr(*pair_exprs)
        .distinct()
    )
