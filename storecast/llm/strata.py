"""One segment of a length-stratified index: how a task builds it, and how a task searches it.

A stratum holds the segment's documents that have the same length normaliser. Within it a term's
score depends on the term frequency alone, so the term's postings are kept as runs of equal
frequency, highest first. A run is scored once for all its documents, and the first run bounds what
the term can add to any document of the stratum.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storecast.llm.ranking import top_k_indices
from storecast.llm.tasks import to_list_array, lengths_to_offsets

# What each byte of UTF-8 becomes in a term, or 0 if it separates terms.
TERM_BYTES = np.uint8(
    [it * (it > 127 or chr(it).isalnum()) for it in bytes(range(256)).lower()]
)
INITIAL_BATCH_STRATA = 8


@dataclass(frozen=True)
class Bm25:
    """BM25 in integers, so that a score doesn't depend on the order of its sum.

    `k1_tenths` is how slowly repeats of a term saturate, and `b_percent` how much length counts.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def normaliser(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """The normaliser of documents with these numbers of terms; 100 at the mean length."""
        relative = lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        return 100 - self.b_percent + relative.astype(np.int64)

    def impact(self, frequency: np.ndarray, normaliser: np.ndarray) -> np.ndarray:
        """The millionths of its weight that a term adds to a score."""
        return 10**9 * frequency // (1000 * frequency + self.k1_tenths * normaliser)


def terms_of(texts: pa.Array) -> pa.ListArray:
    """Each text's longest runs of ASCII letters, digits and non-ASCII, with A-Z in lower case."""
    spaced = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    bounds = lengths_to_offsets(pc.binary_length(spaced))
    data = TERM_BYTES.take(np.frombuffer(spaced.buffers()[2], np.uint8, bounds[-1]))
    inside = data != 0
    starts, ends = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T
    offsets = lengths_to_offsets(ends - starts).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts), *map(pa.py_buffer, (offsets, data[inside]))
    )
    return to_list_array(np.searchsorted(starts, bounds), terms)


def build_segment(
    docs: pa.Table, bm25: Bm25, n_docs: int, n_terms: int
) -> list[pa.Table]:
    """The header and the postings of documents, given the counts of the whole corpus.

    Documents are numbered in the order of their ids. The header is one row with their `doc_ids`
    and the `normalisers` of the strata. The postings have a row per `term`: its runs as `strata`,
    `frequencies` and `run_sizes`, and the `doc_nos` of all runs in turn.
    """
    docs = docs.sort_by("doc_id")
    terms = terms_of(docs["text"].combine_chunks())
    if not len(terms.values):
        return []
    lengths = terms.value_lengths().to_numpy()
    normalisers, stratum_of = np.unique(
        bm25.normaliser(lengths, n_docs, n_terms), False, True
    )

    # Sorting occurrences by term and by the document's place among the strata counts them too.
    by_stratum = np.argsort(stratum_of, kind="stable")
    coded = terms.values.dictionary_encode()
    occurrences = coded.indices.to_numpy() * np.int64(len(docs))
    occurrences += np.argsort(by_stratum).repeat(lengths)
    occurrences.sort()
    bounds = _run_bounds(occurrences)
    term_nos, places = np.divmod(occurrences[bounds[:-1]], len(docs))
    doc_nos = by_stratum[places]
    frequencies = np.diff(bounds)
    strata = stratum_of[doc_nos]

    list_nos = np.cumsum(_change_mask(term_nos, strata))
    by_frequency = np.argsort(
        list_nos * (frequencies.max() + 1) - frequencies, kind="stable"
    )
    doc_nos = doc_nos[by_frequency]
    frequencies = frequencies[by_frequency]
    bounds = _run_bounds(list_nos, frequencies)
    runs = bounds[:-1]
    term_bounds = _run_bounds(term_nos[bounds[:-1]])
    postings = {
        "term": coded.dictionary,
        "strata": to_list_array(term_bounds, strata[runs].astype(np.int32)),
        "frequencies": to_list_array(term_bounds, frequencies[runs].astype(np.int32)),
        "run_sizes": to_list_array(term_bounds, np.diff(bounds).astype(np.int32)),
        "doc_nos": to_list_array(bounds[term_bounds], doc_nos.astype(np.int32)),
    }
    header = {
        "doc_ids": to_list_array([0, len(docs)], docs["doc_id"].combine_chunks()),
        "normalisers": to_list_array([0, len(normalisers)], normalisers),
    }
    return [pa.table(header), pa.table(postings)]


class SegmentSearch:
    """The postings of some terms in one segment, each with the term's `weight`.

    A list is the runs of one term in one stratum. `n_visited` counts the strata scored so far.
    """

    def __init__(self, header: pa.Table, postings: pa.Table, bm25: Bm25):
        self.doc_ids = header["doc_ids"][0].values
        self.n_visited = 0
        normalisers = header["normalisers"][0].values.to_numpy()
        self.n_strata = len(normalisers)
        strata, frequencies, run_sizes, self.doc_nos = (
            pc.list_flatten(postings[name]).to_numpy().astype(np.int64)
            for name in ("strata", "frequencies", "run_sizes", "doc_nos")
        )
        term_nos = pc.list_parent_indices(postings["strata"]).to_numpy()

        kinds, kind_nos = np.unique(
            frequencies * self.n_strata + strata, return_inverse=True
        )
        impacts = bm25.impact(
            kinds // self.n_strata, normalisers[kinds % self.n_strata]
        )
        gains = postings["weight"].to_numpy()[term_nos] * impacts[kind_nos]
        self.gains = gains.repeat(run_sizes)

        lists = _run_bounds(term_nos, strata)
        self.list_strata = strata[lists[:-1]]
        self.list_bounds = gains[lists[:-1]]
        self.list_starts = lengths_to_offsets(run_sizes)[lists]
        self.term_starts = _run_bounds(term_nos[lists[:-1]])

    def best(self, term_nos: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The numbers and scores of the `k` best documents for the terms in these postings rows.

        Strata are visited by falling bound, in waves that double. The search ends when no stratum
        is left whose bound reaches the k-th score so far.
        """
        lists = _expand_ranges(self.term_starts, term_nos)
        strata = self.list_strata[lists]
        bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(bounds, strata, self.list_bounds[lists])

        scores = np.zeros(len(self.doc_ids), np.int64)
        needed = 1
        top = np.empty(0, np.intp)
        waiting = np.argsort(-bounds)
        width = INITIAL_BATCH_STRATA
        while len(waiting := waiting[bounds[waiting] >= needed]):
            wave = waiting[:width]
            waiting = waiting[width:]
            width = 2 * width
            in_wave = np.zeros(self.n_strata, bool)
            in_wave[wave] = True
            postings = _expand_ranges(self.list_starts, lists[in_wave[strata]])
            np.add.at(scores, self.doc_nos[postings], self.gains[postings])
            self.n_visited += len(wave)

            contenders = np.flatnonzero(scores >= needed)
            top = contenders[top_k_indices(scores[contenders], k)]
            needed = scores[top[-1]] if len(top) == k else 1
        return top, scores[top]


def _change_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    return np.concatenate(
        [[True], np.logical_or.reduce([it[1:] != it[:-1] for it in columns])]
    )


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    return np.append(np.flatnonzero(_change_mask(*columns)), len(columns[0]))


def _expand_ranges(starts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """All places from `starts[i]` up to `starts[i + 1]`, for each chosen i."""
    sizes = starts[chosen + 1] - starts[chosen]
    return (starts[chosen] - lengths_to_offsets(sizes)[:-1]).repeat(sizes) + np.arange(
        sizes.sum()
    )
