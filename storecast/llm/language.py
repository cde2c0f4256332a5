"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's training sample,
using that sample's suffix automaton. A phrase costs the number of bits needed to encode an offset
into the sample, which corrects for different sample sizes. The lowest-cost language is predicted.
"""

import math
import string
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from storecast.llm.tasks import (
    lengths_to_offsets,
    cache_per_worker,
    apply_text_udf,
    sanitize_text,
)
from storecast.llm.words import (
    PUNCTUATION,
    make_space_translation_table,
    normalize_texts,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
PASSAGE_CHARS = 128
# Texts are split into chunks for vectorized parsing. Neither size below affects the phrase counts.
CHUNK_BYTES = 256
WARMUP_BYTES = 64
PADDING = b"\0"
LETTERS_ONLY = make_space_translation_table(
    PUNCTUATION + string.digits.encode() + bytes(range(32))
)


def normalized(texts: pa.Array) -> list[bytes]:
    """Normalize each text to lowercase words, separated and surrounded by single spaces."""
    return [
        b" %b " % b" ".join(text.translate(LETTERS_ONLY).split())
        for text in normalize_texts(texts)
    ]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton's transitions. Paths from state 0 are the substrings of `text`."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


class PhraseCounter:
    """A suffix automaton stored as a dense transition table that starts a new phrase on a mismatch.

    Each entry is twice the row offset of the next state, plus 1 if the transition starts a phrase.
    The first two columns are reserved for padding and for bytes that are not in the sample.
    """

    def __init__(self, sample: bytes):
        byte_to_col = {PADDING[0]: 0} | {
            byte: i for i, byte in enumerate(sorted(set(sample)), 2)
        }
        self.columns = bytes(byte_to_col.get(byte, 1) for byte in range(256))
        width = len(byte_to_col) + 1

        transitions = suffix_automaton(sample)
        table = np.zeros((len(transitions), width), np.int32)
        for state, targets in enumerate(transitions):
            for byte, target in targets.items():
                table[state, byte_to_col[byte]] = 2 * width * target
        table[0, 1:] += 1
        self.table = np.where(table == 0, table[0], table).ravel()

    def count(self, chunks: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text, given the index of its first chunk in `text_offsets`.

        `chunks` is transposed: the first byte of every chunk, then the second, and so on. Greedy
        parses from different positions converge quickly, so a short warm-up almost always finds a
        chunk's start state. If the previous chunk ends in a different state, the chunk is reparsed
        from that state.
        """
        symbols = np.frombuffer(chunks.translate(self.columns), np.uint8)
        symbols = symbols.reshape(CHUNK_BYTES, -1)
        is_continuation = np.ones(symbols.shape[1], bool)
        is_continuation[text_offsets] = False
        warmup_states, _ = self._walk(
            symbols[-WARMUP_BYTES:], np.zeros(len(is_continuation), np.int32)
        )
        start_states = np.roll(warmup_states, 1) * is_continuation
        end_states, counts = self._walk(symbols, start_states)

        table = memoryview(self.table)
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                i < len(start_states)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                state, n_phrases = int(end_states[i - 1]), 0
                for column in symbols[:, i].tobytes():
                    entry = table[state + column]
                    state = entry >> 1
                    n_phrases = n_phrases + (entry & 1)
                start_states[i], end_states[i], counts[i] = (
                    end_states[i - 1],
                    state,
                    n_phrases,
                )
                i += 1
        return np.add.reduceat(counts, text_offsets)

    def _walk(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the automaton on each column of `symbols` and return end states and phrase counts."""
        counts = np.zeros_like(states)
        for column in symbols:
            entries = self.table.take(states + column)
            states = entries >> 1
            counts += entries & 1
        return states, counts


class CrossParser:
    """Parses texts against the samples of all languages."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self.counters = [PhraseCounter(samples[lang]) for lang in self.languages]
        self.phrase_bits = np.log2([len(samples[lang]) for lang in self.languages])

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Return phrase counts with one row per normalized text and one column per language."""
        padded = [text + PADDING * (-len(text) % CHUNK_BYTES) for text in texts]
        chunks = (
            np.frombuffer(b"".join(padded), np.uint8)
            .reshape(-1, CHUNK_BYTES)
            .T.tobytes()
        )
        text_offsets = lengths_to_offsets(
            [len(text) // CHUNK_BYTES for text in padded]
        )[:-1]
        return np.column_stack(
            [counter.count(chunks, text_offsets) for counter in self.counters]
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text."""
        normalized_texts = normalized(texts)
        counts = self.phrases(normalized_texts)
        bits = counts * self.phrase_bits
        best = bits.argmin(axis=1)
        probability = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        match_ratio = 1 - counts[np.arange(len(best)), best] / np.array(
            list(map(len, normalized_texts))
        )

        has_letter = np.asarray(pc.match_substring_regex(texts, LETTER_PATTERN))
        labels = np.where(
            has_letter, np.array(self.languages, object)[best], UNDETERMINED
        )
        scores = np.where(has_letter, probability * match_ratio, 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(labels), scores], ["lang_pred", "score"]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier backed by one normalized text sample per language."""

    samples: dict[str, bytes]

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample_chars: int = 65_536, max_languages: int = 256
    ) -> "LanguageIdentifier":
        """Sample up to `sample_chars` of `text` per `lang`, using passages from across the corpus.

        Passages are hashed into buckets per language, and each bucket keeps the passage with the
        lowest hash. This allows partial aggregation before the shuffle, deduplicates passages and
        makes the sample depend only on the texts. Each worker needs about 250 bytes of memory per
        sampled character.

        Rows with a null `lang` or no letters are ignored. Raises `ValueError` if there are more
        than `max_languages` languages.
        """
        labelled = labelled.filter(col("lang").isNotNull())
        n_texts = dict(
            labelled.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(n_texts) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        if not n_texts:
            return cls({})

        # Take enough evenly spaced passages per text to oversample each language's buckets by 4x.
        n_buckets = math.ceil(sample_chars / PASSAGE_CHARS)
        passages_per_text = map_from_arrays(
            lit(list(n_texts)),
            lit([math.ceil(4 * n_buckets / n) for n in n_texts.values()]),
        )
        n_passages = ceil(length("text") / PASSAGE_CHARS)
        step = ceil(n_passages / passages_per_text[col("lang")])
        passage_indices = sequence(pmod(xxhash64("text"), step), n_passages - 1, step)
        passages = transform(
            passage_indices,
            lambda i: substring("text", i * PASSAGE_CHARS + 1, PASSAGE_CHARS),
        )
        passage_hash = xxhash64("passage")
        sampled_passages = (
            labelled.select("lang", sanitize_text().alias("text"))
            .select("lang", explode(when(col("text") != "", passages)).alias("passage"))
            .filter(col("passage").rlike(LETTER_PATTERN))
            .groupBy("lang", pmod(passage_hash, lit(n_buckets)).alias("slot"))
            .agg(min_by("passage", passage_hash).alias("passage"))
        )
        passages_by_lang = defaultdict(list)
        for lang, _, passage in sorted(sampled_passages.collect()):
            passages_by_lang[lang].append(passage)
        samples = normalized(
            pa.array(map(" ".join, passages_by_lang.values()), pa.string())
        )
        return cls(dict(zip(passages_by_lang, samples, strict=True)))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` columns computed from the full `text`, without a shuffle.

        The score ranges from 0 to 1. It is the predicted language's probability among the trained
        languages, multiplied by the fraction of bytes that continue a phrase, so it is low for both
        ambiguous texts and texts unlike any trained language. Ties are broken by language name.

        Texts that are null, empty or have no letters get `und` with score 0, as do all texts if the
        model has no languages. Results are deterministic.
        """
        prediction = self._verdict(docs)
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least `min_score`.

        No columns are added. If the model has no languages, it cannot classify anything, so every
        text containing a letter is kept.
        """
        if not self.samples:
            return docs.filter(col("text").rlike(LETTER_PATTERN))
        prediction = self._verdict(docs)
        return docs.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def _verdict(self, docs: DataFrame):
        if not self.samples:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        get_parser = cache_per_worker(docs.sparkSession, CrossParser, self.samples)
        return apply_text_udf(
            lambda texts: get_parser().identify(texts), "lang_pred string, score double"
        )
