"""Byte-pair encoding (BPE) with forced-boundary splitting, and the matching decoder.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the pair is a
guaranteed token boundary. Words are split into fragments at these boundaries. The fragments of many
words are then merged independently, vectorized in NumPy, and concatenated.

The `tokenizers` library is used only for Unicode normalization and pre-tokenization.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from storecast.llm.pieces import PieceCache, load_tokenizer, pre_tokenize
from storecast.llm.tables import WORD_TOKENIZER, read_tokenizer
from storecast.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    apply_text_udf,
)

UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


ALPHABET = _byte_alphabet()
CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(ALPHABET)}


def spelled_bytes(spelling: str) -> bytes:
    """Convert a string in the byte-level alphabet to the raw bytes it represents."""
    return spelling.translate(CHAR_TO_BYTE).encode("latin-1")


class MergeRules:
    """A vocabulary's BPE merge rules, vectorized over many fragments."""

    def __init__(self, rules: list, vocab: dict[str, int]):
        pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
        ids = (
            vocab[token]
            for left, right in pairs
            for token in (left, right, left + right)
        )
        left, right, self.products = np.fromiter(ids, np.int64).reshape(-1, 3).T
        self.no_rule = len(pairs)

        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        rank_by_token[self.products] = np.arange(len(pairs))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(pairs))
        ).any():
            raise ValueError("a merge rule uses a token that a later rule makes")

        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

    def apply(self, ids: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Merge the symbols in `ids` within each fragment. `is_start` marks where fragments begin.

        Returns an array with each token at the index of its first symbol and -1 elsewhere. On each
        iteration, every unfinished fragment applies its own lowest-ranked rule.
        """
        tokens = np.full(len(ids), -1, np.int32)
        positions = np.arange(len(ids))
        ranks = self._ranks_at(positions, ids, is_start)
        while len(ids):
            starts = np.flatnonzero(is_start)
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ids))
            )
            active = min_ranks != self.no_rule
            tokens[positions[~active]] = ids[~active]

            merge_idx = np.flatnonzero(active & (ranks == min_ranks))
            # For overlapping matches, as in "aaaa", take every other one starting from the left.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
            ids[merge_idx] = self.products[ranks[merge_idx]]
            active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1

            ids = ids[active]
            is_start = is_start[active]
            positions = positions[active]
            ranks = ranks[active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(stale_idx, ids, is_start)
        return tokens

    def _ranks_at(
        self, indices: np.ndarray, ids: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each symbol at `indices` with the next one in its fragment."""
        keys = ids[indices] << 32 | ids.take(indices + 1, mode="wrap")
        key_idx = np.searchsorted(self.keys, keys)
        can_merge = (self.keys[key_idx] == keys) & ~is_start.take(
            indices + 1, mode="wrap"
        )
        return np.where(can_merge, self.ranks[key_idx], self.no_rule)


class BpeCodec:
    """Byte-level BPE encoder and decoder whose output matches the `tokenizers` library."""

    def __init__(self, tokenizer_json: str):
        config = parse_tokenizer_config(tokenizer_json)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        self.merges = MergeRules(config["model"]["merges"], vocab)
        self.inner_ids = np.array([vocab[char] for char in ALPHABET])
        self.final_ids = np.array([vocab[char + suffix] for char in ALPHABET])

        self.joinable = np.zeros((256, 256), bool)
        for token in vocab:
            for pair in pairwise(spelled_bytes(token.removesuffix(suffix))):
                self.joinable[pair] = True

        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, the library joins the raw token strings with spaces.
        to_bytes, self.separator = (
            (spelled_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

        config_without_vocab = config | {
            "model": config["model"] | {"vocab": {}, "merges": []}
        }
        self.tokenizer = load_tokenizer(json.dumps(config_without_vocab))
        self.cache = PieceCache(self.tokenizer, self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self.cache.by_text(texts)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping nulls and out-of-vocabulary ids."""
        unknown_id = len(self.spellings) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0))
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        joined = pc.binary_join(
            to_list_array(offsets, tokens.drop_null()), self.separator
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that cannot share a token with the preceding byte."""
        return ~self.joinable[np.roll(data, 1), data]

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        words, word_offsets, added_ids = [], [0], {}
        for piece in pieces:
            for part in self.added_pattern.split(piece):
                if part in self.added:
                    # Use a one-byte word as a placeholder for the added token.
                    added_ids[len(words)] = self.added[part]
                    words.append(ALPHABET[0])
                elif part:
                    words += pre_tokenize(self.tokenizer, part)
            word_offsets.append(len(words))

        data = np.frombuffer(spelled_bytes("".join(words)), np.uint8)
        byte_offsets = lengths_to_offsets(list(map(len, words)))
        ids = self.inner_ids[data]
        ids[byte_offsets[1:] - 1] = self.final_ids[data[byte_offsets[1:] - 1]]
        is_start = self.forced_cuts(data)
        is_start[byte_offsets[:-1]] = True

        tokens = self.merges.apply(ids, is_start)
        tokens[byte_offsets[list(added_ids)]] = list(added_ids.values())
        return to_list_array(
            lengths_to_offsets(tokens >= 0)[byte_offsets[word_offsets]],
            tokens[tokens >= 0],
        )


def parse_tokenizer_config(tokenizer_json: str) -> dict:
    """Parse a tokenizer's JSON config, raising `ValueError` if `BpeCodec` does not support it."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [option for option in UNSUPPORTED_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        unsupported += [option for option in UNSUPPORTED_TOKEN_OPTIONS if token[option]]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )
    return config


def encode(docs: DataFrame, tokenizer_file: str = WORD_TOKENIZER) -> DataFrame:
    """Tokenize the full `text` into a new `token_ids` column, without a shuffle.

    Null or empty text yields no ids. There is no truncation, padding or token insertion, but an
    added token that appears literally in the text is encoded as such. Duplicate rows get equal ids.
    """
    get_codec = _get_worker_codec(docs, tokenizer_file)
    return docs.withColumn(
        "token_ids",
        apply_text_udf(lambda texts: get_codec().encode(texts), "array<int>"),
    )


def decode(df: DataFrame, tokenizer_file: str = WORD_TOKENIZER) -> DataFrame:
    """Decode `token_ids` into `decoded`, keeping special tokens. A null list yields empty text."""
    get_codec = _get_worker_codec(df, tokenizer_file)

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return get_codec().decode(token_ids)

    return df.withColumn("decoded", arrow_udf(decode_ids, "string")("token_ids"))


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Compute `decode(encode(docs))` without an extra JVM round trip for the token ids."""
    get_codec = _get_worker_codec(docs, tokenizer_file)

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["token_ids", "decoded"]
        )

    result = apply_text_udf(
        encode_and_decode_batch, "token_ids array<int>, decoded string"
    )
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _get_worker_codec(df: DataFrame, tokenizer_file: str):
    tokenizer_json = read_tokenizer(tokenizer_file)
    parse_tokenizer_config(tokenizer_json)
    return cache_per_worker(df.sparkSession, BpeCodec, tokenizer_json)
