"""Text normalization, 64-bit word hashing and Karp-Rabin fingerprints of word n-grams."""

import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

PUNCTUATION = string.punctuation.encode()
# Non-ASCII quotation marks, dashes, spaces and similar characters.
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}]"

HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 2**64)


def make_space_translation_table(characters: bytes) -> bytes:
    """Build a `bytes.translate` table that maps the given characters to spaces."""
    return bytes.maketrans(characters, b" " * len(characters))


PUNCTUATION_TO_SPACES = make_space_translation_table(PUNCTUATION)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8. On bytes, `split` and `lower` are ASCII-only and fast."""
    return texts.cast(pa.large_binary()).to_pylist()


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Replace Unicode punctuation with spaces, lowercase the texts and encode them as UTF-8."""
    return encode_utf8(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, UNICODE_PUNCTUATION_PATTERN, " ")
        )
    )


def hash_words(words: Collection[bytes]) -> np.ndarray:
    """Hash each word to a uint64."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHashes:
    """Computes the Karp-Rabin fingerprint, modulo 2**64, of any word n-gram in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        self.sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(len(word_hashes), HASH_BASE, np.uint64).cumprod(),
            out=self.sums[1:],
        )
        self.unshift = np.full(len(word_hashes), INVERSE_HASH_BASE, np.uint64).cumprod()

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the fingerprints of the n-grams of `length` words that begin at `starts`."""
        return (self.sums[starts + length] - self.sums[starts]) * self.unshift[starts]

    def every(self, length: int) -> np.ndarray:
        """Return the fingerprints of all n-grams of `length` words, in order."""
        window_sums = self.sums[length:] - self.sums[:-length]
        return window_sums * self.unshift[: len(window_sums)]
