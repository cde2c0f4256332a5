"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np

from storecast.llm.words import (
    HASH_BASE,
    RollingHashes,
    hash_words,
    splitmix64_finalize,
)

EMPTY_BIN = np.iinfo(np.uint64).max
VALUE_BITS = 48
PARITY_INDEX_BITS = 11


def shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles of `n_words` words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `n_words`
    produces one shingle, and a text with no words produces none.
    """
    word_hashes = hash_words(text.lower().split())
    if not len(word_hashes):
        return word_hashes
    shingles = np.sort(RollingHashes(word_hashes).every(min(n_words, len(word_hashes))))
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def parity_bitmap(elements: np.ndarray) -> np.ndarray:
    """Build a bitmap, packed as uint64, in which each element flips one bit (Sandes et al., 2020).

    Shared elements flip the same bits, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference.
    """
    bit_indices = (elements >> (64 - PARITY_INDEX_BITS)).astype(np.intp)
    return np.packbits(
        np.bincount(bit_indices, minlength=1 << PARITY_INDEX_BITS) & 1
    ).view(np.uint64)


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a sketch of `size` bins per set, whose match rate estimates Jaccard similarity.

    Each pass hashes every element to a bin and a value, and a bin keeps the minimum value from the
    earliest pass that hits it. A sketch is complete once all its bins are filled, which takes one
    or two passes for a large set. After `size` passes, one extra pass per bin assigns all elements
    to that bin, so even a single-element set fills every bin.

    The number of matching bins obeys the same Chernoff bounds as with `size` independent MinHash
    values, at a cost of O(elements + size log size) rather than O(elements * size).
    """
    sketches = np.full((len(sets), size), EMPTY_BIN, np.uint64)
    is_incomplete = np.array([len(elements) > 0 for elements in sets])
    set_indices = np.arange(len(sets)).repeat(list(map(len, sets)))
    elements = np.concatenate(sets)
    for pass_idx in range(2 * size):
        if not len(elements):
            break
        hashes = splitmix64_finalize(elements + np.uint64(pass_idx * HASH_BASE % 2**64))
        bins = (
            ((hashes >> 32) * size >> 32).astype(np.int64)
            if pass_idx < size
            else pass_idx - size
        )
        values = np.uint64(pass_idx << VALUE_BITS) | (hashes & ((1 << VALUE_BITS) - 1))
        np.minimum.at(sketches.ravel(), set_indices * size + bins, values)

        is_incomplete[is_incomplete] = (sketches[is_incomplete] == EMPTY_BIN).any(
            axis=1
        )
        active_mask = is_incomplete[set_indices]
        set_indices, elements = set_indices[active_mask], elements[active_mask]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive bins to an int64 key. Identical bands get equal keys."""
    salts = splitmix64_finalize(np.arange(1, sketches.shape[1] + 1, dtype=np.uint64))
    bin_hashes = splitmix64_finalize(sketches ^ salts).reshape(
        len(sketches), n_bands, -1
    )
    return bin_hashes.sum(axis=2).view(np.int64)
