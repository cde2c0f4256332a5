"""Deterministic pseudorandom values computed by hashing a seed and a row's keys.

Unlike `rand()`, results do not depend on row order, partitioning or task retries.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 7
XXH64_PRIMES = (
    *(0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9),
    *(0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5),
)


def random_order(seed: int, *keys: str) -> Column:
    """Return a 64-bit hash of the seed and keys, for use as a random sort key."""
    return xxhash64(lit(seed), *keys)


def uniform(seed: int, *keys: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_order(seed, *keys), 11) / float(2**53)


def uniform_from_prefix_hash(prefix_hash: int, ids: np.ndarray) -> np.ndarray:
    """Compute `uniform` in NumPy, for use inside a task.

    `ids` holds the final bigint key, and `prefix_hash` is the `random_order` of the preceding keys.
    """

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (64 - bits)

    p1, p2, p3, p4, p5 = XXH64_PRIMES
    hashes = (rotate_left(ids.view(np.uint64) * p2, 31) * p1) ^ (
        (prefix_hash + p5 + 8) % 2**64
    )
    hashes = rotate_left(hashes, 27) * p1 + p4
    hashes = (hashes ^ hashes >> 33) * p2
    hashes = (hashes ^ hashes >> 29) * p3
    return ((hashes ^ hashes >> 32) >> 11) / float(2**53)
