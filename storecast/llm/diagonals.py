"""Find the token boundaries shared by two tokenizations of the same bytes.

Where two tokenizers agree, their token end offsets are equal at a constant index shift (a diagonal
run). An exponential search compares windows of doubling width until it finds a mismatch, so a run
of n matching tokens is skipped in about log n steps. The mismatch is resolved with a two-pointer
merge that advances the side with the smaller offset, which also yields the next shift.

To vectorize this in NumPy, the arrays are first split at a few shared boundaries into lanes that
are processed in lockstep.
"""

import numpy as np

LANE_TOKENS = 64
INITIAL_WINDOW = 1


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, lane_tokens: int = LANE_TOKENS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask for each side marking the tokens whose end offset occurs on both sides.

    Both arrays must be strictly increasing and end with the same value.
    """
    a_shared = np.ones(len(a_ends), bool)
    b_shared = np.ones(len(b_ends), bool)
    i, j, stop = _split_into_lanes(a_ends, b_ends, lane_tokens)
    while len(active_lanes := np.flatnonzero(i < stop)):
        i = i[active_lanes]
        j = j[active_lanes]
        stop = stop[active_lanes]
        run_lengths = diagonal_runs(a_ends, b_ends, i, j, stop - i)
        i, j = i + run_lengths, j + run_lengths

        lanes = np.flatnonzero(i < stop)
        while len(lanes):
            a_idx, b_idx = i[lanes], j[lanes]
            diff = a_ends[a_idx] - b_ends[b_idx]
            a_shared[a_idx], b_shared[b_idx] = diff >= 0, diff <= 0
            i[lanes], j[lanes] = a_idx + (diff <= 0), b_idx + (diff >= 0)
            lanes = lanes[np.flatnonzero(diff)]
    return a_shared, b_shared


def diagonal_runs(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching end offsets from each `(i, j)` pair, up to `max_lengths`."""
    run_lengths = np.zeros_like(i)
    lanes = np.arange(len(i))
    offset = 0
    width = INITIAL_WINDOW
    while len(lanes):
        window = np.arange(offset, offset + width)[:, None]
        a_window = a_ends.take(i[lanes] + window, mode="clip")
        matches = np.logical_and.accumulate(
            a_window == b_ends.take(j[lanes] + window, mode="clip")
        )
        run_lengths[lanes] = offset + matches.sum(axis=0)
        offset, width = offset + width, 2 * width
        lanes = lanes[np.flatnonzero(matches[-1] & (max_lengths[lanes] > offset))]
    return np.minimum(run_lengths, max_lengths)


def _split_into_lanes(
    a_ends: np.ndarray, b_ends: np.ndarray, lane_tokens: int
) -> tuple[np.ndarray, ...]:
    """Return each lane's start index in both arrays and its exclusive stop index in `a_ends`."""
    a_idx = np.arange(lane_tokens - 1, len(a_ends), lane_tokens)
    b_idx = np.searchsorted(b_ends, a_ends[a_idx])
    is_shared = a_ends[a_idx] == b_ends[b_idx]
    a_splits = a_idx[is_shared] + 1
    b_splits = b_idx[is_shared] + 1
    return (
        np.append(0, a_splits),
        np.append(0, b_splits),
        np.append(a_splits, len(a_ends)),
    )
