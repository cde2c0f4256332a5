"""Top-k selection: on a dense score array within a task, and by a window function across tasks."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, best first, breaking ties by lowest index.

    `np.partition` finds the k-th highest score, so only the selected scores are sorted.
    """
    indices = np.arange(len(scores))
    if len(scores) > k:
        kth_score = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > kth_score)
        tied = np.flatnonzero(scores == kth_score)
        indices = np.concatenate([above, tied[: k - len(above)]])
    return indices[np.argsort(-scores[indices], kind="stable")]


def merge_top_k(
    hits: DataFrame, query_col: str, candidate_col: str, k: int
) -> DataFrame:
    """Return each query's top `k` hits by `score`, ranked from 1, breaking ties by lowest id.

    Spark applies the per-query limit within each task before the shuffle.
    """
    window = Window.partitionBy(query_col).orderBy(
        desc("score"), asc_nulls_last(candidate_col)
    )
    ranked = hits.select(
        query_col, row_number().over(window).alias("rank"), candidate_col, "score"
    )
    return ranked.filter(col("rank") <= k)


def require_positive(**settings: int) -> None:
    """Raise `ValueError` if any count or size is less than 1."""
    for name, value in settings.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
