"""The highest scores per group, in numpy for one batch of scores."""

from __future__ import annotations

import numpy as np


def first_by_score(group: np.ndarray, score: np.ndarray, tie: np.ndarray, most: int) -> np.ndarray:
    """Indices of the ``most`` highest scores of each group, equal scores by smaller ``tie``, in that order."""
    order = np.lexsort((tie, -score, group))
    group = group[order]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
    place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
    return order[place < most]


def row_candidates(scores: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every score that can be among its row's ``most`` highest and isn't below ``least``.

    All scores equal to the lowest of these are returned, so the caller can settle ties.
    """
    if scores.shape[1] <= most:
        return np.nonzero(scores >= least)
    bar = np.partition(scores, -most, axis=1)[:, -most]
    return np.nonzero(scores >= np.maximum(bar, least)[:, None])
