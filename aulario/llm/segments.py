"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those to its left and right. Each
    candidate stores the cumulative scores before and after it, and the index of the nearest earlier
    candidate that starts at a lower cumulative score.
    """
    candidates, total = [], 0.0
    for i, score in enumerate(scores):
        start, start_total, total = i, total, total + score
        if score <= 0:
            continue
        predecessor = len(candidates) - 1
        while True:
            while predecessor >= 0 and candidates[predecessor][2] >= start_total:
                predecessor = candidates[predecessor][4]
            if predecessor < 0 or candidates[predecessor][3] >= total:
                break
            merge_index = predecessor
            start, _, start_total, _, predecessor = candidates[merge_index]
            del candidates[merge_index:]
        candidates.append((start, i + 1, start_total, total, predecessor))
    return [
        Segment(start, end, end_total - start_total)
        for start, end, start_total, end_total, _ in candidates
    ]


class GumbelDistribution(NamedTuple):
    """Gumbel distribution of segment scores (Karlin and Altschul, 1990).

    Under the null model, the expected number of segments scoring at least s in n tokens (the
    E-value) is approximately ``rate * n * exp(-decay * s)``.
    """

    decay: float
    rate: float

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the negative log E-value of ``score`` in a sequence of ``num_tokens`` tokens."""
        return self.decay * score - math.log(self.rate * num_tokens)

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        probs: np.ndarray,
        max_scores: Sequence[float],
        token_counts: Sequence[int],
    ) -> GumbelDistribution:
        """Fit to token score probabilities and the maximum segment scores of background sequences.

        The decay solves E[exp(decay * score)] = 1. The rate is then the maximum likelihood
        estimate, with a pseudocount of one segment so that it is never 0. A sequence with no
        segments has a maximum score of 0.
        """
        low, high = 0.05, 4.0
        for _ in range(40):
            decay = (low + high) / 2
            low, high = (
                (decay, high) if probs @ np.exp(decay * scores) < 1 else (low, decay)
            )
        exposure = np.asarray(token_counts) @ np.exp(-decay * np.asarray(max_scores))
        return cls(decay, float((np.count_nonzero(max_scores) + 1) / (exposure + 1)))
