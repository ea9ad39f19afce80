"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A token span (end exclusive) and its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its left and right.
    Each candidate points to the nearest earlier one that starts at a lower prefix sum. If it also ends at a higher
    prefix sum, the two are merged along with all candidates between them. Segments are not merged on a tie.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates = []
    positive_idx = np.flatnonzero(scores > 0)
    for idx, start_sum, end_sum in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, prev_idx = idx, len(candidates) - 1
        while prev_idx >= 0:
            prev = candidates[prev_idx]
            if prev.total_before < start_sum:
                if prev.total_after >= end_sum:
                    break
                start, start_sum = prev.start, prev.total_before
                del candidates[prev_idx:]
            prev_idx = prev.lower
        candidates.append(_Candidate(start, idx + 1, start_sum, end_sum, prev_idx))
    return [
        Segment(segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores (Karlin and Altschul, 1990).

    Clean text of n tokens is expected to have `rate * n * exp(-decay * s)` segments scoring above s.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, n_tokens: int, n_segments: int, score_sum: float) -> "ExtremeValueLaw":
        """Fit the distribution to clean text by maximum likelihood.

        A pseudocount of one segment with score 1 acts as a prior, matching the decay of true log-odds scores.
        """
        return cls(
            (n_segments + 1) / (n_tokens + 1), (n_segments + 1) / (score_sum + 1)
        )

    def surprisals(self, scores: Sequence[float], n_tokens: int) -> np.ndarray:
        """Return -ln P(max segment score >= score) for clean text of `n_tokens`, under the Gumbel distribution."""
        standardised = self.decay * np.asarray(scores, float) - np.log(
            self.rate * max(n_tokens, 1)
        )
        clipped = np.minimum(standardised, 30)
        return standardised - clipped - np.log(-np.expm1(-np.exp(-clipped)))
