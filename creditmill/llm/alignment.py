"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best local alignment score and its word span in the passage (end exclusive)."""

    score: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment of `query` and `passage`, keeping only one row of the score matrix in memory.

    Each cell encodes score * width + the alignment's start column, so a single maximum selects both. Horizontal
    gaps are computed with a running maximum. Ties are broken by the latest start position.
    """
    width = len(passage) + 1
    initial_row = np.arange(width)
    gap_penalties = initial_row * (GAP * width)
    row, best, end = initial_row, width - 1, 0
    for word in query:
        cells = np.maximum(initial_row, row + GAP * width)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, MATCH * width, MISMATCH * width),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        if row[column := int(row.argmax())] > best:
            best, end = int(row[column]), column
    return Alignment(*divmod(best, width), end) if end else Alignment(0, 0, 0)
