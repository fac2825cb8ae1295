"""Banded local alignment of two token sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """Alignment score and matching token positions in the template and text, both ascending."""

    score: int
    template_places: list[int]
    text_places: list[int]


def align(
    template: np.ndarray, text: np.ndarray, min_offset: int, max_offset: int
) -> Alignment:
    """Return the best local alignment within the band [min_offset, max_offset].

    The offset is the text position minus the template position. Row i + 1 of the score matrix
    corresponds to template position i, and its column j to text position i + min_offset + j.
    """
    band_width = max_offset - min_offset + 1
    positions = np.arange(min_offset, max_offset + len(template))
    in_bounds = sliding_window_view(
        (positions >= 0) & (positions < len(text)), band_width
    )
    tokens = sliding_window_view(text.take(positions, mode="clip"), band_width)
    match_scores = np.where(in_bounds & (tokens == template[:, None]), MATCH, MISMATCH)

    scores = np.zeros((len(template) + 1, band_width + 1), np.int64)
    gap_costs = GAP * np.arange(band_width)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        from_prev_row = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0
        )
        row[:-1] = np.maximum.accumulate(from_prev_row - gap_costs) + gap_costs

    row, column = divmod(int(scores.argmax()), band_width + 1)
    best = Alignment(int(scores[row, column]), [], [])
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if match_scores[row, column] == MATCH:
                best.template_places.append(row)
                best.text_places.append(row + min_offset + column)
        elif score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    best.template_places.reverse()
    best.text_places.reverse()
    return best
