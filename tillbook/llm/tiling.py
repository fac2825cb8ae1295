"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillbook.llm.grams import BASE


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class _MarkedTokens:
    """Tokens with a mask of tiled positions and prefix sums for constant-time window hashing."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marks = np.zeros(len(tokens), bool)
        powers = np.cumprod(np.full(len(tokens), BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(tokens), pow(BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of windows with no marked tokens."""
        cumulative_marks = np.concatenate([[0], np.cumsum(self.marks)])
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        sums = self._sums[starts + length] - self._sums[starts]
        return starts, sums * self._inverse_powers[starts]


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_length: int
) -> list[Tile]:
    """Find non-overlapping common substrings of two token sequences, longest first.

    Ties are broken by the earliest position in the item, then in the document.
    """
    sequences = _MarkedTokens(item), _MarkedTokens(doc)
    tiles: list[Tile] = []
    max_length = min(len(item), len(doc))
    while length := _longest_match_length(*sequences, min_length, max_length):
        tiles += _mark_matches(*sequences, length)
        max_length = min(length - 1, len(item) - sum(tile.length for tile in tiles))
    return tiles


def _longest_match_length(
    item: _MarkedTokens, doc: _MarkedTokens, low: int, high: int
) -> int:
    """Binary search for the greatest length at which unmarked windows share a hash; 0 if none."""
    longest, length = 0, high
    while low <= high:
        if np.isin(doc.free_windows(length)[1], item.free_windows(length)[1]).any():
            longest, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return longest


def _mark_matches(item: _MarkedTokens, doc: _MarkedTokens, length: int) -> list[Tile]:
    item_starts, item_hashes = item.free_windows(length)
    doc_starts, doc_hashes = doc.free_windows(length)
    is_candidate = np.isin(item_hashes, doc_hashes)
    tiles = []
    for item_start, item_hash in zip(
        item_starts[is_candidate].tolist(), item_hashes[is_candidate]
    ):
        item_span = slice(item_start, item_start + length)
        if item.marks[item_span].any():
            continue
        for doc_start in doc_starts[doc_hashes == item_hash]:
            doc_span = slice(doc_start, doc_start + length)
            if (
                not doc.marks[doc_span].any()
                and (item.tokens[item_span] == doc.tokens[doc_span]).all()
            ):
                item.marks[item_span] = doc.marks[doc_span] = True
                tiles.append(Tile(item_start, int(doc_start), length))
                break
    return tiles
