"""Byte and token n-gram hashing, winnowing, and an inverted index of n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillbook.llm.texts import Tokens, concat_ranges

# Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_LOW_HALF = np.uint64(0xFFFFFFFF)
_PREFILTER_SLOTS_PER_GRAM = 8


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram of ``length`` values using prefix doubling."""
    hashes, span = values.astype(np.uint64), 1
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * np.uint64(pow(BASE, span, 2**64)) + hashes[step:]
        span += step
    return hashes * np.uint64(BASE)


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window.

    Only the upper 32 bits are compared, and ties resolve to the leftmost position.
    """
    keys = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys.astype(np.uint32)


class GramIndex(NamedTuple):
    """Inverted index from token n-gram hashes to texts (``sources``) and positions (``places``).

    ``screen`` is a prefilter on the leading hash bits. It lets most probes skip the binary search.
    """

    length: int
    hashes: np.ndarray
    sources: np.ndarray
    places: np.ndarray
    screen: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, starts: np.ndarray, length: int) -> GramIndex:
        """Index the n-grams at ``starts``, given as offsets into the flattened token array."""
        hashes = gram_hashes(tokens.hashes, length)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        sources = np.searchsorted(tokens.offsets, starts, "right") - 1
        positions = starts - tokens.offsets[sources]
        prefilter = np.zeros(
            2 << (len(hashes) * _PREFILTER_SLOTS_PER_GRAM).bit_length(), bool
        )
        prefilter[_prefilter_slots(hashes, prefilter)] = True
        return cls(
            length,
            hashes,
            sources.astype(np.int32),
            positions.astype(np.int32),
            prefilter,
        )

    def probe(self, tokens: Tokens) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (text index, match positions, match hashes) for each text with indexed n-grams."""
        hashes = gram_hashes(tokens.hashes, self.length)
        starts = np.flatnonzero(self.screen[_prefilter_slots(hashes, self.screen)])
        nearest = np.searchsorted(self.hashes, hashes[starts], "right") - 1
        starts = starts[self.hashes[nearest] == hashes[starts]]
        text_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
        in_bounds = starts + self.length <= tokens.offsets[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        matched_texts, group_starts = np.unique(text_indices, return_index=True)
        for text_idx, (first, end) in zip(
            matched_texts.tolist(), pairwise([*group_starts, len(starts)])
        ):
            yield text_idx, starts[first:end] - tokens.offsets[text_idx], hashes[
                starts[first:end]
            ]

    def join(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``hashes``, source text and position of every matching posting."""
        starts = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, "right") - starts
        postings = concat_ranges(starts, counts)
        probe_indices = np.repeat(np.arange(len(hashes)), counts)
        return probe_indices, self.sources[postings], self.places[postings]


def _prefilter_slots(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(prefilter).bit_length())).view(np.int64)
