"""Split texts into overlapping chunks so that identical windows can be grouped by anchor.

A *window* is any fixed-length byte sequence. Its *anchor* (minimizer) is the shorter n-gram in it
with the smallest hash, so identical windows have the same anchor regardless of position. A *chunk*
is a maximal run of consecutive windows with the same anchor. Every window of a text belongs to
exactly one chunk, and a chunk is less than two windows long.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.grams import gram_hashes, winnow

# Number of windows hashed per block, sized so that the arrays fit in the CPU cache.
_STRIDE = 1 << 15


class TextChunks(NamedTuple):
    """Chunks in text order. ``starts`` and ``ends`` bound the start offsets of their windows."""

    owners: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def select(self, mask: np.ndarray) -> TextChunks:
        return TextChunks(*(field[mask] for field in self))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_texts(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> TextChunks:
    """Split concatenated texts into chunks. Positions are relative to the start of ``data``."""
    boundaries = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    last_anchor_pos = -1
    for block_start in range(0, len(data) - window_bytes + 1, _STRIDE):
        hashes = gram_hashes(
            data[block_start : block_start + _STRIDE + window_bytes - 1], anchor_bytes
        )
        positions = winnow(hashes, window_bytes - anchor_bytes + 1)
        is_new_anchor = np.append(
            block_start + int(positions[0]) != last_anchor_pos,
            positions[1:] != positions[:-1],
        )
        change_indices = np.flatnonzero(is_new_anchor)
        boundaries.append(block_start + change_indices)
        anchors.append(hashes[positions[change_indices]])
        last_anchor_pos = block_start + int(positions[-1])
    boundaries = np.concatenate(boundaries)
    anchors = np.concatenate(anchors).view(np.int64)

    starts = np.sort(np.concatenate([boundaries, offsets[:-1]]))
    text_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_indices + 1] - window_bytes + 1
    )
    text_indices, starts, ends = (
        field[starts < ends] for field in (text_indices, starts, ends)
    )
    return TextChunks(
        text_indices,
        anchors[np.searchsorted(boundaries, starts, "right") - 1],
        starts,
        ends,
    )
