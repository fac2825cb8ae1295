"""External-memory suffix sorting of many short strings, column by column, using sequential I/O.

Implements the construction of Bauer, Cox and Rosone (2013), with longest common prefix (LCP)
values from Cox et al., "Lightweight LCP Construction for Very Large Collections of Strings" (2016).
The suffixes processed so far are stored in sorted order as the *rows* of a file. Each row is a
packed integer: the low byte is the symbol preceding the suffix (the Burrows-Wheeler transform, or
BWT), and the remaining bits are the LCP length with the previous row. Each pass extends every
string's suffix by one symbol. It copies the file, inserting the new rows and computing the insert
positions for the next pass. Apart from the strings themselves, only one chunk of rows and a few
integers per string are held in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile, fs

CHUNK_ROWS = 1 << 17

_SYMBOL_BITS = 8
_ALPHABET = np.arange(1 << _SYMBOL_BITS, dtype=np.uint8)
_NONE = -1


class _Insertions(NamedTuple):
    """New suffixes in row order, with their string ids and LCPs with the previous and next rows."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


@contextmanager
def task_files(folder_uri: str) -> Iterator[fs.FileSystem]:
    """Yield a temporary directory for one task attempt under the shared ``folder_uri``."""
    file_system, parent = fs.FileSystem.from_uri(
        folder_uri.replace("s3a://", "s3://", 1)
    )
    task_dir = f"{parent}/task-{uuid.uuid4().hex}"
    file_system.create_dir(task_dir)
    try:
        yield fs.SubTreeFileSystem(task_dir, file_system)
    finally:
        file_system.delete_dir(task_dir)


class SuffixIndex:
    """Sorted suffix index of the strings ``data[offsets[i]:offsets[i + 1]]``, stored in ``files``.

    LCP lengths never cross a string boundary and are capped at ``max_lcp``.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        max_lcp: int,
        files: fs.FileSystem,
        chunk_rows: int = CHUNK_ROWS,
    ):
        self._depth = max_lcp
        self._files = files
        self._chunk_rows = chunk_rows
        self._row_type = np.min_scalar_type(max_lcp << _SYMBOL_BITS)
        self._n_rows = 0
        lengths = np.diff(offsets)
        self._width = int(lengths.max(initial=0))

        pending = _Insertions(*np.zeros((4, 0), np.int64))
        files.open_output_stream(f"rows-{self._width + 1}").close()
        for column in range(self._width, -1, -1):
            inserts = _add_empty_suffixes(pending, np.flatnonzero(lengths == column))
            symbols = np.zeros(len(inserts.rows), np.uint8)
            if column:
                symbols = data[offsets[inserts.strings] + column - 1]
            pending = self._insert(column, inserts, symbols)
            if column <= self._width - max_lcp:
                with files.open_output_stream(f"inserted-{column}") as log:
                    log.write(
                        np.concatenate([inserts.rows, inserts.strings]).astype(
                            np.uint32
                        )
                    )

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of BWT symbols (0 at the start of a string) and LCP lengths."""
        with self._files.open_input_stream("rows-0") as source:
            while len(chunk := self._read(source, self._chunk_rows)):
                yield chunk.astype(np.uint8), chunk >> _SYMBOL_BITS

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find suffixes that share their first ``max_lcp`` bytes with another suffix.

        Returns the equivalence class, string id and offset of each.
        """
        repeat_rows = np.concatenate(
            [
                np.flatnonzero(lcps == self._depth) + chunk_idx * self._chunk_rows
                for chunk_idx, (_, lcps) in enumerate(self.rows())
            ]
        )
        class_starts = repeat_rows[np.diff(repeat_rows, prepend=_NONE) > 1] - 1
        rows = np.sort(np.concatenate([class_starts, repeat_rows]))
        return np.searchsorted(class_starts, rows, "right"), *self._locate(rows)

    def _locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up suffix array entries for ``rows`` by undoing the insertions in reverse order."""
        string_ids, offsets = np.zeros((2, len(rows)), np.int64)
        pending, column = np.arange(len(rows)), 0
        while len(rows):
            with self._files.open_input_stream(f"inserted-{column}") as log:
                log_rows, log_ids = np.frombuffer(log.read(), np.uint32).reshape(2, -1)
            ranks = np.searchsorted(log_rows, rows, "right")
            found = log_rows[ranks - 1] == rows
            string_ids[pending[found]], offsets[pending[found]] = (
                log_ids[ranks[found] - 1],
                column,
            )
            rows = (rows - ranks)[~found]
            pending = pending[~found]
            column = column + 1
        return string_ids, offsets

    def _insert(
        self, column: int, inserts: _Insertions, symbols: np.ndarray
    ) -> _Insertions:
        """Merge the new suffixes into the next row file and return the next pass's insertions."""
        self._n_rows += len(inserts.rows)
        entries = (inserts.above << _SYMBOL_BITS | symbols).astype(self._row_type)
        locator = _InsertionLocator(symbols, self._depth)
        with (
            self._files.open_input_stream(f"rows-{column + 1}") as source,
            self._files.open_output_stream(f"rows-{column}") as sink,
        ):
            for start in range(0, self._n_rows, self._chunk_rows):
                end = min(start + self._chunk_rows, self._n_rows)
                insert_slice = slice(*np.searchsorted(inserts.rows, [start, end]))
                positions = inserts.rows[insert_slice] - start
                is_new = np.zeros(end - start, bool)
                is_new[positions] = True
                chunk = np.empty(end - start, self._row_type)
                chunk[~is_new] = self._read(source, len(chunk) - len(positions))
                chunk[positions] = entries[insert_slice]

                prev_slice = slice(*np.searchsorted(inserts.rows, [start - 1, end - 1]))
                next_pos = inserts.rows[prev_slice] + 1 - start
                chunk[next_pos] = inserts.below[prev_slice] << _SYMBOL_BITS | chunk[
                    next_pos
                ].astype(np.uint8)
                sink.write(chunk)
                locator.scan(chunk, is_new, positions, insert_slice)
        self._files.delete_file(f"rows-{column + 1}")
        return locator.insertions(inserts.strings)

    def _read(self, source: NativeFile, n_rows: int) -> np.ndarray:
        return np.frombuffer(
            source.read(n_rows * self._row_type.itemsize), self._row_type
        )


def _add_empty_suffixes(pending: _Insertions, string_ids: np.ndarray) -> _Insertions:
    """Add empty suffixes for ``string_ids``. Empty suffixes sort first, in insertion order."""
    n_active = len(pending.rows)
    zeros = np.zeros_like(string_ids)
    empty = _Insertions(string_ids, n_active + np.arange(len(string_ids)), zeros, zeros)
    shifted = pending._replace(rows=pending.rows + n_active + len(string_ids))
    return _Insertions(*map(np.concatenate, zip(empty, shifted)))


class _InsertionLocator:
    """Computes the next pass's insert positions (LF mapping) in a streaming scan of the rows.

    For a new suffix S with BWT symbol c, cS sorts after all rows with a smaller symbol and all
    earlier rows with c. Its neighbours derive from the nearest rows with c, and its LCP with each
    is one more than the minimum LCP between that row and S.
    """

    def __init__(self, symbols: np.ndarray, max_lcp: int):
        self._symbols, self._depth = symbols, max_lcp
        self._ranks, self._above, self._below = np.zeros((3, len(symbols)), np.int64)
        # Per-symbol state: the running count, the minimum LCP since the last occurrence and, if
        # that row is new, its insertion index, which is pending until the next occurrence.
        self._seen = np.zeros(len(_ALPHABET), np.int64)
        self._least, self._waiting = np.full((2, len(_ALPHABET)), _NONE)

    def scan(
        self,
        chunk: np.ndarray,
        is_new: np.ndarray,
        positions: np.ndarray,
        insert_slice: slice,
    ) -> None:
        """Process the next chunk, which has the insertions in ``insert_slice`` at ``positions``."""
        bwt = chunk.astype(np.uint8)
        by_symbol = np.argsort(bwt, kind="stable")
        starts = np.searchsorted(bwt, _ALPHABET, sorter=by_symbol)
        ends = np.append(starts[1:], len(chunk))
        present = np.flatnonzero(ends > starts)
        lcps = np.append(chunk >> _SYMBOL_BITS, chunk.dtype.type(self._depth))
        first_pos = by_symbol[starts[present]]
        last_pos = by_symbol[ends[present] - 1]
        prefix_min, suffix_min = _edge_minima(lcps, first_pos, last_pos)

        self._least[present] = np.minimum(self._least[present], prefix_min)
        resolved = present[self._waiting[present] != _NONE]
        self._below[self._waiting[resolved]] = self._least[resolved]
        self._waiting[present] = _NONE

        symbols = self._symbols[insert_slice].astype(np.intp)
        slots = np.empty(len(positions), np.intp)
        order = np.argsort(self._symbols[insert_slice], kind="stable")
        slots[order] = np.flatnonzero(is_new.take(by_symbol))
        ranks = slots - starts[symbols]
        first_idx = np.flatnonzero(ranks == 0)
        last_idx = np.flatnonzero(slots + 1 == ends[symbols])
        prev_pos = by_symbol[slots - 1]
        next_pos = by_symbol.take(slots + 1, mode="clip")
        prev_pos[first_idx], next_pos[last_idx] = (
            positions[first_idx],
            positions[last_idx],
        )
        prev_lcp, next_lcp = _minima_around(lcps, prev_pos, positions, next_pos)
        prev_lcp[first_idx], next_lcp[last_idx] = self._least[symbols[first_idx]], _NONE
        self._ranks[insert_slice] = self._seen[symbols] + ranks
        self._above[insert_slice], self._below[insert_slice] = prev_lcp, next_lcp

        self._waiting[symbols[last_idx]] = insert_slice.start + last_idx
        self._seen += ends - starts
        self._least = np.minimum(self._least, lcps.min())
        self._least[present] = suffix_min

    def insertions(self, string_ids: np.ndarray) -> _Insertions:
        order = np.argsort(self._symbols, kind="stable")
        rows = (np.cumsum(self._seen) - self._seen)[self._symbols] + self._ranks
        prev_lcp, next_lcp = (
            np.minimum(lcp + 1, self._depth) for lcp in (self._above, self._below)
        )
        return _Insertions(
            string_ids[order], rows[order], prev_lcp[order], next_lcp[order]
        )


def _edge_minima(
    values: np.ndarray, first_pos: np.ndarray, last_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum up to and including each ``first_pos``, and after each ``last_pos``."""
    bounds, segment_ids = np.unique(
        np.concatenate([first_pos + 1, last_pos + 1, [0]]), return_inverse=True
    )
    minima = np.minimum.reduceat(values, bounds)
    prefix_min = np.minimum.accumulate(minima)
    suffix_min = np.minimum.accumulate(minima[::-1])[::-1]
    return (
        prefix_min[segment_ids[: len(first_pos)] - 1],
        suffix_min[segment_ids[len(first_pos) : -1]],
    )


def _minima_around(
    values: np.ndarray,
    prev_pos: np.ndarray,
    positions: np.ndarray,
    next_pos: np.ndarray,
) -> np.ndarray:
    """Return range minima over (prev_pos, p] and (p, next_pos] for p in ascending ``positions``."""
    # Run the queries in reverse order so that reduceat does not scan the gaps between them.
    bounds = (
        np.stack([prev_pos[::-1], positions[::-1], next_pos[::-1]], axis=1).ravel() + 1
    )
    return (
        np.minimum.reduceat(values, bounds).reshape(-1, 3)[::-1, :2].T.astype(np.int64)
    )
