"""Exact substring deduplication using suffix sorting (Lee et al., 2022).

Suffixes are sorted by column-wise insertion, which takes one pass per byte of the longest string
and so cannot run on whole documents. The corpus is therefore split into short chunks, partitioned
by anchor so that identical windows are co-located, and each task indexes its own chunks. The index
identifies the first occurrence of each window. All other occurrences are duplicates.

Three optimizations reduce data volume and skew without affecting the result. Identical chunks are
deduplicated, keeping the earliest. A chunk whose anchor is unique, before or after deduplication,
cannot match another chunk and skips indexing. An oversized anchor group is split by re-chunking it
with a longer anchor. Hashes are used only for partitioning; window equality is decided by comparing
bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.collection_bwt import SuffixIndex, task_files
from tillbook.llm.documents import DOC_KEY_COLUMNS, KEY_DDL, key_columns, text_or_empty
from tillbook.llm.pieces import TextChunks, get_bytes_and_offsets, chunk_texts
from tillbook.llm.texts import iter_text_blocks, counts_to_offsets, unnest
from tillbook.sources.filesystem import qualify_path
from tillbook.sources.scratch import materialize, prompt_shuffle_cleanup, workspace

Batches = Iterator[pa.RecordBatch]

_ANCHORS_SCHEMA = f"anchor long, {KEY_DDL}, ordinal int"
_CHUNKS_SCHEMA = f"anchor long, data binary, {KEY_DDL}, start int"
_SPANS_SCHEMA = f"{KEY_DDL}, start int, end int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_WORD_BITS = 64


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    window: int = 100,
    max_group: int = 1_000,
    index_pieces: int = 40_000,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a lower id, or at a lower offset in the same one; occurrences
    may overlap, but never cross documents. Returns one row per input row: ``doc_id``, ``n_bytes``
    of UTF-8, the maximal ``removed`` spans (``start``, exclusive ``end``) and the ``kept`` bytes. A
    span boundary may split a multi-byte character, so decode ``kept`` with ``make_valid_utf8``.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and get
    the same result; different texts with the same id are ordered by hash, and null ids sort last.
    Other columns are ignored, and empty input produces an empty result. ``max_group`` is the number
    of chunks that may share an anchor before the group is split, and ``index_pieces`` is the
    approximate number of chunks a task indexes at once; neither affects the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    spark = docs.sparkSession
    data = text_or_empty().cast("binary").alias("data")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), *key_columns(), data
    )
    with workspace(spark) as scratch_dir, prompt_shuffle_cleanup(spark):
        tasks = _ExecutorTasks(
            window, index_pieces, quote(qualify_path(spark, scratch_dir), safe=":/@")
        )
        unique_bitmaps = materialize(
            _build_unique_chunk_bitmaps(
                texts.mapInArrow(tasks.anchors, _ANCHORS_SCHEMA)
            )
        )
        chunks = texts.join(unique_bitmaps, DOC_KEY_COLUMNS, "left").mapInArrow(
            tasks.shared_pieces, _CHUNKS_SCHEMA
        )
        spans = (
            _split_oversized_groups(chunks, tasks, max_group, scratch_dir)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(tasks.first_windows, _SPANS_SCHEMA)
        )
        first_spans = spans.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list(F.struct("start", "end")).alias("firsts")
        )
        first_spans = materialize(first_spans)
    return (
        texts.join(unique_bitmaps, DOC_KEY_COLUMNS, "left")
        .join(first_spans, DOC_KEY_COLUMNS, "left")
        .mapInArrow(tasks.remove, _RESULT_SCHEMA)
    )


def _build_unique_chunk_bitmaps(anchors: DataFrame) -> DataFrame:
    """Build a sparse bitmap per document marking the chunks whose anchor is globally unique."""
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("pieces"),
            *[F.min(name).alias(name) for name in (*DOC_KEY_COLUMNS, "ordinal")],
        )
        .filter("pieces = 1")
    )
    bitmap_words = unique_anchors.groupBy(
        *DOC_KEY_COLUMNS, F.expr(f"ordinal DIV {_WORD_BITS}").alias("word")
    ).agg(F.expr(f"bit_or(shiftleft(1L, ordinal % {_WORD_BITS}))").alias("bits"))
    return bitmap_words.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("word", "bits")).alias("lone")
    )


def _split_oversized_groups(
    chunks: DataFrame, tasks: _ExecutorTasks, max_group: int, scratch_dir: str
) -> DataFrame:
    """Deduplicate chunks and re-chunk oversized anchor groups with longer anchors.

    Splitting terminates because window-length anchors leave one distinct chunk per group.
    """
    finalized = []
    chunks = materialize(_deduplicate_chunks(chunks), scratch_dir)
    for anchor_bytes in tasks.anchor_lengths[1:]:
        hot_anchors = (
            chunks.groupBy("anchor").count().filter(F.col("count") > max_group)
        )
        hot_anchors = materialize(hot_anchors, scratch_dir)
        if hot_anchors.isEmpty():
            break
        finalized.append(chunks.join(hot_anchors, "anchor", "left_anti"))
        rechunked = chunks.join(hot_anchors, "anchor", "left_semi").mapInArrow(
            lambda batches, length=anchor_bytes: tasks.finer_pieces(batches, length),
            _CHUNKS_SCHEMA,
        )
        chunks = materialize(_deduplicate_chunks(rechunked), scratch_dir)
    return reduce(DataFrame.unionByName, finalized, chunks)


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    earliest = F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("earliest")
    return (
        chunks.groupBy("anchor", "data")
        .agg(earliest)
        .select("anchor", "data", "earliest.*")
    )


@dataclass(frozen=True)
class _ExecutorTasks:
    """The ``mapInArrow`` functions that run on the executors."""

    window: int
    index_pieces: int
    folder_uri: str

    @property
    def anchor_lengths(self) -> list[int]:
        return sorted({max(1, self.window * thirds // 3) for thirds in (1, 2, 3)})

    def anchors(self, batches: Batches) -> Batches:
        for docs, _, _, chunks in self._cut(batches, self.anchor_lengths[0]):
            doc_indices = chunks.owners
            ordinals = (
                np.arange(len(doc_indices))
                - counts_to_offsets(np.bincount(doc_indices))[doc_indices]
            )
            keys = _take_keys(docs, doc_indices)
            yield pa.record_batch(
                {"anchor": chunks.anchors, **keys, "ordinal": _to_int32(ordinals)}
            )

    def shared_pieces(self, batches: Batches) -> Batches:
        for docs, data, offsets, chunks in self._cut(batches, self.anchor_lengths[0]):
            shared_chunks = chunks.select(~_unique_chunk_mask(chunks, docs["lone"]))
            yield self._piece_rows(docs, data, shared_chunks, offsets)

    def finer_pieces(self, batches: Batches, anchor_bytes: int) -> Batches:
        for parents, data, offsets, chunks in self._cut(batches, anchor_bytes):
            yield self._piece_rows(
                parents, data, chunks, offsets[:-1] - parents["start"].to_numpy()
            )

    def first_windows(self, batches: Batches) -> Batches:
        """Yield the spans of start offsets at which a window occurs for the first time."""
        for chunks in _rebatch_by_anchor(batches, self.index_pieces):
            _, group_sizes = np.unique(chunks["anchor"].to_numpy(), return_counts=True)
            shares_anchor = np.repeat(group_sizes > 1, group_sizes)
            if shares_anchor.any():
                yield self._first_by_index(chunks.filter(shares_anchor))
            singletons = chunks.filter(~shares_anchor)
            n_windows = (
                pc.binary_length(singletons["data"]).to_numpy() - self.window + 1
            )
            ends = _to_int32(singletons["start"].to_numpy() + n_windows)
            yield singletons.select([*DOC_KEY_COLUMNS, "start"]).append_column(
                "end", pa.array(ends)
            )

    def remove(self, batches: Batches) -> Batches:
        for docs, data, offsets, chunks in self._cut(batches, self.anchor_lengths[0]):
            unique_chunks = chunks.select(_unique_chunk_mask(chunks, docs["lone"]))
            doc_indices, starts, ends = self._removed_runs(
                unique_chunks, docs["firsts"], offsets
            )
            span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
            spans = pa.StructArray.from_arrays(
                [starts - offsets[doc_indices], ends - offsets[doc_indices]],
                ["start", "end"],
            )
            output_offsets = _to_int32(
                offsets - counts_to_offsets(ends - starts)[span_offsets]
            )
            output_data = data[~_coverage_mask(starts, ends, len(data))]
            output_buffers = [
                None,
                pa.py_buffer(output_offsets),
                pa.py_buffer(output_data),
            ]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": pa.ListArray.from_arrays(span_offsets, spans),
                    "kept": pa.Array.from_buffers(
                        pa.binary(), len(docs), output_buffers
                    ),
                }
            )

    def _first_by_index(self, chunks: pa.RecordBatch) -> pa.RecordBatch:
        chunks = chunks.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        )
        data, offsets = get_bytes_and_offsets(chunks["data"])
        with task_files(self.folder_uri) as files:
            class_ids, string_ids, suffix_offsets = SuffixIndex(
                data, offsets, self.window, files
            ).repeats()
        positions = offsets[string_ids] + suffix_offsets
        earliest = np.minimum.reduceat(
            positions, np.flatnonzero(np.diff(class_ids, prepend=-1))
        )
        is_first = _coverage_mask(
            offsets[:-1], offsets[1:] - self.window + 1, len(data)
        )
        is_first[positions] = False
        is_first[earliest] = True

        bounds = np.union1d(np.flatnonzero(is_first[1:] != is_first[:-1]) + 1, offsets)
        starts, ends = (
            endpoints[is_first[bounds[:-1]]] for endpoints in (bounds[:-1], bounds[1:])
        )
        chunk_indices = np.searchsorted(offsets, starts, "right") - 1
        doc_offsets = (offsets[:-1] - chunks["start"].to_numpy())[chunk_indices]
        span_columns = {
            "start": _to_int32(starts - doc_offsets),
            "end": _to_int32(ends - doc_offsets),
        }
        return pa.record_batch({**_take_keys(chunks, chunk_indices), **span_columns})

    def _removed_runs(
        self, unique_chunks: TextChunks, first_spans: pa.ListArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document indices, starts and ends of byte spans covered by duplicate windows."""
        spans, doc_indices = unnest(first_spans)
        span_starts, span_ends = (
            offsets[doc_indices] + field.to_numpy() for field in spans.flatten()
        )
        window_start_limits = np.maximum(offsets[:-1], offsets[1:] - self.window + 1)
        starts = np.sort(
            np.concatenate([[0], unique_chunks.ends, span_ends, offsets[1:]])
        )[:-1]
        ends = np.sort(
            np.concatenate([unique_chunks.starts, span_starts, window_start_limits])
        )
        starts, ends = starts[starts < ends], ends[starts < ends] + self.window - 1

        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        return (
            doc_indices[is_new_span],
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )

    def _cut(
        self, batches: Batches, anchor_bytes: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, TextChunks]]:
        for batch in filter(len, batches):
            for block in iter_text_blocks(batch["data"]):
                data, offsets = get_bytes_and_offsets(batch["data"][block])
                yield batch[block], data, offsets, chunk_texts(
                    data, offsets, self.window, anchor_bytes
                )

    def _piece_rows(
        self,
        batch: pa.RecordBatch,
        data: np.ndarray,
        chunks: TextChunks,
        doc_offsets: np.ndarray,
    ) -> pa.RecordBatch:
        """Build chunk rows. ``doc_offsets`` is each row's document start relative to ``data``."""
        source = data.tobytes()
        ends = chunks.ends + self.window - 1
        contents = [
            source[start:end] for start, end in zip(chunks.starts.data, ends.data)
        ]
        return pa.record_batch(
            {
                "anchor": chunks.anchors,
                "data": pa.array(contents, pa.binary()),
                **_take_keys(batch, chunks.owners),
                "start": _to_int32(chunks.starts - doc_offsets[chunks.owners]),
            }
        )


def _rebatch_by_anchor(batches: Batches, batch_size: int) -> Batches:
    """Rebatch anchor-sorted rows to about ``batch_size`` without splitting an anchor group."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= batch_size:
            combined = pa.concat_batches(buffered)
            anchors = combined["anchor"].to_numpy()
            last_group_start = np.searchsorted(anchors, anchors[-1])
            buffered = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if buffered:
        yield pa.concat_batches(buffered)


def _unique_chunk_mask(chunks: TextChunks, bitmaps: pa.ListArray) -> np.ndarray:
    bitmap_words, doc_indices = unnest(bitmaps)
    word_indices, bits = (field.to_numpy() for field in bitmap_words.flatten())
    set_bits = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    chunk_offsets = (
        np.searchsorted(chunks.owners, doc_indices) + word_indices * _WORD_BITS
    )
    is_unique = np.zeros(len(chunks.owners), bool)
    is_unique[chunk_offsets[set_bits // _WORD_BITS] + set_bits % _WORD_BITS] = True
    return is_unique


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the given sorted, disjoint spans."""
    lengths = np.diff(np.stack([starts, ends], axis=1).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _take_keys(batch: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(indices) for name in DOC_KEY_COLUMNS}


def _to_int32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int32)
