"""Remove boilerplate lines shared by many documents, such as menus, footers and disclaimers.

Only a 128-bit hash and the location of each line are shuffled. Rows are range-partitioned and
sorted by hash, document and position, so a line that makes up a third of the corpus spans a third
of the partitions. Tasks stream over the sorted rows, counting the first occurrence per document.
A run of equal hashes at a batch boundary may continue in another batch: the rows of its first few
documents are flagged ``open`` and resolved by a small aggregation. The result is one run-length
encoded keep bitmap per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillbook.llm.documents import (
    DOC_KEY_COLUMNS,
    KEY_DDL,
    key_to_doc_id,
    key_columns,
    wrap_with_key,
    text_or_empty,
)
from tillbook.llm.expressions import let
from tillbook.llm.texts import iter_text_blocks, counts_to_offsets, unnest
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.sources.scratch import materialize, workspace

_HASH_COLUMNS = ["hash_high", "hash_low"]
_LINE_KEY = [*DOC_KEY_COLUMNS, "position"]
_OCCURRENCE_SCHEMA = f"hash_high long, hash_low long, {KEY_DDL}, position int"


def keep_bitmaps(
    docs: DataFrame, *, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    Returns ``doc_id``, the document key, ``n_lines``, ``n_dropped`` and ``keep``, which lists the
    bitmap's runs of ones as zero-based (``start``, ``length``) pairs.

    Texts are split on line feeds, and lines are compared after ASCII trimming and lowercasing. A
    line found in at least ``min_documents`` documents is dropped everywhere; ``keep_first`` retains
    its first occurrence by id and position. Blank lines are always kept.

    A null or empty text counts as one blank line. Duplicate rows count as one document and share a
    bitmap. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1.")
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as scratch_dir:
        lines = texts.mapInArrow(_hash_lines, f"{_OCCURRENCE_SCHEMA}, blank boolean")
        lines = materialize(lines, scratch_dir)
        candidates = (
            lines.filter("NOT blank")
            .drop("blank")
            .repartitionByRange(*_HASH_COLUMNS, *_LINE_KEY)
            .sortWithinPartitions(*_HASH_COLUMNS, *_LINE_KEY)
            .mapInArrow(
                partial(_scan_occurrences, min_documents, keep_first),
                f"{_OCCURRENCE_SCHEMA}, open boolean",
            )
        )
        candidates = materialize(candidates, scratch_dir)
        resolved = _resolve_boundary_rows(
            candidates.filter("open"), min_documents, keep_first
        )
        dropped = candidates.filter("NOT open").select(*_LINE_KEY).union(resolved)
        return materialize(_build_bitmaps(lines, dropped))


def with_filtered_text(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct, with ``n_lines``, ``n_dropped`` and ``kept_text``."""
    joined = wrap_with_key(docs).join(bitmaps.drop("doc_id"), DOC_KEY_COLUMNS, "left")
    text = F.col("doc.text")
    kept_text = F.when(
        F.col("n_dropped") > 0, _filter_lines(text, F.col("keep"))
    ).otherwise(text)
    return joined.select("doc", "n_lines", "n_dropped", kept_text.alias("kept_text"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's lines by its bitmap. A text may become empty; a null text stays null."""
    cleaned = F.col("doc").withField("text", F.col("kept_text"))
    return (
        with_filtered_text(docs, bitmaps).select(cleaned.alias("doc")).select("doc.*")
    )


def _filter_lines(text: Column, keep_runs: Column) -> Column:
    def slice_runs(lines: Column) -> Column:
        return F.transform(
            keep_runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )

    return F.array_join(F.flatten(let(F.split(text, "\n"), slice_runs)), "\n")


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            docs = batch[block]
            lines, doc_indices = unnest(
                pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
            )
            keys = pc.ascii_trim_whitespace(lines).cast(pa.binary())
            digests = b"".join(
                map(xxh3_128_digest, keys.to_numpy(zero_copy_only=False))
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            positions = (
                np.arange(len(lines))
                - counts_to_offsets(np.bincount(doc_indices))[doc_indices]
            )
            yield pa.record_batch(
                {
                    "hash_high": high,
                    "hash_low": low,
                    **{name: docs[name].take(doc_indices) for name in DOC_KEY_COLUMNS},
                    "position": positions.astype(np.int32),
                    "blank": pc.equal(pc.binary_length(keys), 0),
                }
            )


def _scan_occurrences(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences, yielding rows to drop and unresolved (``open``) boundary rows."""
    for batch in filter(len, batches):
        is_run_start = _differs_from_previous(batch, _HASH_COLUMNS)
        is_doc_start = is_run_start | _differs_from_previous(batch, DOC_KEY_COLUMNS)
        run_ids = np.cumsum(is_run_start) - 1
        cumulative_docs = np.cumsum(is_doc_start)
        doc_rank = cumulative_docs - cumulative_docs[is_run_start][run_ids]

        is_common = np.bincount(run_ids[is_doc_start])[run_ids] >= min_documents
        is_dropped = is_common & ~(is_run_start & keep_first)
        is_unresolved = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            doc_rank < min_documents
        )
        is_new_occurrence = is_doc_start | _differs_from_previous(batch, ["position"])
        flagged = batch.append_column("open", pa.array(is_unresolved))
        yield flagged.filter((is_dropped | is_unresolved) & is_new_occurrence)


def _differs_from_previous(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any of ``columns``."""
    changed = np.arange(len(batch)) == 0
    for name in columns:
        values = batch[name].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return changed


def _resolve_boundary_rows(
    boundary_rows: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    line_key = F.struct(*_LINE_KEY)
    common_hashes = (
        boundary_rows.groupBy(*_HASH_COLUMNS)
        .agg(
            F.count_distinct(*DOC_KEY_COLUMNS).alias("documents"),
            F.min(line_key).alias("first_place"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    dropped = boundary_rows.join(prepare_for_skew_join(common_hashes), _HASH_COLUMNS)
    if keep_first:
        dropped = dropped.filter(line_key != F.col("first_place"))
    return dropped.select(*_LINE_KEY)


def _build_bitmaps(lines: DataFrame, dropped: DataFrame) -> DataFrame:
    line_counts = lines.groupBy(*DOC_KEY_COLUMNS).agg(
        (F.max("position") + 1).alias("n_lines")
    )
    dropped_by_doc = dropped.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("position")).alias("holes")
    )
    dropped_positions = F.coalesce("holes", F.array())
    keep_runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, F.col("n_lines")),
        lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")),
    )
    return line_counts.join(dropped_by_doc, DOC_KEY_COLUMNS, "left").select(
        key_to_doc_id(F.col("doc_key")).alias("doc_id"),
        *DOC_KEY_COLUMNS,
        F.col("n_lines").cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
        F.filter(keep_runs, lambda run: run["length"] > 0).alias("keep"),
    )
