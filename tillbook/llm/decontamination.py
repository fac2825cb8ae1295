"""Detect benchmark items in training documents, even when their parts have been reordered.

A *seed* is an n-gram of ``min_tile`` tokens shared by an item and a document. Each task joins its
documents' seeds against a broadcast benchmark index, so the corpus is never shuffled. Pairs whose
seeds could cover enough of the item are verified with greedy string tiling, and the fraction of
the item covered by tiles determines whether it has leaked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.documents import DOC_KEY_COLUMNS, drop_documents, key_columns
from tillbook.llm.grams import GramIndex, gram_hashes
from tillbook.llm.texts import Tokens, map_text_blocks, concat_ranges, tokenize
from tillbook.llm.tiling import Tile, greedy_string_tiling
from tillbook.operators.ordered import OrderedGroups
from tillbook.sources.scratch import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, coverage: double,"
    " tiles: array<struct<item_start: int, doc_start: int, length: int>>>>"
)
_NO_TOKEN = 0
# A seed is considered common if it occurs more than this many times in a benchmark block.
_MAX_RARE_POSTINGS = 16


@dataclass(frozen=True)
class LeakConfig:
    """Settings for benchmark leak detection.

    An item has leaked if tiles of ``min_tile`` or more tokens cover at least ``min_coverage`` of
    it. ``block_bytes`` limits the benchmark text per broadcast and may be exceeded by one item.
    Larger benchmarks take one corpus scan per block. Block size does not affect the result.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_tile must be at least 1, and min_coverage above 0 and up to 1."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    The output has ``doc_id``, the document key, ``item_id``, ``coverage`` and ``tiles`` (measured
    in tokens, longest first). Matching ignores case and punctuation. Null or empty texts and items
    shorter than ``min_tile`` never match. Items are deduplicated, duplicate documents produce
    duplicate rows, and null ids are preserved. Extra columns are ignored. The result is empty if
    either input is empty.
    """
    block_leaks = []
    for items in _split_benchmark(benchmark, config.block_bytes):
        tokens = tokenize(items["text"].combine_chunks())
        index, unindexed_counts = _build_seed_index(tokens, config)
        broadcast_block = docs.sparkSession.sparkContext.broadcast(
            (
                items["item_id"].to_pylist(),
                tuple(tokens),
                tuple(index),
                unindexed_counts,
            )
        )
        block_leaks.append(
            materialize(_find_block_leaks(docs, broadcast_block, config))
        )
        broadcast_block.destroy()
    return reduce(DataFrame.union, block_leaks)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` for each input row, using ``find_leaks``.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with
    ties broken by lowest id. They are null, 0 and 0 for a clean document.
    """
    leaks = find_leaks(docs, benchmark, config)
    leaks = leaks.select(
        *DOC_KEY_COLUMNS, "item_id", "coverage", F.size("tiles").alias("n_tiles")
    ).distinct()
    best = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "n_tiles"))
    summary = leaks.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count("*").alias("n_items"), best.alias("best")
    )
    return (
        docs.select("doc_id", *key_columns())
        .join(summary, DOC_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            F.zeroifnull("best.coverage").alias("coverage"),
            F.zeroifnull("best.n_tiles").alias("n_tiles"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    return drop_documents(docs, find_leaks(docs, benchmark, config))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in one or more blocks, assigned by starting byte offset."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    ordering = OrderedGroups([], ["item_id", "text"])
    size = F.octet_length("text")
    items = ordering.scan(
        ordering.slice(items.where(size > 0).distinct()), running={"end": size}
    )
    block = F.floor((F.col("end") - size) / block_bytes)
    items = materialize(items.select("item_id", "text", block.alias("block")))
    block_ids = [row.block for row in items.select("block").distinct().collect()]
    for block_id in block_ids or [0]:
        yield items.where(F.col("block") == block_id).toArrow()


def _build_seed_index(
    items: Tokens, config: LeakConfig
) -> tuple[GramIndex, np.ndarray]:
    """Build an inverted seed index and count each item's tokens in potentially unindexed seeds.

    A phrase shared by many items, such as an instruction, would make all of them candidates for
    every document containing it. Items that cannot reach ``min_coverage`` through common seeds
    alone are therefore indexed only by their rare seeds. Every seed retains at least one posting
    so that it is still detected for tiling.
    """
    lengths = np.diff(items.offsets)
    n_seeds = (lengths - config.min_tile + 1).clip(0)
    starts = concat_ranges(items.offsets[:-1], n_seeds)
    item_indices = np.repeat(np.arange(len(lengths)), n_seeds)
    seeds = np.unique_all(gram_hashes(items.hashes, config.min_tile)[starts])
    is_common = seeds.counts[seeds.inverse_indices] > _MAX_RARE_POSTINGS

    n_covered = _incremental_coverage(starts[is_common], config.min_tile)
    n_common_tokens = np.bincount(item_indices[is_common], n_covered, len(lengths))
    needs_rare_seed = n_common_tokens / lengths.clip(1) < config.min_coverage
    is_indexed = ~(is_common & needs_rare_seed[item_indices])
    is_indexed[seeds.indices] = True
    return (
        GramIndex.of(items, starts[is_indexed], config.min_tile),
        n_common_tokens * needs_rare_seed,
    )


def _incremental_coverage(starts: np.ndarray, length: int) -> np.ndarray:
    """Count the tokens in each seed not covered by earlier seeds. ``starts`` must be sorted."""
    return np.diff(starts, prepend=-length).clip(max=length)


def _find_block_leaks(
    docs: DataFrame, broadcast_block: Broadcast, config: LeakConfig
) -> DataFrame:
    result_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))

    def detect_leaks(texts: pa.Array) -> pa.Array:
        item_ids, token_fields, index_fields, unindexed_counts = broadcast_block.value
        items = Tokens(*token_fields)
        index = GramIndex(*index_fields)
        tokens = tokenize(texts)
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, positions, seeds in index.probe(tokens):
            order = np.argsort(seeds)
            positions, seeds = positions[order], seeds[order]
            for item_idx in _candidates(
                seeds, index, items, unindexed_counts, config.min_coverage
            ):
                item_tokens = items.of_text(item_idx)
                tiles = _tile_seeded_regions(
                    item_tokens,
                    tokens.of_text(text_idx),
                    positions,
                    seeds,
                    config.min_tile,
                )
                coverage = sum(tile.length for tile in tiles) / len(item_tokens)
                if coverage >= config.min_coverage:
                    leaks[text_idx].append((item_ids[item_idx], coverage, tiles))
        return pa.array(leaks, result_type)

    return docs.select(
        "doc_id", *key_columns(), F.inline(map_text_blocks(detect_leaks, _LEAKS_SCHEMA))
    )


def _candidates(
    seeds: np.ndarray,
    index: GramIndex,
    items: Tokens,
    unindexed_counts: np.ndarray,
    min_coverage: float,
) -> np.ndarray:
    """Return the indices of items whose seed coverage could reach ``min_coverage``.

    Tiles consist of seeds, so this filter has no false negatives.
    """
    _, item_indices, positions = index.join(np.unique(seeds))
    starts = items.offsets[item_indices] + positions
    order = np.argsort(starts)
    matched_items, group_starts = np.unique(item_indices[order], return_index=True)
    n_covered = np.add.reduceat(
        _incremental_coverage(starts[order], index.length), group_starts
    )
    lengths = items.offsets[matched_items + 1] - items.offsets[matched_items]
    return matched_items[
        (n_covered + unindexed_counts[matched_items]) / lengths >= min_coverage
    ]


def _tile_seeded_regions(
    item: np.ndarray,
    doc: np.ndarray,
    positions: np.ndarray,
    seeds: np.ndarray,
    min_tile: int,
) -> list[Tile]:
    """Tile only the document regions covered by this item's seeds. ``seeds`` must be sorted.

    This keeps the cost linear in document length, even if it contains an entire benchmark.
    """
    item_seeds = np.unique(gram_hashes(item, min_tile))
    starts, ends = (
        np.searchsorted(seeds, item_seeds, side) for side in ("left", "right")
    )
    covered = np.unique(
        positions[concat_ranges(starts, ends - starts), None] + np.arange(min_tile)
    )
    gaps = np.flatnonzero(np.diff(covered) > 1) + 1
    excerpt = np.insert(doc[covered], gaps, _NO_TOKEN)
    doc_positions = np.insert(covered, gaps, -1)
    tiles = greedy_string_tiling(item, excerpt, min_tile)
    return [
        tile._replace(doc_start=int(doc_positions[tile.doc_start])) for tile in tiles
    ]
