"""Hamming distance self-join of 64-bit codes using a Gray-order hierarchical index.

The index follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce" (2015). Codes are sorted by Gray rank, which clusters codes that share many
bits. Each node of a tree built over that order stores the bits common to all its descendants in
the bitmasks ``ones`` and ``zeros``. The join traverses pairs of nodes top-down. Masks only gain
bits with depth, so mismatches accumulate, and a pair is pruned along with its subtrees once they
exceed the maximum distance. The upper levels are DataFrames. Their leaves are pages of bounded
size, within which a task continues the traversal.

Near the root, masks have too few bits to prune effectively. Two codes within distance d agree in k
of any d + k bit blocks, so codes are indexed once per combination of k blocks, with those blocks
moved to the front as a prefix (the ``lead`` column). Node pairs with no common prefix are also
pruned. Neither pruning rule causes false negatives. Two pages can share only the prefix at their
boundary, so each page is searched locally, and only codes with a page's first or last prefix are
shuffled for cross-page comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import number_rows
from tillbook.sources.scratch import materialize

PAGE_SIZE = 4096

_BITS = 64
_MAX_LEAD_BITS = 40
_UPPER_FANOUT = 16
_PAGE_FANOUT = 4
_PAIRS_AT_ONCE = 1 << 14
_PAGE = (
    "first_lead long, first_rank long, last_lead long, ones long, zeros long,"
    " members array<struct<lead: long, code: long, id: long>>"
)
_EDGE = "node long, neighbour long"


def find_hamming_edges(
    codes: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (``node`` > ``neighbour``) connecting ids with codes within ``max_distance``.

    ``codes`` must have one ``id`` per distinct ``code`` and should be cheap to scan. Each task
    emits a spanning forest of its matches, so a dense cluster's edge count is linear in its size.
    """
    n_prefix_blocks = _lead_blocks(codes.count(), max_distance, page_size)
    entries = _build_index_entries(
        codes, max_distance + n_prefix_blocks, n_prefix_blocks
    )
    sorted_entries = entries.repartitionByRange("lead", "rank").sortWithinPartitions(
        "lead", "rank"
    )
    pages = materialize(sorted_entries.mapInArrow(partial(_paginate, page_size), _PAGE))
    pages = pages.withColumn("key", F.struct("first_lead", "first_rank"))

    pairs = _find_candidate_page_pairs(pages.drop("members"), max_distance)
    for side, prefix_col in (("left", "last_lead"), ("right", "first_lead")):
        boundary_expr = (
            f"filter(members, member -> member.lead = {prefix_col}) AS {side}_members"
        )
        pairs = pairs.join(
            pages.selectExpr(f"key AS {side}_key", boundary_expr), f"{side}_key"
        )
    link_pages = partial(_link_pages, max_distance)
    cross_page_edges = pairs.select("left_members", "right_members").mapInArrow(
        link_pages, _EDGE
    )
    return pages.select("members").mapInArrow(link_pages, _EDGE).union(cross_page_edges)


def _lead_blocks(n_codes: int, max_distance: int, page_size: int) -> int:
    """Return the fewest blocks (max 3) for which each prefix fits a page, given uniform codes."""
    for n_blocks in (1, 2):
        if n_codes <= page_size << (_BITS * n_blocks // (max_distance + n_blocks)):
            return n_blocks
    return 3


def _build_index_entries(
    codes: DataFrame, n_blocks: int, n_prefix_blocks: int
) -> DataFrame:
    """Return one row per code and block layout, with its Gray rank and layout-tagged prefix."""
    boundaries = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(low, high - low) for low, high in pairwise(boundaries)]
    layouts = []
    for layout_id, prefix in enumerate(combinations(blocks, n_prefix_blocks)):
        code = _permute_blocks(
            [*prefix, *(block for block in blocks if block not in prefix)]
        )
        prefix_bits = min(sum(width for _, width in prefix), _MAX_LEAD_BITS)
        layouts.append(
            F.struct(
                F.lit(layout_id << _MAX_LEAD_BITS).cast("long").alias("layout"),
                F.lit(_BITS - prefix_bits).alias("other_bits"),
                code.alias("code"),
            )
        )
    entries = codes.select("id", F.inline(F.array(*layouts))).withColumn(
        "rank", F.col("code")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    prefix_expr = "layout + shiftrightunsigned(rank, other_bits) AS lead"
    return entries.selectExpr(prefix_expr, "rank", "code", "id")


def _permute_blocks(blocks: list[tuple[int, int]]) -> Column:
    """Reorder the code's bit blocks, given as (lowest bit, width), most significant first."""
    code = F.lit(0).cast("long")
    remaining_bits = _BITS
    for low, width in blocks:
        remaining_bits -= width
        block = F.shiftrightunsigned(
            F.shiftleft("code", _BITS - low - width), _BITS - width
        )
        code = code.bitwiseOR(F.shiftleft(block, remaining_bits))
    return code


def _paginate(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), page_size):
            page = batch.slice(start, page_size)
            codes = page["code"].to_numpy()
            members = page.select(["lead", "code", "id"]).to_struct_array()
            yield pa.record_batch(
                {
                    "first_lead": page["lead"][:1],
                    "first_rank": page["rank"][:1],
                    "last_lead": page["lead"][-1:],
                    "ones": np.bitwise_and.reduce(codes, keepdims=True),
                    "zeros": np.bitwise_and.reduce(~codes, keepdims=True),
                    "members": pa.ListArray.from_arrays([0, len(page)], members),
                }
            )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the upper index levels and return key pairs of distinct pages that may match."""
    pages = number_rows(pages, ["key"], "page").withColumn("page", F.col("page") - 1)
    n_pages, height = pages.count(), 0
    while _UPPER_FANOUT**height < n_pages:
        height += 1
    columns = ("left", "right", "left_key", "right_key")
    pairs = pages.filter("page = 0").select("page", "page", "key", "key").toDF(*columns)
    for level in reversed(range(height)):
        nodes = pages.groupBy(
            F.expr(f"page DIV {_UPPER_FANOUT**level}").alias("number")
        ).agg(
            F.bit_and("ones").alias("ones"),
            F.bit_and("zeros").alias("zeros"),
            F.min("first_lead").alias("first_lead"),
            F.max("last_lead").alias("last_lead"),
            F.min("key").alias("key"),
        )
        children = nodes.select(F.expr(f"number DIV {_UPPER_FANOUT}"), F.struct("*"))
        pairs = (
            pairs.join(children.toDF("left", "a"), "left")
            .join(children.toDF("right", "b"), "right")
            .filter("a.number <= b.number AND a.last_lead >= b.first_lead")
            .filter(
                f"bit_count((a.ones & b.zeros) | (a.zeros & b.ones)) <= {max_distance}"
            )
            .select("a.number", "b.number", "a.key", "b.key")
            .toDF(*columns)
        )
    return pairs.filter(F.col("left") < F.col("right")).select("left_key", "right_key")


class _IndexLevel(NamedTuple):
    ones: np.ndarray
    zeros: np.ndarray
    first_lead: np.ndarray
    last_lead: np.ndarray

    def parents(self) -> _IndexLevel:
        group_starts = np.arange(0, len(self.ones), _PAGE_FANOUT)
        return _IndexLevel(
            np.bitwise_and.reduceat(self.ones, group_starts),
            np.bitwise_and.reduceat(self.zeros, group_starts),
            self.first_lead[group_starts],
            np.maximum.reduceat(self.last_lead, group_starts),
        )


def _build_leaf_level(members: pa.StructArray) -> _IndexLevel:
    codes = members.field("code").to_numpy().view(np.uint64)
    prefixes = members.field("lead").to_numpy()
    return _IndexLevel(codes, ~codes, prefixes, prefixes)


def _link_pages(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges within a page (one input column) or between two pages (two input columns)."""
    for batch in batches:
        for row in zip(*batch.columns):
            pages = [members.values for members in row]
            left = pages[0]
            right = pages[-1]
            is_self_join = len(pages) == 1
            ids = np.concatenate([page.field("id").to_numpy() for page in pages])
            roots = np.arange(len(ids))
            for left_idx, right_idx in _find_matches(
                _build_leaf_level(left),
                _build_leaf_level(right),
                is_self_join,
                max_distance,
            ):
                _union_sets(roots, left_idx, right_idx + len(ids) - len(right))
            edges = np.stack([ids, ids[roots]])[:, ids != ids[roots]]
            yield pa.record_batch(
                {"node": edges.max(axis=0), "neighbour": edges.min(axis=0)}
            )


def _find_matches(
    left: _IndexLevel, right: _IndexLevel, is_self_join: bool, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two pages and yield the indices of matching codes in bounded-size batches."""
    levels = [(left, right)]
    while max(len(side.ones) for side in levels[-1]) > _PAGE_FANOUT:
        levels.append((levels[-1][0].parents(), levels[-1][1].parents()))
    left_child, right_child = np.divmod(np.arange(_PAGE_FANOUT**2), _PAGE_FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        a, b = levels[level]
        i = (i[:, None] * _PAGE_FANOUT + left_child).ravel()
        j = (j[:, None] * _PAGE_FANOUT + right_child).ravel()
        is_valid = (
            (i < len(a.ones)) & (j < len(b.ones)) & ((i <= j) | (not is_self_join))
        )
        i, j = i[is_valid], j[is_valid]
        min_distances = np.bitwise_count(
            a.ones[i] & b.zeros[j] | a.zeros[i] & b.ones[j]
        )
        is_candidate = (min_distances <= max_distance) & (
            a.last_lead[i] >= b.first_lead[j]
        )
        i, j = i[is_candidate], j[is_candidate]
        if level == 0:
            yield i, j
            continue
        for start in range(0, len(i), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            stack.append((level - 1, i[chunk], j[chunk]))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each index directly to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
