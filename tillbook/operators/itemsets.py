"""Exact frequent itemset mining that avoids generating every pair in large baskets.

Itemsets are extended one item at a time, and only frequent ones are extended. The occurrences of a
frequent itemset ``(a, b)`` are rows of "item b with prefix a", so finding triples reduces to
finding frequent pairs among items with the same basket and prefix. The less frequent item of a pair
extends the prefix. This avoids regenerating all of a basket's pairs under a popular item, which
forms a frequent pair with almost any other.

A very large basket would yield a quadratic number of pairs, nearly all of them infrequent. Prefix
filtering, as used in set-similarity joins, avoids that: a pair that is in ``min_support`` baskets
is still generated when each item's ``min_support - 1`` largest baskets are deferred. Deferred
baskets are then probed only for the candidate pairs found elsewhere, which keeps the counts exact.

Basket sizes determine the number of candidates at the next level, and hence its task count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.keyed import top_n_per_key
from tillbook.operators.sizing import bounded_tasks, join_key_counts
from tillbook.sources.scratch import materialize

# A basket with more frequent items than this is large, and is paired in blocks of about this size.
BLOCK_SIZE = 256

_MEMBERS_AND_PAIRS = "size * (size + 1) DIV 2"


def find_frequent_itemsets(
    members: DataFrame, min_support: int, max_size: int, block_size: int = BLOCK_SIZE
) -> list[DataFrame]:
    """Find the itemsets of size 1 to ``max_size`` that occur in at least ``min_support`` baskets.

    ``members`` has distinct rows of ``basket`` and ``item``, and should be cheap to read. The
    result has one DataFrame per size, with ascending ``item_1``, ``item_2``, ... and ``baskets``.
    """
    occurrences = members.withColumnRenamed("item", "item_1")
    row_count = members.count()
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        *prefix_cols, last_col = item_cols = [f"item_{i}" for i in range(1, size + 1)]
        counts = occurrences.groupBy(*item_cols).agg(F.count("*").alias("baskets"))
        with bounded_tasks(members.sparkSession, row_count):
            frequent = materialize(counts.filter(F.col("baskets") >= min_support))
            if size < max_size:
                to_extend = materialize(
                    join_key_counts(occurrences, frequent, item_cols, "baskets")
                )
                pairs, row_count = _candidate_pairs(
                    to_extend.withColumnRenamed(last_col, "item"),
                    prefix_cols,
                    min_support,
                    block_size,
                )
                occurrences = pairs.withColumnsRenamed(
                    {"item": last_col, "partner": f"item_{size + 1}"}
                )
        sorted_items = F.sort_array(F.array(*item_cols))
        sorted_cols = [sorted_items[i].alias(name) for i, name in enumerate(item_cols)]
        itemsets_by_size.append(frequent.select(*sorted_cols, "baskets"))
    return itemsets_by_size


def _candidate_pairs(
    members: DataFrame, prefix_cols: Sequence[str], min_support: int, block_size: int
) -> tuple[DataFrame, int]:
    """Generate candidate ``(item, partner)`` occurrences, including all those of frequent pairs.

    ``item`` is the member with the lower support (``baskets``); ties go to the smaller value.
    Also returns an estimate of the rows processed, counting both members and pairs.
    """
    scope = ["basket", *prefix_cols]
    is_large = f"size > {block_size}"
    sizes = _basket_sizes(members, scope)
    large_count, row_count = sizes.selectExpr(
        f"count_if({is_large})",
        f"coalesce(sum(IF({is_large}, size, {_MEMBERS_AND_PAIRS})), 0)",
    ).first()
    if not large_count:
        return _generate_pairs(members, members, scope), row_count

    large_baskets = materialize(sizes.filter(is_large))
    small_basket_items = members.join(large_baskets, scope, "left_anti")
    large_basket_items = materialize(members.join(large_baskets, scope))
    largest_first = [F.desc("size"), "basket"]
    deferred = materialize(
        top_n_per_key(
            large_basket_items,
            [*prefix_cols, "item"],
            largest_first,
            min_support - 1,
            "place",
        )
    )
    remaining = large_basket_items.join(deferred, [*scope, "item"], "left_anti")
    row_count += (
        _basket_sizes(remaining, scope)
        .selectExpr(f"sum({_MEMBERS_AND_PAIRS})")
        .first()[0]
        or 0
    )
    block_pairs = _generate_pairs_by_block(remaining, scope, block_size)
    pairs = _generate_pairs(small_basket_items, small_basket_items, scope).unionByName(
        block_pairs
    )
    return (
        pairs.unionByName(
            _probe_deferred_baskets(
                pairs, deferred, large_basket_items, prefix_cols, min_support
            )
        ),
        row_count,
    )


def _basket_sizes(members: DataFrame, scope: Sequence[str]) -> DataFrame:
    return members.groupBy(*scope).agg(F.count("*").alias("size"))


def _generate_pairs(
    items: DataFrame, partners: DataFrame, scope: Sequence[str]
) -> DataFrame:
    is_less_frequent = "IF(one.baskets = other.baskets, one.item < other.item, one.baskets < other.baskets)"
    # A broadcast join would generate all the pairs in the few tasks that scan the input.
    return (
        items.alias("one")
        .hint("merge")
        .join(partners.alias("other"), list(scope))
        .filter(is_less_frequent)
        .selectExpr(*scope, "one.item AS item", "other.item AS partner")
    )


def _generate_pairs_by_block(
    members: DataFrame, scope: Sequence[str], block_size: int
) -> DataFrame:
    """Generate pairs for large baskets in blocks, so each block pair can run in a separate task."""
    num_blocks = f"int(ceil(size / {block_size}))"
    block_id = f"pmod(hash(item), {num_blocks})"
    all_block_ids = f"explode(sequence(0, {num_blocks} - 1))"
    join_keys = [*scope, "item_block", "partner_block"]
    items = members.selectExpr(
        "*", f"{block_id} AS item_block", f"{all_block_ids} AS partner_block"
    )
    partners = members.selectExpr(
        "*", f"{all_block_ids} AS item_block", f"{block_id} AS partner_block"
    )
    return _generate_pairs(items, partners, join_keys).drop(
        "item_block", "partner_block"
    )


def _probe_deferred_baskets(
    pairs: DataFrame,
    deferred: DataFrame,
    large_basket_items: DataFrame,
    prefix_cols: Sequence[str],
    min_support: int,
) -> DataFrame:
    """Search deferred baskets for occurrences of pairs that can still reach ``min_support``."""
    item_key = [*prefix_cols, "item"]
    partner_key = [*prefix_cols, "partner"]
    # Each collected list holds at most min_support - 1 baskets.
    basket_lists = deferred.groupBy(*item_key).agg(
        F.collect_list("basket").alias("item_aside")
    )
    basket_lists = materialize(basket_lists)
    return (
        pairs.groupBy(*item_key, "partner")
        .count()
        .join(basket_lists, item_key)
        .join(basket_lists.toDF(*partner_key, "partner_aside"), partner_key)
        .filter(
            f"count + least(size(item_aside), size(partner_aside)) >= {min_support}"
        )
        .selectExpr(
            *item_key,
            "partner",
            "explode(array_union(item_aside, partner_aside)) AS basket",
        )
        .join(large_basket_items, ["basket", *item_key], "left_semi")
        .join(
            large_basket_items.withColumnRenamed("item", "partner"),
            ["basket", *partner_key],
            "left_semi",
        )
    )
