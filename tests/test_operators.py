"""Test operators against brute-force results on edge cases the sample tables do not cover."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, rows_of
from tillbook.operators import joins
from tillbook.operators.components import connected_components, link_by_shared_value
from tillbook.operators.hierarchy import subtree_totals, find_roots
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.keyed import flag_first
from tillbook.operators.ordered import SLICE, OrderedGroups, number_rows
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.skew import has_hot_key, probe
from tillbook.sources.tables import local_table


@pytest.mark.parametrize("sliced", [False, True])
def test_scan_is_correct_with_and_without_slicing(cluster_like, sliced):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice([5, 5, rng.randrange(20)]), position, rng.choice([None, -3, 1, 8]))
        for position in range(300)
    )
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        values = [value for *_, value in group_rows]
        sums = list(
            accumulate(values, lambda acc, x: x if acc is None else acc + (x or 0))
        )
        padded = [None, *values, None]
        expected += [
            (*row, sums[i], sums[-1], padded[i], padded[i + 2])
            for i, row in enumerate(group_rows)
        ]

    groups = OrderedGroups(["key"], ["place"])
    value = F.col("value")
    df = local_table(
        cluster_like, rng.sample(rows, 300), "key int, place int, value int"
    )
    result_df = groups.scan(
        groups.slice(df) if sliced else df,
        running={"so_far": value},
        overall={"total": value},
        previous={"before": value},
        following={"after": value},
    )
    assert_rows_equal(
        result_df.select(*df.columns, "so_far", "total", "before", "after"), expected
    )


def test_only_skewed_groups_are_sliced(cluster_like):
    df = cluster_like.range(90_000).selectExpr("id", "IF(id < 30000, 0, id) AS hot")
    assert not has_hot_key(probe(df), ["id"])

    sliced_df = OrderedGroups(["hot"], ["id"]).spread(df)
    assert max(size for _, size in rows_of(sliced_df.groupBy(SLICE).count())) < 20_000


def test_row_numbers_are_consecutive_across_partitions(cluster_like):
    numbered_df = number_rows(cluster_like.range(1000), [F.desc("id")], "place")
    assert_rows_equal(numbered_df, [(i, 1000 - i) for i in range(1000)])


@pytest.mark.parametrize("hot", [False, True])
def test_flags_only_first_eligible_row_per_key(cluster_like, hot):
    rng = random.Random(2)
    rows = [(rng.choice([0, None, i % 40]), i, rng.random() < 0.6) for i in range(400)]
    first_by_key = {key: i for key, i, is_eligible in reversed(rows) if is_eligible}
    df = local_table(
        cluster_like, rng.sample(rows, 400), "key int, no int, first boolean"
    )
    expected = [(key, i, first_by_key.get(key) == i) for key, i, _ in rows]
    assert_rows_equal(flag_first(df, ["key"], ["no"], hot), expected)


def test_quantiles_are_exact_with_ties(cluster_like):
    values = sorted([7] * 150 + random.Random(3).choices(range(100), k=253))
    df = local_table(cluster_like, [(value,) for value in values], "value int")
    quantiles = exact_quantiles(df, {"size": F.col("value")}, parts=5)
    assert quantiles == {
        "size": [values[-(-len(values) * part // 5) - 1] for part in range(1, 5)]
    }


@pytest.mark.parametrize("limit", [joins.MAX_BROADCAST_KEYS, 1])
def test_changed_keys_are_broadcast_only_within_threshold(
    cluster_like, monkeypatch, limit, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    keys_df = local_table(cluster_like, [(3,), (3,), (None,), (8,), (50,)], "id bigint")
    changed_keys = joins.ChangedKeys(keys_df, "id")
    df = cluster_like.range(10)
    changed_keys.rows_of(df).explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit > 1)
    assert_rows_equal(changed_keys.rows_of(df), [(3,), (8,)])
    candidates, unmatched = map(rows_of, changed_keys.split(df))
    assert (
        sorted(candidates + unmatched) == rows_of(df)
        and {(3,), (8,)} <= set(candidates)
        and (2,) in unmatched
    )


def build_edge_case_hierarchy() -> dict[int, int | None]:
    """Build a node-to-parent mapping that covers hierarchy edge cases.

    Includes a 70-node chain, a missing parent, cycles of length 1, 2, 8 and 13, and random
    subtrees attached to them.
    """
    rng = random.Random(4)
    parents = {node: node - 1 for node in range(1, 70)} | {0: None, 70: 999}
    for size in (1, 2, 8, 13):
        start = len(parents)
        parents |= {
            start + offset: start + (offset + 1) % size for offset in range(size)
        }
    parents |= {node: rng.randrange(node) for node in range(len(parents), 200)}
    ids = dict(enumerate(rng.sample(range(200), 200)))
    return {ids[node]: ids.get(parent, parent) for node, parent in parents.items()}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_finds_roots_at_any_depth(spark):
    parents = build_edge_case_hierarchy()
    expected = []
    for node in parents:
        *descendants, root = get_ancestor_path(parents, node)
        if parents[root] in parents:
            expected.append((node, None, None, None))
        else:
            expected.append((node, root, len(descendants), parents[root] is not None))
    nodes_df = local_table(spark, parents.items(), "node bigint, parent bigint")
    assert_rows_equal(find_roots(nodes_df), expected)


def test_subtree_totals_count_each_node_once_even_with_cycles(spark):
    parents = build_edge_case_hierarchy()
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(get_ancestor_path(parents, node), node + 1))
    nodes_df = local_table(spark, parents.items(), "node bigint, parent bigint")
    weighted_df = nodes_df.withColumn("weight", F.col("node") + 1)
    assert_rows_equal(subtree_totals(weighted_df, ["weight"]), totals.items())


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    nodes = random.Random(5).sample(range(1000), 400)
    chain = nodes[:60]
    star = nodes[60:398]
    pair = nodes[398:]
    node_values = [
        (node, i + offset) for i, node in enumerate(chain) for offset in (0, 1)
    ]
    node_values += (
        [(node, -1) for node in star] + [(node, -2) for node in pair] + [(1000, -3)]
    )

    edges_df = link_by_shared_value(
        local_table(spark, node_values, "node int, value int"), ["value"]
    )

    assert edges_df.count() == 59 + 337 + 1
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert_rows_equal(connected_components(edges_df), expected)


@pytest.mark.parametrize("min_support, block_size", [(4, 100), (4, 5), (1, 5)])
def test_frequent_itemsets_are_exact_with_and_without_large_baskets(
    spark, min_support, block_size
):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(16), rng.choice([1, 2, 3, 4, 4, 9, 14])) for _ in range(40)
    ]
    counts = defaultdict(Counter)
    for basket in baskets:
        for size in (1, 2, 3):
            counts[size].update(combinations(sorted(basket), size))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = local_table(spark, rows, "basket int, item int")

    itemset_dfs = find_frequent_itemsets(basket_items_df, min_support, 3, block_size)

    for size, itemsets_df in enumerate(itemset_dfs, start=1):
        expected = [
            (*items, n) for items, n in counts[size].items() if n >= min_support
        ]
        assert expected
        assert_rows_equal(itemsets_df, expected)
