"""Test that task count scales with data volume while task size stays bounded."""

from __future__ import annotations

from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import write_tables
from tests.support.tasks import tasks_per_stage
from tillbook.operators import itemsets, sizing
from tillbook.plans import baskets
from tillbook.sources.scratch import materialize, temporaries
from tillbook.sources.tables import local_table

ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def write_uniform_orders(data_dir, num_orders: int, num_products: int) -> str:
    lines = [
        (order, product, product)
        for order in range(num_orders)
        for product in range(num_products)
    ]
    return write_tables(data_dir, order_items=lines)


def max_rows_written_per_task(output_dir: str) -> int:
    files = Path(urlparse(output_dir).path).rglob("part-*")
    return max(pq.read_metadata(file).num_rows for file in files)


def test_session_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), sizing.bounded_tasks(
        spark, 999 * ROWS_PER_TASK
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "999"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_task_count_scales_with_pair_count_not_line_count(spark, tmp_path):
    expected = [
        (*pair, 10, 10, 10, 1.0, 1.0, 1.0) for pair in combinations(range(50), 2)
    ]
    with tasks_per_stage(spark) as task_counts:
        pairs_df = baskets.products_bought_together(
            spark, write_uniform_orders(tmp_path, 10, 50)
        )
    assert_rows_equal(pairs_df, expected)
    assert max(task_counts) >= 10 * len(expected) / ROWS_PER_TASK


def test_task_count_scales_with_candidates_per_itemset_size(spark, tmp_path):
    expected = [
        (*products, *[None] * (4 - size), size, 10)
        for size in (2, 3, 4)
        for products in combinations(range(14), size)
    ]
    with tasks_per_stage(spark) as task_counts:
        itemsets_df = baskets.frequent_product_sets(
            spark, write_uniform_orders(tmp_path, 10, 14)
        )
    assert_rows_equal(itemsets_df, expected)
    assert (
        max(task_counts) >= 10 * len(list(combinations(range(14), 4))) / ROWS_PER_TASK
    )


def test_skewed_product_in_every_basket_is_spread_across_tasks(cluster_like):
    rows = [(basket, item) for basket in range(4000) for item in (0, 1 + basket % 400)]
    basket_items_df = local_table(cluster_like, rows, "basket int, item int")
    with temporaries(cluster_like) as scratch_dir:
        _, pairs_df = itemsets.find_frequent_itemsets(basket_items_df, 10, 2)
        assert_rows_equal(pairs_df, [(0, item, 10) for item in range(1, 401)])
        assert max_rows_written_per_task(scratch_dir) <= 2 * ROWS_PER_TASK


def test_task_size_stays_bounded_when_baskets_are_small_enough_to_broadcast(spark):
    rows = [(basket, item) for basket in range(200) for item in range(12)]
    basket_items_df = materialize(local_table(spark, rows, "basket int, item int"))
    with temporaries(spark) as scratch_dir:
        *_, triples_df = itemsets.find_frequent_itemsets(basket_items_df, 10, 3)
        assert_rows_equal(
            triples_df, [(*items, 200) for items in combinations(range(12), 3)]
        )
        assert max_rows_written_per_task(scratch_dir) <= 2 * ROWS_PER_TASK


def test_popular_product_does_not_cause_candidate_explosion(spark, monkeypatch):
    rows_per_size = []

    def spy_bounded_tasks(session, row_count):
        rows_per_size.append(row_count)
        return sizing.bounded_tasks(session, row_count)

    monkeypatch.setattr(itemsets, "bounded_tasks", spy_bounded_tasks)
    # Baskets are the rows and columns of a grid: each product co-occurs twice with product -1
    # and at most once with any other product.
    rows = [
        (basket, item) for item in range(100) for basket in (item // 10, 10 + item % 10)
    ]
    rows += [(basket, -1) for basket in range(20)]
    basket_items_df = local_table(spark, rows, "basket int, item int")

    _, pairs_df, triples_df = itemsets.find_frequent_itemsets(basket_items_df, 2, 3)

    assert_rows_equal(pairs_df, [(-1, item, 2) for item in range(100)])
    assert_rows_equal(triples_df, [])
    assert rows_per_size[-1] <= len(rows)
