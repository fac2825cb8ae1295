"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support.compare import rows_of, run_sql
from tests.support.tables import write_tables
from tillbook.plans import estimates
from tillbook.sources.tables import Tables


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    """Write tables whose customer and product cardinality is too high for sketches to be exact."""
    rng, order_ids = random.Random(1), range(240_000)
    product_ids = [i if i % 3 else int(rng.paretovariate(0.5)) for i in order_ids]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        stores=[(0,), (1,), (2,)],
        store_orders=[
            (i, rng.randrange(150_000), 4, date(2023, 1 + i % 2, 9), None, None, i % 3)
            for i in order_ids
        ],
        order_items=[
            (i, 1, product_ids[i], rng.randrange(9**6), Decimal(1), 0)
            for i in order_ids
        ],
    )


@pytest.fixture(
    params=["odd_tables", "sample_tables", "crowded_tables", "empty_tables"]
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_customers(spark, data_dir):
    sql = """
        SELECT store_id, date_trunc('month', order_date)::DATE AS month,
               count(*), count(DISTINCT customer_id)
        FROM store_orders WHERE customer_id NOTNULL AND store_id NOTNULL AND order_date NOTNULL
        GROUP BY CUBE (store_id, month) HAVING count(*) > 0"""
    exact = {row[:2]: row[2:] for row in rows_of(run_sql(data_dir, sql))}
    actual = rows_of(estimates.approx_distinct_customers(spark, data_dir))
    assert len(actual) == len(exact)
    for store_id, month, order_count, estimate in actual:
        exact_order_count, exact_customer_count = exact[store_id, month]
        assert order_count == exact_order_count
        assert estimate == pytest.approx(exact_customer_count, rel=0.05, abs=2)


def test_saved_sketches_can_be_merged_for_a_subset_of_stores(spark, odd_tables, target):
    estimates.approx_distinct_customers(spark, odd_tables, target)
    sketches_df = Tables(spark, target)["customer_sketches"].filter(
        "store_id IN (2, 3)"
    )
    totals_df = estimates.combine_customer_sketches(sketches_df)
    ((exact,),) = rows_of(
        run_sql(
            odd_tables,
            """SELECT count(DISTINCT customer_id) FROM store_orders
               WHERE store_id IN (2, 3) AND order_date NOTNULL""",
        )
    )
    assert (
        totals_df.filter("store_id IS NULL AND month IS NULL").first().customers
        == exact
    )


def test_order_value_quantiles(spark, data_dir):
    sql = """
        SELECT store_id, list(net ORDER BY net)
        FROM (SELECT order_id, sum(quantity * list_price * (1 - discount)::DECIMAL(20,2)) AS net
              FROM order_items GROUP BY ALL HAVING net NOTNULL)
        JOIN store_orders USING (order_id) JOIN stores USING (store_id) GROUP BY ALL"""
    exact = dict(rows_of(run_sql(data_dir, sql)))
    actual = rows_of(estimates.approx_order_value_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(exact)
    for store_id, percentile, order_count, value in actual:
        lower_rank = bisect_left(exact[store_id], value)
        upper_rank = bisect_right(exact[store_id], value)
        assert order_count == len(exact[store_id]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.005) * order_count + 1
        assert upper_rank >= (percentile / 100 - 0.005) * order_count - 1


def test_best_sellers(spark, data_dir):
    sql = "SELECT product_id, count(*) FROM order_items WHERE product_id NOTNULL GROUP BY ALL"
    exact = dict(rows_of(run_sql(data_dir, sql)))
    total = sum(exact.values())
    actual = rows_of(estimates.approx_best_sellers(spark, data_dir))
    assert {row[0] for row in actual} >= {
        key for key, n in exact.items() if n > total / 10_000
    }
    for product_id, line_count, total_lines in actual:
        assert total_lines == total and exact[product_id] >= total / 20_000
        assert abs(line_count - exact[product_id]) <= total / 20_000


def test_store_overlap(spark, data_dir):
    sql = """
        SELECT store_id, list(DISTINCT customer_id) FROM store_orders JOIN stores USING (store_id)
        WHERE customer_id NOTNULL GROUP BY ALL"""
    exact = {
        store_id: set(customers)
        for store_id, customers in rows_of(run_sql(data_dir, sql))
    }
    actual = sorted(rows_of(estimates.approx_store_customer_overlap(spark, data_dir)))
    assert [row[:2] for row in actual] == list(combinations(sorted(exact), 2))
    for store_a, store_b, approx_union, approx_intersection in actual:
        union = len(exact[store_a] | exact[store_b])
        intersection = len(exact[store_a] & exact[store_b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=max(0.04 * union, 2)
        )
        assert 0 <= approx_intersection <= approx_union
