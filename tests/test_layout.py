"""Test that co-bucketed orders and order items give the same results with fewer shuffles."""

from __future__ import annotations

import os

import pytest

from tests.support.chain import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.support.plans import get_query_plan
from tests.support.tables import write_tables
from tillbook.loading.layout import bucket_order_tables
from tillbook.merging import feeds, feeds_sql
from tillbook.plans import sales, sales_sql
from tillbook.quality import integrity, integrity_sql
from tillbook.reporting import reports, reports_sql
from tillbook.reporting.script import run_sql_script
from tillbook.sources.releases import list_published_releases
from tillbook.sources.tables import Tables

SHUFFLE_BY_ORDER = "Exchange hashpartitioning(order_id"


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory) -> str:
    warehouse = write_tables(
        tmp_path_factory.mktemp("layout") / "Jo's [2023]", **generate_edge_case_tables()
    )
    bucket_order_tables(spark, warehouse, target=warehouse, buckets=5)
    return warehouse


@pytest.mark.parametrize("spelled", [os.path.abspath, os.path.relpath])
def test_all_rows_are_written_with_one_file_per_bucket(
    spark, odd_tables, target, spelled
):
    tables = generate_edge_case_tables()
    target = spelled(target)
    stats_df = bucket_order_tables(spark, odd_tables, target, buckets=3).drop(
        "largest_file_rows"
    )
    assert_rows_equal(
        stats_df,
        [(name, 3, 3, len(tables[name])) for name in ("store_orders", "order_items")],
    )
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.sales_by_store, reports_sql.SALES_BY_STORE),
        (reports.spend_by_customer, reports_sql.SPEND_BY_CUSTOMER),
        (sales.top_products_per_category, sales_sql.TOP_PRODUCTS_PER_CATEGORY),
        (integrity.order_consistency_checks, integrity_sql.ORDER_CONSISTENCY_CHECKS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_join_bucketed_tables_without_shuffle(
    cluster_like, bucketed, odd_tables, job, sql
):
    assert SHUFFLE_BY_ORDER in get_query_plan(job(cluster_like, odd_tables))
    assert SHUFFLE_BY_ORDER not in get_query_plan(job(cluster_like, bucketed))
    assert_matches_sql(job(cluster_like, bucketed), odd_tables, sql)


def test_scripts_read_bucketed_tables(spark, bucketed, odd_tables):
    assert rows_of(run_sql_script(spark, bucketed)) == rows_of(
        run_sql_script(spark, odd_tables)
    )


def test_upserting_order_items_invalidates_bucketing(
    cluster_like, tmp_path, odd_tables
):
    warehouse = write_tables(tmp_path, **generate_edge_case_tables())
    bucket_order_tables(cluster_like, warehouse, target=warehouse)

    merged_df = feeds.upsert_order_items(cluster_like, warehouse, target=warehouse)

    assert_matches_sql(merged_df, odd_tables, feeds_sql.UPSERT_ORDER_ITEMS)
    assert (
        get_query_plan(reports.sales_by_store(cluster_like, warehouse)).count(
            SHUFFLE_BY_ORDER
        )
        == 2
    )


def test_skewed_order_is_split_across_files(cluster_like, tmp_path):
    order_items = [(i if i % 3 else 0, i) for i in range(30_000)]
    warehouse = write_tables(tmp_path, store_orders=[(0,)], order_items=order_items)

    stats_df = bucket_order_tables(cluster_like, warehouse, target=warehouse, buckets=8)

    assert_rows_equal(stats_df.select("buckets", "rows"), [(8, 1), (8, 30_000)])
    assert max(row.largest_file_rows for row in stats_df.collect()) < 30_000 / 8
    assert Tables(cluster_like, warehouse).folder_of("order_items") != warehouse
    assert_rows_equal(Tables(cluster_like, warehouse).keys("order_items"), order_items)
    assert SHUFFLE_BY_ORDER in get_query_plan(
        reports.sales_by_store(cluster_like, warehouse)
    )


def test_empty_tables_can_be_bucketed(spark, tmp_path):
    warehouse = write_tables(tmp_path)
    bucket_order_tables(spark, warehouse, target=warehouse)
    assert list_published_releases(spark, warehouse)
    assert reports.sales_by_store(spark, warehouse).isEmpty()
