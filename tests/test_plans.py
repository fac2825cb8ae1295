"""Test the physical plan properties that jobs need in order to scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support.files import file_lines
from tests.support.plans import get_query_plan
from tests.support.tables import write_tables
from tillbook.jobs import discover_jobs
from tillbook.loading import rules
from tillbook.operators.keyed import latest_change_per_key, upsert
from tillbook.plans import fulfilment, inventory, pricing, sales
from tillbook.reporting import reports
from tillbook.schema import LOAD_ORDER, ORDER_ITEMS, STORE_ORDERS
from tillbook.session import child_session
from tillbook.sources.delivery import open_delivery
from tillbook.sources.tables import Tables

ANALYTICS_JOBS = discover_jobs(reports, sales, pricing, inventory, fulfilment)

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def planner(cluster_like):
    """Return a session with AQE disabled, so physical plans are final before execution."""
    return child_session(cluster_like, {"spark.sql.adaptive.enabled": "false"})


@pytest.mark.parametrize("name", ANALYTICS_JOBS)
def test_analytics_jobs_use_equi_joins_and_no_python_udfs(planner, odd_tables, name):
    plan = get_query_plan(ANALYTICS_JOBS[name](planner, odd_tables))
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_first_customers_avoids_global_sort(planner, odd_tables):
    plan = get_query_plan(reports.first_customers(planner, odd_tables))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_report_prunes_unused_columns(planner, odd_tables):
    plan = get_query_plan(reports.sales_by_store(planner, odd_tables), "formatted")
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "order_id:bigint,quantity:int,list_price:decimal(10,2)",
        "order_id:bigint,store_id:bigint",
        "store_id:bigint,store_name:string",
    }


def test_date_filter_is_pushed_down(planner, odd_tables):
    plan = get_query_plan(sales.daily_sales_trend(planner, odd_tables), "formatted")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(order_date,2023-12-31\)", plan)


def test_changes_are_partially_deduplicated_before_shuffle(planner, odd_tables):
    plan = get_query_plan(
        latest_change_per_key(Tables(planner, odd_tables)["order_feed"], ["order_id"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_upsert_does_not_shuffle_unmatched_target_rows(planner, odd_tables):
    tables = Tables(planner, odd_tables)
    plan = get_query_plan(
        upsert(tables["store_orders"], tables["order_feed"], STORE_ORDERS)
    )
    unmatched_plan = plan.rpartition("\n+- ")[2]
    assert "LeftAnti" in unmatched_plan and "hashpartitioning" not in unmatched_plan


def test_duplicate_check_reuses_foreign_key_check_shuffle(planner, odd_tables):
    records_df = rules.validate_cells(open_delivery(planner, odd_tables), ORDER_ITEMS)
    fk_checked_df = rules.check_references(
        records_df, ORDER_ITEMS, Tables(planner, odd_tables).keys
    )
    flagged_df = rules.flag_duplicate_keys(fk_checked_df, ORDER_ITEMS, hot=False)
    assert get_query_plan(flagged_df).count("Exchange") == get_query_plan(
        fk_checked_df
    ).count("Exchange")


def test_cell_validation_splits_lines_once_and_stays_within_jit_limit(
    planner, odd_tables
):
    delivery = open_delivery(planner, odd_tables)
    for table in LOAD_ORDER:
        records_df = rules.validate_cells(delivery, table)
        assert get_query_plan(records_df).count("split(") == 1
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(records_df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("max_broadcast_files", [0, 10])
def test_large_file_does_not_skew_partitions_without_aqe(
    planner, tmp_path, monkeypatch, max_broadcast_files
):
    monkeypatch.setattr(
        "tillbook.sources.delivery.MAX_BROADCAST_FILES", max_broadcast_files
    )
    data_dir = write_tables(
        tmp_path, csv_lines=file_lines(1, "brands", "brand_id", *["1"] * 60_000)
    )
    records_df = open_delivery(
        planner, Tables(planner, data_dir)["csv_lines"].repartition(8)
    ).records()
    partition_counts_df = (
        records_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000
