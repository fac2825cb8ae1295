"""Check that every job with an equivalent SQL query matches DuckDB's result for that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tillbook.merging import feeds, feeds_sql, store_totals, store_totals_sql
from tillbook.plans import (
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    fulfilment,
    fulfilment_sql,
    inventory,
    inventory_sql,
    pricing,
    pricing_sql,
    sales,
    sales_fact,
    sales_fact_sql,
    sales_sql,
    staff,
    staff_sql,
)
from tillbook.quality import integrity, integrity_sql
from tillbook.reporting import catalogue, catalogue_sql, reports, reports_sql
from tillbook.streaming import orders, orders_sql, stock, stock_sql
from tillbook.streaming import sales as live_sales
from tillbook.streaming import sales_sql as live_sales_sql

# Each SQL constant is named after its job, in uppercase.
SQL_BY_JOB = {
    getattr(job_module, name.lower()): sql
    for job_module, sql_module in [
        (reports, reports_sql),
        (catalogue, catalogue_sql),
        (integrity, integrity_sql),
        (feeds, feeds_sql),
        (store_totals, store_totals_sql),
        (sales_fact, sales_fact_sql),
        (sales, sales_sql),
        (staff, staff_sql),
        (fulfilment, fulfilment_sql),
        (pricing, pricing_sql),
        (inventory, inventory_sql),
        (customers, customers_sql),
        (baskets, baskets_sql),
        (orders, orders_sql),
        (live_sales, live_sales_sql),
        (stock, stock_sql),
    ]
    for name, sql in vars(sql_module).items()
    if isinstance(sql, str) and callable(getattr(job_module, name.lower(), None))
}
SESSION_BY_DATASET = {
    "odd_tables": "cluster_like",
    "lopsided_tables": "cluster_like",
    "extreme_tables": "spark",
    "sample_tables": "spark",
    "empty_tables": "spark",
}


@pytest.fixture(scope="module", params=SESSION_BY_DATASET)
def runs(request):
    """Yield the dataset directory and a future per selected job. Jobs run concurrently for speed."""
    data_dir = request.getfixturevalue(request.param)
    session = request.getfixturevalue(SESSION_BY_DATASET[request.param])
    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def run_job(job):
        return job(session, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield data_dir, {job: pool.submit(run_job, job) for job in selected_jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(runs, job):
    data_dir, futures = runs
    assert_matches_sql(futures[job].result(), data_dir, SQL_BY_JOB[job])
