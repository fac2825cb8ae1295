from __future__ import annotations
from datetime import date
from decimal import Decimal

import pytest

from tests.support import plain_load
from tests.support.chain import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.support.files import generate_dirty_csv_lines
from tests.support.tables import add_file, read_rows, write_tables
from tillbook.merging import feeds, files, store_totals
from tillbook.merging.store_totals_sql import REFRESH_SALES_BY_STORE
from tillbook.plans.sales_fact import (
    build_sales_fact,
    read_sales_fact,
    rebuild_sales_month,
)
from tillbook.schema import LOAD_ORDER, PRODUCTS, Table
from tillbook.sources.tables import Tables


@pytest.fixture(params=["odd_tables", "sample_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_valid_source_records(
    data_dir: str, table: Table
) -> list[tuple[plain_load.File, plain_load.Record]]:
    records = plain_load.get_valid_file_records(
        plain_load.load_source_files(data_dir), table
    )
    return [(file, record) for file, record in records if not record.faults]


@pytest.mark.parametrize(
    "job, name",
    [
        (feeds.upsert_orders, "store_orders"),
        (feeds.upsert_order_items, "order_items"),
        (files.upsert_customers_from_files, "customers"),
    ],
)
def test_upsert_is_idempotent(spark, odd_tables, tmp_path, job, name):
    first_result = rows_of(job(spark, odd_tables))
    assert {row[-1] for row in first_result} == {"inserted", "updated", "unchanged"}
    merged = [row[:-1] for row in first_result]
    merged_dir = write_tables(
        tmp_path,
        **generate_edge_case_tables()
        | {name: merged, "csv_lines": generate_dirty_csv_lines()},
    )
    assert_rows_equal(job(spark, merged_dir), [(*row, "unchanged") for row in merged])


def test_in_place_upsert_replaces_only_the_target_table(spark, tmp_path):
    warehouse = write_tables(tmp_path, **generate_edge_case_tables())

    orders = rows_of(
        feeds.upsert_orders(spark, warehouse, target=warehouse).drop("action")
    )
    first_release = Tables(spark, warehouse).folder
    items = rows_of(
        feeds.upsert_order_items(spark, warehouse, target=warehouse).drop("action")
    )

    for folder, expected_items in [
        (warehouse, items),
        (first_release, generate_edge_case_tables()["order_items"]),
    ]:
        assert_rows_equal(Tables(spark, folder)["order_items"], expected_items)
        assert_rows_equal(Tables(spark, folder)["store_orders"], orders)
        assert_rows_equal(
            Tables(spark, folder)["stocks"], generate_edge_case_tables()["stocks"]
        )


def test_quarantined_changes_are_written_once_with_reason(spark, odd_tables, target):
    tables = generate_edge_case_tables()
    order_ids = {row[0] for row in tables["store_orders"]} | {
        row[3] for row in tables["order_feed"]
    }
    product_ids = {row[0] for row in tables["products"]} | {None}
    expected = {
        (change_id, "unknown_product" if order_id in order_ids else "unknown_order")
        for change_id, _, _, order_id, _, product_id, *_ in tables["order_item_feed"]
        if order_id not in order_ids or product_id not in product_ids
    }
    feeds.upsert_order_items(spark, odd_tables, target)
    assert_rows_equal(
        Tables(spark, target)["held_back_changes"].select("change_id", "reason"),
        expected,
    )


def test_product_diff_reports_added_removed_and_changed_products(spark, data_dir):
    existing = {row["product_id"]: row for row in read_rows(data_dir, "products")}
    incoming = {
        r.values["product_id"]: r.values
        for _, r in reversed(get_valid_source_records(data_dir, PRODUCTS))
    }
    expected = []
    for key in existing.keys() | incoming.keys():
        before, after = existing.get(key, {}), incoming.get(key, {})
        prices = before.get("list_price"), after.get("list_price")
        if not (before and after):
            expected.append((key, "new" if after else "gone", None, *prices))
        elif changed_columns := [
            name for name in before if before[name] != after[name]
        ]:
            expected.append((key, "changed", ",".join(changed_columns), *prices))
    assert_rows_equal(files.diff_product_files(spark, data_dir), expected)


def test_store_totals_refresh_is_idempotent(spark, odd_tables, target):
    store_totals.refresh_sales_by_store(spark, odd_tables, target)
    initial_dir = Tables(spark, target).folder_of("store_totals")

    rerun_df = store_totals.refresh_sales_by_store(spark, odd_tables, target)

    assert_matches_sql(rerun_df, odd_tables, REFRESH_SALES_BY_STORE)
    assert Tables(spark, target).folder_of("store_totals") == initial_dir


def test_store_totals_are_recomputed_when_source_tables_change(spark, tmp_path, target):
    order = {"order_id": 1, "store_id": 1}
    source_dir = write_tables(tmp_path / "shop", stores=[(1,)], store_orders=[order])
    assert rows_of(store_totals.refresh_sales_by_store(spark, source_dir, target)) == [
        (1, 0, 0, 0)
    ]

    add_file(source_dir, "order_items", [(1, 1, None, 2, Decimal(4))])
    assert rows_of(store_totals.refresh_sales_by_store(spark, source_dir, target)) == [
        (1, 8, 8, 0)
    ]


def test_rebuild_sales_month_overwrites_only_that_partition(spark, tmp_path):
    def write_source_tables(quantity: int) -> str:
        order_dates = [date(2023, 1, 31), date(2023, 2, 1), date(2023, 2, 28), None]
        return write_tables(
            tmp_path / str(quantity),
            store_orders=[
                (i, None, None, order_date) for i, order_date in enumerate(order_dates)
            ],
            order_items=[(i, 1, None, quantity, Decimal(2)) for i in range(5)],
        )

    target = str(tmp_path / "sales [2023]")
    build_sales_fact(spark, write_source_tables(1), target)
    rebuild_sales_month(spark, write_source_tables(7), target, date(2023, 2, 14))
    quantities_df = read_sales_fact(spark, target).select("order_id", "quantity")
    assert_rows_equal(quantities_df, enumerate([1, 7, 7, 1, 1]))

    build_sales_fact(spark, write_source_tables(3), target)
    assert_rows_equal(read_sales_fact(spark, target).select("quantity"), [(3,)] * 5)
