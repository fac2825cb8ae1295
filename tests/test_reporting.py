from __future__ import annotations

import csv
from decimal import Decimal
from fractions import Fraction
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support.compare import assert_rows_equal, rows_of
from tests.support.tables import read_rows, write_tables
from tillbook.reporting import catalogue, reports
from tillbook.reporting.display import preview
from tillbook.reporting.runner import UnknownQueryNumberError
from tillbook.reporting.script import read_script, run_sql_script
from tillbook.reporting.script_file import EmptyScriptError, parse_blocks
from tillbook.sources.tables import Tables

SCRIPT = """
Anything before the first heading is ignored.

-- 1. Число заказов
-- A comment, and a version 2.5 that is no heading
SELECT count(*) AS n, count(*) AS n FROM orders;

-- 2. A mistake
SELECT nothing FROM nowhere;

-- 3. Only a comment
-- SELECT 1;

-- 9. A view for later
CREATE TEMPORARY VIEW cheap AS SELECT * FROM products WHERE list_price < 1;  -- a remark

-- 9. Ordered by a column that is not shown
SELECT product_name, ';' AS mark FROM cheap ORDER BY product_id

-- 9. A failure while running
SELECT 1 / (store_id - store_id) FROM stores;

-- 9. An attempt to change a table
INSERT INTO brands VALUES (99, 'New');
"""


def desc_nulls_first_key(value):
    return value is not None, -(value or 0)


def asc_nulls_last_key(value):
    return value is None, value or ""


@pytest.mark.parametrize(
    "report, order",
    [
        (reports.first_customers, lambda row: row[0]),
        (reports.orders_by_city, lambda row: desc_nulls_first_key(row[1])),
        (reports.avg_price_by_category, lambda row: desc_nulls_first_key(row[1])),
        (reports.price_range_by_brand, lambda row: asc_nulls_last_key(row[0])),
        (reports.sales_by_store, lambda row: desc_nulls_first_key(row[1])),
        (reports.units_by_category, lambda row: desc_nulls_first_key(row[1])),
        (reports.avg_discount_by_product, lambda row: desc_nulls_first_key(row[1])),
        (reports.staff_activity_by_store, lambda row: desc_nulls_first_key(row[1])),
        (reports.spend_by_customer, lambda row: desc_nulls_first_key(row[1])),
        (
            reports.stock_listing,
            lambda row: (asc_nulls_last_key(row[0]), asc_nulls_last_key(row[1])),
        ),
    ],
)
def test_reports_follow_documented_sort_order(cluster_like, odd_tables, report, order):
    rows = report(cluster_like, odd_tables).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)


def test_gross_ignores_discounts_and_net_skips_null_discounts(spark, tmp_path):
    price = Decimal("10.00")
    discount = Decimal("0.50")
    data_dir = write_tables(
        tmp_path,
        stores=[(1, "Twin"), (2, "Twin")],
        customers=[(1, "Al", "Ash"), (2, "Al", "Ash"), (3, "Bo", None)],
        store_orders=[
            {"order_id": i, "customer_id": i, "store_id": min(i, 2)} for i in (1, 2, 3)
        ],
        order_items=[
            (1, 1, 1, 3, price, discount),
            (2, 1, 1, -1, price, discount),
            (3, 1, 1, 5, price, None),
        ],
    )
    assert rows_of(reports.sales_by_store(spark, data_dir)) == [("Twin", 70)]
    spend = rows_of(reports.spend_by_customer(spark, data_dir))
    assert spend == [(None, None), ("Al Ash", 15), ("Al Ash", -5)]


def test_avg_price_is_exact_mean_rounded_to_nearest_double(spark, tmp_path):
    prices = [Decimal(37 * i**3 % 99991) / 100 for i in range(700)]
    data_dir = write_tables(
        tmp_path,
        categories=[(i, f"{i}") for i in range(100)],
        products=[
            (i, "Any", None, i % 100, None, price) for i, price in enumerate(prices)
        ],
    )
    expected = {f"{i}": float(Fraction(sum(prices[i::100])) / 7) for i in range(100)}
    assert dict(rows_of(reports.avg_price_by_category(spark, data_dir))) == expected


def test_collation_sorts_accented_and_mixed_case_names_alphabetically(spark, tmp_path):
    names = [" z", "a", "A", "á", "a b", "ab", "b", "B"]
    data_dir = write_tables(
        tmp_path,
        stores=[(1, "Only")],
        products=[(-i, name) for i, name in enumerate(names)],
        stocks=[(1, -i, 0) for i in range(len(names))],
    )
    listing_df = reports.stock_listing_collated(spark, data_dir)
    assert_rows_equal(
        listing_df.select("position", "product_name"), enumerate(names, start=1)
    )


def test_stores_with_collation_equal_names_sort_together(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stores=[(1, None), (2, "\u00e9"), (3, "e\u0301"), (4, "E")],
        products=[(1, "b"), (2, "A")],
        stocks=[
            (store_id, product_id) for store_id in range(1, 5) for product_id in (1, 2)
        ],
    )
    listing_df = reports.stock_listing_collated(spark, data_dir).orderBy("position")
    expected = [(4, 2), (4, 1), (2, 2), (3, 2), (2, 1), (3, 1), (1, 2), (1, 1)]
    assert rows_of(listing_df.select("store_id", "product_id")) == expected


def test_failed_report_does_not_stop_remaining_reports(spark, tmp_path):
    data_dir = write_tables(tmp_path, customers=[(1,)])
    # Write a deliberately corrupt Parquet file to make one report fail.
    (tmp_path / "brands.parquet" / "damaged.parquet").write_bytes(b"not Parquet")
    write_tables(tmp_path, products=[(1, "Bell", 1)])
    outputs = []

    outcomes = catalogue.run_reports(
        spark, data_dir, [4, 1], show=outputs.append
    ).collect()

    assert [(row.report_no, row.status, row.row_count) for row in outcomes] == [
        (4, "failed", None),
        (1, "ok", 1),
    ]
    assert "damaged.parquet" in outcomes[0].error
    assert outputs[0].startswith("4. Price range per brand\nFailed:")


def test_unknown_report_number_raises_before_any_report_runs(spark, odd_tables):
    outputs = []
    with pytest.raises(UnknownQueryNumberError, match="11"):
        catalogue.run_reports(spark, odd_tables, [1, 11], show=outputs.append)
    assert not outputs


def test_preview_truncates_text_and_shows_row_count(spark):
    df = spark.range(25).selectExpr(
        "repeat('é', 30 + int(id)) AS text", "nullif(id, 0) AS no"
    )
    lines = str(preview(df)).splitlines()
    assert lines[2].split() == ["é" * 30, "NULL"]
    assert lines[3].split() == ["é" * 27 + "...", "1"]
    assert lines[22:] == ["(first 20 of 25 rows)"]
    assert str(preview(df.limit(20))).endswith("\n(20 rows)")
    assert str(preview(df.limit(0))) == "(no rows)"


def test_export_preserves_values_and_replaces_previous_export(
    spark, odd_tables, tmp_path, target
):
    texts = [
        None,
        "",
        " a ",
        'say "hi", ok',
        "a\nb",
        "a\r\nb\r",
        "\\",
        '\\"',
        "#\x00\ufeff",
        '""',
    ]
    customers = [(i, *[text] * 7, "00701") for i, text in enumerate(texts)]
    orders = [(i, customer_id) for i, customer_id in enumerate([*range(10), 3, 3, 0])]
    data_dir = write_tables(tmp_path / "shop", customers=customers, store_orders=orders)
    catalogue.export_reports_csv(spark, odd_tables, target)

    exported_df = catalogue.export_reports_csv(spark, data_dir, target)

    assert_rows_equal(
        exported_df.filter("customer_id IS NOT NULL").select(exported_df.columns[1:10]),
        customers,
    )
    cities_df = exported_df.filter("export_name = 'orders_by_city'").select("city")
    assert_rows_equal(cities_df, [(text,) for text in texts])
    folder = Path(urlparse(Tables(spark, target).folder).path)
    (part_file,) = folder.glob("orders_by_city.csv/part-*")
    with part_file.open(newline="", encoding="utf-8") as file:
        first_rows = list(csv.reader(file))[:3]
    assert first_rows == [["city", "order_count"], ['say "hi", ok', "3"], ["", "2"]]


@pytest.fixture
def script(tmp_path) -> str:
    (tmp_path / "checks.sql").write_text(SCRIPT, encoding="utf-8")
    return str(tmp_path / "checks.sql")


def test_statements_are_numbered_by_position(script):
    statements = read_script(script)
    assert [statement.number for statement in statements] == [1, 2, 4, 5, 6, 7]
    assert statements[0].description == "Число заказов"


def test_script_continues_after_errors_without_side_effects(spark, odd_tables, script):
    brands = read_rows(odd_tables, "brands")
    products = read_rows(odd_tables, "products")
    cheap_count = sum(
        row["list_price"] is not None and row["list_price"] < 1 for row in products
    )

    outcomes_df = run_sql_script(spark, odd_tables, script)

    assert rows_of(outcomes_df.select("statement_no", "status", "row_count")) == [
        (1, "ok", 1),
        (2, "failed", None),
        (4, "ok", 0),
        (5, "ok", cheap_count),
        (6, "failed", None),
        (7, "failed", None),
    ]
    assert "DIVIDE_BY_ZERO" in outcomes_df.collect()[4].error
    assert read_rows(odd_tables, "brands") == brands
    assert not spark.catalog.listTables()


def test_script_runs_only_selected_statement(spark, odd_tables, script):
    outputs = []
    run_sql_script(spark, odd_tables, script, numbers=[1], show=outputs.append)
    (text,) = outputs
    assert str(len(read_rows(odd_tables, "store_orders"))) in text


def test_bundled_script_succeeds(spark, odd_tables):
    assert {row.status for row in run_sql_script(spark, odd_tables).collect()} == {"ok"}


def test_error_on_last_row_marks_statement_as_failed(spark, tmp_path):
    data_dir = write_tables(tmp_path, store_orders=zip(range(1, 5_001)))
    sql = "SELECT order_id, 1 / (order_id - 5000) FROM orders"
    (tmp_path / "late.sql").write_text(f"-- 1. Late\n{sql}")
    (outcome,) = run_sql_script(spark, data_dir, str(tmp_path / "late.sql")).collect()
    assert outcome.status == "failed" and "DIVIDE_BY_ZERO" in outcome.error


def test_preview_computes_each_row_once_and_preserves_sort_order(cluster_like):
    row_counter = cluster_like.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = cluster_like.range(5_000).mapInArrow(count_rows, "id long").distinct()
    result = preview(df.orderBy("id", ascending=False))
    assert result.rows == [[str(4_999 - i)] for i in range(20)]
    assert result.total_rows == row_counter.value == 5_000


def test_multi_statement_blocks_are_executed_and_displayed(spark, odd_tables, tmp_path):
    valid_sql = "CREATE TEMP VIEW v AS SELECT ';' /* ; */; -- it's ; here\nSELECT * FROM v, range(3);"
    (tmp_path / "two.sql").write_text(
        f"-- 1. Sound\n{valid_sql}\n-- 2. Not\nSELECT 1 / 0; SELECT 2"
    )
    outputs = []
    outcomes_df = run_sql_script(
        spark, odd_tables, str(tmp_path / "two.sql"), show=outputs.append
    )
    assert rows_of(outcomes_df.select("status", "row_count")) == [
        ("ok", 3),
        ("failed", None),
    ]
    assert valid_sql in outputs[0] and "SELECT 1 / 0; SELECT 2\nFailed:" in outputs[1]


@pytest.mark.parametrize("text", ["", "SELECT 1;", "-- 1. Nothing\n/* SELECT 1 */ ;"])
def test_script_without_statements_raises(text):
    with pytest.raises(EmptyScriptError):
        parse_blocks(text)
