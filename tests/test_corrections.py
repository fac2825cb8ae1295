"""Check that each block of a correction script is applied atomically."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support.compare import assert_rows_equal, rows_of
from tests.support.tables import read_rows, write_tables
from tillbook.merging.corrections import apply_correction_script
from tillbook.merging.edits import StagedTables, ConstraintViolation
from tillbook.session import child_session
from tillbook.sources.tables import Tables

TEN, HALF = Decimal(10), Decimal("0.5")


@pytest.fixture
def shop(tmp_path) -> str:
    return write_tables(
        tmp_path / "shop",
        brands=[(1, "Ash")],
        products=[(1, "Bell", 1, None, None, Decimal(4)), (2, "Lamp", 99)],
        customers=[(1,), (2,), (3,)],
        store_orders=[(1, 1, 3), (2, 2, 4), (3, None, 4)],
        order_items=[
            (1, 1, 1, 1, TEN, HALF),
            (2, 1, 1, 3, None, HALF),
            (2, 2, 2, 1, None, HALF),
            (2, 3, 1, 1, TEN, None),
        ],
    )


def test_default_script_rolls_back_only_first_block(spark, shop, target):
    original_items = read_rows(shop, "order_items")
    messages = []

    outcomes = apply_correction_script(spark, shop, target, show=messages.append)

    assert rows_of(outcomes) == [
        (1, "failed", None, 3, 3, 4, 5),
        (2, "ok", 1, 3, 2, 3, 0),
        (3, "ok", 2, 1, 2, 3, 0),
        (4, "ok", 1, 1, 2, 3, 6),
    ]
    assert (
        "UPDATE order_items" in messages[0] and "order_items still names" in messages[0]
    )
    prices_df = Tables(spark, target)["order_items"].select(
        "item_id", "list_price", "discount"
    )
    assert_rows_equal(prices_df, [(1, 4, HALF), (2, None, HALF), (3, TEN, None)])
    assert read_rows(shop, "order_items") == original_items


def test_statements_read_earlier_writes_and_ignore_existing_violations(spark, shop):
    staged_tables = StagedTables(Tables(child_session(spark), shop))
    statements = [
        "insert into brands (brand_name, brand_id) values ('Elm, WHERE;', 2) -- a remark",
        """/* first */ UPDATE products SET brand_id = brand_id, -- unchanged
           product_name = concat(
               product_name, ', ', (SELECT max(brand_name) FROM brands WHERE true))""",
        "DELETE FROM orders WHERE orders.customer_id IS NULL",
    ]
    assert [staged_tables.apply(statement) for statement in statements] == [1, 2, 1]
    products_df = staged_tables.changed["products"].select("product_name", "brand_id")
    assert_rows_equal(
        products_df, [("Bell, Elm, WHERE;", 1), ("Lamp, Elm, WHERE;", 99)]
    )


@pytest.mark.parametrize(
    "statement, error, message",
    [
        ("UPDATE brands SET brand_name = NULL", ConstraintViolation, "required"),
        (
            "UPDATE customers SET zip_code = repeat('1', 11)",
            ConstraintViolation,
            "too long",
        ),
        ("UPDATE products SET brand_id = 99", ConstraintViolation, "no such row"),
        (
            "INSERT INTO customers (customer_id) VALUES (1)",
            ConstraintViolation,
            "repeated",
        ),
        (
            "INSERT INTO customers (customer_id) VALUES (7), (7)",
            ConstraintViolation,
            "repeated",
        ),
        ("INSERT INTO customers (city) SELECT 'Ely'", ConstraintViolation, "required"),
        ("DELETE FROM brands", ConstraintViolation, "still names"),
        ("UPDATE brands SET brand_id = 2", ValueError, "Expected SET"),
        ("DELETE FROM stocks WHEN false", ValueError, "Expected WHERE"),
        ("DROP TABLE brands", ValueError, "Expected UPDATE"),
    ],
)
def test_invalid_statement_leaves_tables_unchanged(
    spark, shop, statement, error, message
):
    staged_tables = StagedTables(Tables(child_session(spark), shop))
    with pytest.raises(error, match=message):
        staged_tables.apply(statement)
    assert not staged_tables.changed
