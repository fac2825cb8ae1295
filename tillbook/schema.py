"""The retail chain's table schemas: columns, primary and foreign keys, and column constraints."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` names the referenced table."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. A foreign key column has the same name as its parent's primary key."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def required_columns(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.key
        ]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def id_column(self) -> str | None:
        """The first primary key column that is not a foreign key, or None if they all are."""
        foreign_keys = [field.name for field in self.references]
        return next((name for name in self.key if name not in foreign_keys), None)

    @property
    def spread_column(self) -> str:
        """The primary key column expected to have the highest cardinality.

        This is the last foreign key in the primary key, or its first column if it contains none.
        """
        foreign_keys = [
            field.name for field in self.references if field.name in self.key
        ]
        return foreign_keys[-1] if foreign_keys else self.key[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_PERSON_NAME = (Field("first_name", "string", 50), Field("last_name", "string", 50))
_PHONE = Field("phone", "string", 25)
_EMAIL = Field("email", "string", 100)
_ADDRESS = (
    Field("street", "string", 100),
    Field("city", "string", 50),
    Field("state", "string", 25),
    Field("zip_code", "string", 10),
)

BRANDS = Table(
    "brands",
    key=("brand_id",),
    fields=(
        Field("brand_id", "bigint"),
        Field("brand_name", "string", 255, required=True),
    ),
)
CATEGORIES = Table(
    "categories",
    key=("category_id",),
    fields=(
        Field("category_id", "bigint"),
        Field("category_name", "string", 255, required=True),
    ),
)
PRODUCTS = Table(
    "products",
    key=("product_id",),
    fields=(
        Field("product_id", "bigint"),
        Field("product_name", "string", 255, required=True),
        Field("brand_id", "bigint", parent="brands"),
        Field("category_id", "bigint", parent="categories"),
        Field("model_year", "int"),
        Field("list_price", "decimal(10,2)"),
    ),
)
CUSTOMERS = Table(
    "customers",
    key=("customer_id",),
    fields=(Field("customer_id", "bigint"), *_PERSON_NAME, _PHONE, _EMAIL, *_ADDRESS),
)
STORES = Table(
    "stores",
    key=("store_id",),
    fields=(
        Field("store_id", "bigint"),
        Field("store_name", "string", 255),
        _PHONE,
        _EMAIL,
        *_ADDRESS,
    ),
)
STAFFS = Table(
    "staffs",
    key=("staff_id",),
    fields=(
        Field("staff_id", "bigint"),
        *_PERSON_NAME,
        _EMAIL,
        _PHONE,
        Field("active", "boolean"),
        Field("store_id", "bigint", parent="stores"),
        Field("manager_id", "bigint"),
    ),
)
STORE_ORDERS = Table(
    "store_orders",
    key=("order_id",),
    fields=(
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", parent="customers"),
        Field("order_status", "int"),
        Field("order_date", "date"),
        Field("required_date", "date"),
        Field("shipped_date", "date"),
        Field("store_id", "bigint", parent="stores"),
        Field("staff_id", "bigint", parent="staffs"),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    key=("order_id", "item_id"),
    fields=(
        Field("order_id", "bigint", parent="store_orders"),
        Field("item_id", "bigint"),
        Field("product_id", "bigint", parent="products"),
        Field("quantity", "int"),
        Field("list_price", "decimal(10,2)"),
        Field("discount", "decimal(4,2)"),
    ),
)
STOCKS = Table(
    "stocks",
    key=("store_id", "product_id"),
    fields=(
        Field("store_id", "bigint", parent="stores"),
        Field("product_id", "bigint", parent="products"),
        Field("quantity", "int"),
    ),
)

# The nine stored tables in dependency order: parents before children.
LOAD_ORDER = (
    BRANDS,
    CATEGORIES,
    PRODUCTS,
    CUSTOMERS,
    STORES,
    STAFFS,
    STORE_ORDERS,
    ORDER_ITEMS,
    STOCKS,
)

# Alternative table names accepted in source files and SQL scripts.
TABLE_ALIASES = {"orders": "store_orders"}

_CHANGE = (
    Field("change_id", "bigint"),
    Field("changed_at", "timestamp"),
    Field("received_at", "timestamp"),
)
ORDER_FEED = Table(
    "order_feed", key=("change_id",), fields=_CHANGE + STORE_ORDERS.fields
)
ORDER_ITEM_FEED = Table(
    "order_item_feed", key=("change_id",), fields=_CHANGE + ORDER_ITEMS.fields
)

CSV_LINES = Table(
    "csv_lines",
    key=("file_id", "line_no"),
    fields=(
        Field("file_id", "bigint"),
        Field("table_name", "string"),
        Field("line_no", "bigint"),
        Field("raw_line", "binary"),
    ),
)

DECLARED_TABLES = {
    table.name: table for table in (*LOAD_ORDER, ORDER_FEED, ORDER_ITEM_FEED, CSV_LINES)
}


def with_ancestors(tables: Iterable[Table]) -> list[Table]:
    """Return the given tables and their transitive dependencies, in load order."""
    required_names = {table.name for table in tables}
    for table in reversed(LOAD_ORDER):
        if table.name in required_names:
            required_names.update(field.parent for field in table.references)
    return [table for table in LOAD_ORDER if table.name in required_names]
