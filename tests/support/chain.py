"""Synthetic data for a small retail chain, covering every edge case the tables may contain."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache

from tillbook.schema import DECLARED_TABLES, Field

UNKNOWN_ID = 9_000_000_001
FEED_START = datetime(2024, 1, 1, tzinfo=timezone.utc)

_NAMES = [
    "Ash",
    "ash",
    "Ash ",
    "Éa",
    "Zed",
    'Say "hi", Bo',
    "a\nb",
    "",
    "NULL",
    "自転車",
    "🚲" * 31,
]
_BRANDS = range(1, 6)
_CATEGORIES = range(1, 6)
_STORES = range(1, 8)
_PRODUCTS = range(-1, 24)
_STAFF = range(1, 31)
_CUSTOMERS = range(1, 61)
_ORDER_IDS = [*range(1, 290), *range(2**40, 2**40 + 10)]

_EXTREME_IDS = {2: 2**63 - 1, 3: -(2**63)}
_BOUNDARY_VALUES = {
    "int": [2**31 - 1, -(2**31)],
    "decimal(10,2)": [Decimal("99999999.99"), Decimal("-99999999.99")],
    "decimal(4,2)": [Decimal("99.99"), Decimal("-99.99")],
    "date": [date.min, date(1582, 10, 10), date.max],
    "timestamp": [
        datetime(year, 12, 30, tzinfo=timezone.utc) for year in (1, 1969, 9999)
    ],
}


class _RandomDataGenerator(random.Random):
    def or_null(self, value):
        return None if self.random() < 0.08 else value

    def reference(self, ids):
        """Return a random foreign key. About a third share one hot key; some are orphaned or null."""
        ids = list(ids)
        return self.or_null(
            self.choices([ids[0], self.choice(ids[:-1]), UNKNOWN_ID], [7, 12, 1])[0]
        )

    def name(self):
        return self.choice(_NAMES)

    def price(self):
        return self.or_null(
            Decimal(self.choice(["0.00", "0.01", "9.99", "250.00", "99999999.99"]))
        )

    def customer(self, customer_id: int) -> tuple:
        email_id = self.randrange(70)
        phone_suffix = self.randrange(70)
        email = self.choice(
            [f"p{email_id}@example.com", f" P{email_id}@Example.com ", " ", None]
        )
        phone = self.choice(
            [f"(555) 0{phone_suffix}", f"555-0{phone_suffix}", "none", None]
        )
        names = [self.or_null(self.name()) for _ in range(4)]
        return customer_id, *names[:2], phone, email, *names[2:], "ZZ", "00701"

    def order(self, order_id: int, start_date: date, num_days: int) -> tuple:
        day = start_date + timedelta(self.randrange(num_days))
        dates = [day, *(day + timedelta(self.randint(-1, 9)) for _ in range(2))]
        order_date, required_date, shipped_date = map(self.or_null, dates)
        return (
            order_id,
            self.reference(_CUSTOMERS),
            self.or_null(self.randint(1, 4)),
            order_date,
            required_date,
            shipped_date if self.random() < 0.7 else None,
            self.reference(_STORES),
            self.reference(_STAFF),
        )

    def line(self, order_id: int, item_id: int) -> tuple:
        quantity = self.or_null(self.choice([1, 1, 1, 2, 3, 40, 0, -2]))
        discount = self.or_null(
            Decimal(self.choice(["0.00", "0.05", "0.20", "1.50", "-0.10"]))
        )
        return (
            order_id,
            item_id,
            self.reference(_PRODUCTS),
            quantity,
            self.price(),
            discount,
        )

    def feed(self, versions: list[tuple]) -> list[tuple]:
        """Generate change events with timestamp ties, duplicates, and early, late or at-cutoff arrivals."""
        changes = []
        for change_id, version in enumerate(versions, start=1):
            day = FEED_START + timedelta(self.randrange(0, 12, 5))
            event_time = day + timedelta(minutes=5 * self.randrange(15))
            delay = timedelta(seconds=self.choice([1, 1, -30, 21_600, 21_601, 700_000]))
            changes.append((change_id, event_time, event_time + delay, *version))
        changes += self.sample(changes, 20) + changes[:1] * 30
        return self.sample(changes, len(changes))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for the nine tables and the two change feeds."""
    rng = _RandomDataGenerator(seed)
    managers = {staff_id: rng.randint(1, staff_id) for staff_id in _STAFF}
    managers |= {1: None, 2: 1, 3: UNKNOWN_ID, 4: 5, 5: 6, 6: 4, 7: 7}
    orders = [rng.order(order_id, date(2020, 12, 1), 1150) for order_id in _ORDER_IDS]
    order_items = [
        rng.line(order_id, item_id)
        for order_id in [*_ORDER_IDS, UNKNOWN_ID]
        for item_id in range(rng.choice([0, 1, 2, 3, 5, 22]))
    ]
    feed_order_ids = [*_ORDER_IDS[:20], *range(500, 520)]
    return {
        "brands": [(brand_id, rng.name()) for brand_id in _BRANDS],
        "categories": [(category_id, rng.name()) for category_id in _CATEGORIES],
        "products": [
            (
                product_id,
                rng.name(),
                rng.reference(_BRANDS),
                rng.reference(_CATEGORIES),
                rng.or_null(2020),
                rng.price(),
            )
            for product_id in _PRODUCTS
        ],
        "customers": [rng.customer(customer_id) for customer_id in _CUSTOMERS],
        "stores": list(
            zip(_STORES, ["Ash", "Ash", None, None, "🚲" * 31, "ash", "Idle"])
        ),
        "staffs": [
            {
                "staff_id": staff_id,
                "active": rng.choice([True, False, None]),
                "store_id": rng.reference(_STORES),
                "manager_id": managers[staff_id],
            }
            for staff_id in _STAFF
        ],
        "store_orders": orders,
        "order_items": order_items,
        "stocks": [
            (store_id, product_id, rng.or_null(rng.choice([-1, 0, 2, 2, 5, 60])))
            for store_id in [*_STORES[:-1], UNKNOWN_ID]
            for product_id in rng.sample([*_PRODUCTS, UNKNOWN_ID], 15)
        ],
        "order_feed": rng.feed(
            [
                rng.order(rng.choice(feed_order_ids), date(2024, 1, 1), 9)
                for _ in range(150)
            ]
            + orders[30:33]
        ),
        "order_item_feed": rng.feed(
            [
                rng.line(rng.choice([*feed_order_ids, 777]), rng.randrange(3))
                for _ in range(200)
            ]
            + order_items[-9:]
        ),
    }


def generate_skewed_tables(seed: int = 8) -> dict[str, list[tuple]]:
    """Extend the edge-case tables with hot keys large enough that the jobs split them.

    A third or more of the rows belong to one order, customer, product, store, seller or manager.
    """
    rng = _RandomDataGenerator(seed)
    base_tables = generate_edge_case_tables()
    new_ids, hot_order_id = range(1_000, 31_000), 999

    def skew_key(hot_id: int, other_id: int) -> int:
        return hot_id if other_id % 3 == 0 else other_id

    def build_change_events(versions: list[tuple]) -> list[tuple]:
        event_times = [
            FEED_START + timedelta(minutes=rng.randrange(130_000)) for _ in versions
        ]
        return [
            (change_id, ts, ts, *version)
            for change_id, ts, version in zip(new_ids, event_times, versions)
        ]

    extra_rows = {
        "customers": [(i, None, None, f"555-{skew_key(999, i)}") for i in new_ids],
        "staffs": [
            {
                "staff_id": i,
                "store_id": rng.reference(_STORES),
                "manager_id": skew_key(_STAFF[0], i // 2),
            }
            for i in new_ids
        ],
        "store_orders": [
            (
                hot_order_id,
                _CUSTOMERS[0],
                1,
                date(2023, 11, 1),
                None,
                None,
                _STORES[0],
                _STAFF[0],
            ),
            *(rng.order(i, date(2020, 12, 1), 1150) for i in new_ids),
        ],
        "order_items": [rng.line(hot_order_id, i) for i in new_ids]
        + [rng.line(i, item_id) for i in new_ids for item_id in (1, 2)],
        "order_feed": build_change_events(
            [
                rng.order(skew_key(hot_order_id, i), date(2024, 1, 1), 90)
                for i in new_ids
            ]
        ),
        "order_item_feed": build_change_events(
            [rng.line(skew_key(hot_order_id, i), i // 6) for i in new_ids]
        ),
    }
    return {name: rows + extra_rows.get(name, []) for name, rows in base_tables.items()}


def generate_boundary_tables(seed: int = 9) -> dict[str, list[dict]]:
    """Generate the edge-case tables with some IDs and values at the limits of their data types."""
    rng = _RandomDataGenerator(seed)

    @cache
    def maybe_replace_value(field: Field, value):
        if field.type == "bigint":
            return _EXTREME_IDS.get(value, value)
        should_replace = (
            field.type in _BOUNDARY_VALUES and value is not None and rng.random() < 0.3
        )
        return rng.choice(_BOUNDARY_VALUES[field.type]) if should_replace else value

    def inject_boundary_values(table_name: str, row: tuple | dict) -> dict:
        table = DECLARED_TABLES[table_name]
        values = row if isinstance(row, dict) else dict(zip(table.columns, row))
        return {
            field.name: maybe_replace_value(field, values.get(field.name))
            for field in table.fields
        }

    base_tables = generate_edge_case_tables(seed)
    return {
        name: [inject_boundary_values(name, row) for row in rows]
        for name, rows in base_tables.items()
    }
