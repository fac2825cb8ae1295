"""Aggregations shared by the reports and analyses.

Each pre-aggregates to one row per join key to avoid join skew. Spark does most of this map-side,
so even an order, customer or store with a third of all rows reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import NET_TYPE, line_gross, line_net, coalesce_zero
from tillbook.sources.tables import Tables


def totals_per_order(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines``, ``units``, ``gross`` and ``net`` per order. All-null inputs sum to null.

    Spark prunes unused aggregates and any input columns that only they need.
    """
    return lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_gross()).alias("gross"),
        F.sum(line_net()).alias("net"),
    )


def gross_per_store(order_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum ``lines`` and ``gross`` per ``store_id`` over orders with at least one line."""
    return (
        order_totals.join(orders, "order_id")
        .groupBy("store_id")
        .agg(F.sum("lines").alias("lines"), F.sum("gross").alias("gross"))
    )


def with_net_amount(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a ``net`` column with the total of each order's lines, defaulting to 0."""
    net_totals = totals_per_order(lines).select("order_id", "net")
    return orders.join(net_totals, "order_id", "left").withColumn(
        "net", coalesce_zero("net", NET_TYPE)
    )


def totals_per_customer(tables: Tables, orders: DataFrame) -> DataFrame:
    """Aggregate the given orders into ``last_order``, ``orders`` and ``net`` per known customer."""
    return (
        with_net_amount(orders, tables["order_items"])
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("orders"),
            F.sum("net").alias("net"),
        )
        .join(tables.keys("customers"), "customer_id")
    )


def staff_with_sales(tables: Tables) -> DataFrame:
    """Return every staff member with their order count (``orders``) and net sales (``net``)."""
    sales = (
        with_net_amount(tables["store_orders"], tables["order_items"])
        .groupBy("staff_id")
        .agg(F.count("*").alias("orders"), F.sum("net").alias("net"))
    )
    return (
        tables["staffs"]
        .join(sales, "staff_id", "left")
        .withColumns(
            {"orders": coalesce_zero("orders"), "net": coalesce_zero("net", NET_TYPE)}
        )
    )
