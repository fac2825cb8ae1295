"""Inventory analyses: stock valuation, days of cover and allocation to unshipped orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import GROSS_TYPE, coalesce_zero
from tillbook.operators.ordered import OrderedGroups
from tillbook.periods import PERIOD_END
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

SHELF = ["store_id", "product_id"]
COVER_WINDOW_DAYS = 90


def get_demand_lines(tables: Tables) -> DataFrame:
    """Return order lines with a store, product and positive quantity, joined to their orders."""
    return (
        tables["order_items"]
        .filter("quantity > 0 AND product_id IS NOT NULL")
        .join(tables["store_orders"].filter("store_id IS NOT NULL"), "order_id")
    )


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock value at catalogue prices per store and category.

    ``out_of_stock`` counts products with no units left, and ``unvalued`` counts those with a null
    quantity or price.
    """
    tables = Tables(spark, data_dir)
    count_cols = ["products", "out_of_stock", "unvalued", "units"]
    return (
        tables["stocks"]
        .join(tables["products"], "product_id")
        .groupBy("store_id", "category_id")
        .agg(
            F.expr("count(*) AS products"),
            F.expr("count_if(quantity <= 0) AS out_of_stock"),
            F.expr("count_if(quantity IS NULL OR list_price IS NULL) AS unvalued"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(quantity * list_price) AS stock_value"),
        )
        .join(tables.keys("stores"), "store_id")
        .join(tables["categories"], "category_id", "left")
        .groupBy("store_id", "category_name")
        .agg(
            *[coalesce_zero(F.sum(name)).alias(name) for name in count_cols],
            coalesce_zero(F.sum("stock_value"), GROSS_TYPE).alias("stock_value"),
        )
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Compute days of cover at the 90-day sales rate and last sale date per store and product."""
    tables = Tables(spark, data_dir)
    is_recent = F.col("order_date").between(
        as_of - timedelta(days=COVER_WINDOW_DAYS - 1), as_of
    )
    sales = (
        get_demand_lines(tables)
        .groupBy(*SHELF)
        .agg(
            F.sum(F.when(is_recent, F.col("quantity"))).alias("units"),
            F.max("order_date").alias("last_sale"),
        )
    )
    return (
        tables["stocks"]
        .join(sales, SHELF, "left")
        .selectExpr(
            *SHELF,
            "quantity",
            "coalesce(units, 0) AS units_90d",
            f"double(quantity) * {COVER_WINDOW_DAYS} / units AS days_of_cover",
            "last_sale",
        )
    )


def unstocked_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-stock products that a store has sold, with the units available at other stores.

    ``listed`` indicates whether the store has a ``stocks`` row for the product.
    """
    tables = Tables(spark, data_dir)
    stores = tables.keys("stores")
    total_stock = (
        tables["stocks"]
        .filter("quantity > 0")
        .join(stores, "store_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_in_chain"))
    )
    sales = (
        tables["order_items"]
        .filter("quantity > 0")
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(tables["store_orders"], "order_id")
        .groupBy(*SHELF)
        .agg(F.sum("units").alias("units_sold"), F.count("*").alias("orders"))
    )
    return (
        sales.join(tables["stocks"].withColumn("listed", F.lit(True)), SHELF, "left")
        .filter("coalesce(quantity, 0) <= 0")
        .join(stores, "store_id")
        .join(tables.keys("products"), "product_id")
        .join(total_stock, "product_id", "left")
        .selectExpr(
            *SHELF,
            "units_sold",
            "orders",
            "listed IS NOT NULL AS listed",
            "coalesce(units_in_chain, 0) AS units_elsewhere",
        )
    )


def allocate_stock_to_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each store's stock to its unshipped lines in FIFO order and report shortfalls.

    Null order dates sort last. The line at which stock runs out receives a partial allocation.
    """
    tables = Tables(spark, data_dir)
    open_lines = materialize(
        get_demand_lines(tables)
        .filter("shipped_date IS NULL")
        .select(*SHELF, "order_date", "order_id", "item_id", "quantity")
    )
    stock = (
        tables["stocks"].filter("quantity > 0").withColumnRenamed("quantity", "stock")
    )
    fifo = OrderedGroups(SHELF, [F.asc_nulls_last("order_date"), "order_id", "item_id"])
    remaining_stock = "greatest(coalesce(stock, 0) - (asked_so_far - quantity), 0)"
    return (
        fifo.scan(fifo.spread(open_lines), running={"asked_so_far": F.col("quantity")})
        .join(stock, SHELF, "left")
        .selectExpr(
            "order_id",
            "item_id",
            *SHELF,
            "quantity",
            f"int(least(quantity, {remaining_stock})) AS allocated",
        )
        .selectExpr("*", "quantity - allocated AS shortfall")
    )


def plan_stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of surplus stock to stores that cannot fill their unshipped orders.

    For each product, surpluses and shortages are sorted by size, largest first, and matched
    greedily. The cumulative sums of both sides define interval boundaries, and each interval
    between consecutive boundaries is one transfer. Each product's window partition has at most
    one row per store.
    """
    tables = Tables(spark, data_dir)
    demand = get_demand_lines(tables).filter("shipped_date IS NULL")
    balances = (
        tables["stocks"]
        .filter("quantity > 0")
        .unionByName(demand.selectExpr(*SHELF, "-quantity AS quantity"))
        .groupBy(*SHELF)
        .agg(F.sum("quantity").alias("balance"))
        .filter("balance != 0")
        .join(tables.keys("stores"), "store_id")
        .selectExpr(*SHELF, "balance > 0 AS gives", "abs(balance) AS size")
    )
    product_window = Window.partitionBy("product_id")
    size_desc_window = product_window.orderBy(F.desc("size"), "store_id")
    end_desc_window = product_window.orderBy(F.desc("end"))
    has_surplus = F.col("gives")
    has_shortage = ~F.col("gives")

    def cumsum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("size"))).over(size_desc_window)

    def backfill_store_id(condition: Column) -> Column:
        return F.last(F.when(condition, F.col("store_id")), ignorenulls=True).over(
            end_desc_window
        )

    return (
        balances.withColumn(
            "end",
            F.when(has_surplus, cumsum_if(has_surplus)).otherwise(
                cumsum_if(has_shortage)
            ),
        )
        .select(
            "product_id",
            backfill_store_id(has_surplus).alias("from_store_id"),
            backfill_store_id(has_shortage).alias("to_store_id"),
            (F.col("end") - F.lead("end", default=0).over(end_desc_window)).alias(
                "units"
            ),
        )
        .filter("units > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")
    )
