"""The ten standard reports on customers, catalogue, sales, staff and stock.

Shared conventions:

- Rows with a null or unmatched foreign key are excluded.
- Rows are grouped by exact name, so entities with the same name merge. Null names form one group.
- Null sorts as the greatest value: first when descending, last when ascending.
- Ties are broken by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import GROSS_TYPE, NET_TYPE, exact_mean
from tillbook.operators.ordered import number_rows
from tillbook.plans.totals import gross_per_store, totals_per_order
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables


def first_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` customers by id, with all columns."""
    return Tables(spark, data_dir)["customers"].orderBy("customer_id").limit(count)


def orders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by customer city."""
    tables = Tables(spark, data_dir)
    order_counts = tables["store_orders"].groupBy("customer_id").count()
    return (
        order_counts.join(tables["customers"], "customer_id")
        .groupBy("city")
        .agg(F.sum("count").alias("order_count"))
        .orderBy(*_descending_order("order_count", "city"))
    )


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average list price per category."""
    tables = Tables(spark, data_dir)
    prices = tables["products"].select("category_id", "list_price")
    return _mean_by_name(prices, tables["categories"], "category_name", "avg_price")


def price_range_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum list price per brand."""
    tables = Tables(spark, data_dir)
    return (
        tables["products"]
        .groupBy("brand_id")
        .agg(F.min("list_price").alias("lowest"), F.max("list_price").alias("highest"))
        .join(tables["brands"], "brand_id")
        .groupBy("brand_name")
        .agg(F.min("lowest").alias("min_price"), F.max("highest").alias("max_price"))
        .orderBy(F.asc_nulls_last("brand_name"))
    )


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales per store, before discounts."""
    tables = Tables(spark, data_dir)
    return (
        gross_per_store(totals_per_order(tables["order_items"]), tables["store_orders"])
        .join(tables["stores"], "store_id")
        .groupBy("store_name")
        .agg(F.sum("gross").cast(GROSS_TYPE).alias("total_sales"))
        .orderBy(*_descending_order("total_sales", "store_name"))
    )


def units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units ordered per category, net of returns."""
    tables = Tables(spark, data_dir)
    return (
        tables["order_items"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(tables["products"], "product_id")
        .groupBy("category_id")
        .agg(F.sum("units").alias("units"))
        .join(tables["categories"], "category_id")
        .groupBy("category_name")
        .agg(F.sum("units").alias("total_quantity"))
        .orderBy(*_descending_order("total_quantity", "category_name"))
    )


def avg_discount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average discount per product, weighting all order lines equally."""
    tables = Tables(spark, data_dir)
    discounts = tables["order_items"].select("product_id", "discount")
    return _mean_by_name(discounts, tables["products"], "product_name", "avg_discount")


def staff_activity_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and inactive staff per store.

    Staff with a null ``active`` flag are excluded from both counts.
    """
    tables = Tables(spark, data_dir)
    return (
        tables["staffs"]
        .groupBy("store_id")
        .agg(
            F.count_if("active").alias("active"),
            F.count_if(~F.col("active")).alias("inactive"),
        )
        .join(tables["stores"], "store_id")
        .groupBy("store_name")
        .agg(
            F.sum("active").alias("active_staff"),
            F.sum("inactive").alias("inactive_staff"),
        )
        .orderBy(*_descending_order("active_staff", "store_name"))
    )


def spend_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer, after discounts.

    Unlike the other reports, this groups by id, so customers with the same name stay separate.
    ``customer_name`` is null if the first or last name is null.
    """
    tables = Tables(spark, data_dir)
    return (
        totals_per_order(tables["order_items"])
        .join(tables["store_orders"], "order_id")
        .groupBy("customer_id")
        .agg(F.sum("net").cast(NET_TYPE).alias("total_spent"))
        .join(tables["customers"], "customer_id")
        .selectExpr(
            "concat(first_name, ' ', last_name) AS customer_name", "total_spent"
        )
        .orderBy(*_descending_order("total_spent", "customer_name"))
    )


def stock_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock on hand, sorted by store name and product name."""
    tables = Tables(spark, data_dir)
    columns = ["store_name", "product_name", "quantity"]
    listing = _get_stock_with_names(tables, tables["stores"]).select(columns)
    return listing.orderBy(*map(F.asc_nulls_last, columns))


def stock_listing_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock listing with rows numbered in Unicode collation order: a, A, á, b, B.

    Names are compared using the root order of the Unicode Collation Algorithm, and ids break ties.
    """
    tables = Tables(spark, data_dir)
    listing = _get_stock_with_names(tables, _rank_stores_by_name(tables))
    by_product_name = _collate_unicode("product_name").asc_nulls_last()
    sort_keys = ["store_rank", by_product_name, "store_id", "product_id"]
    return number_rows(listing, sort_keys, "position").select(
        "store_id", "product_id", "position", "store_name", "product_name", "quantity"
    )


def _get_stock_with_names(tables: Tables, stores: DataFrame) -> DataFrame:
    products = tables["products"].select("product_id", "product_name")
    return tables["stocks"].join(products, "product_id").join(stores, "store_id")


def _rank_stores_by_name(tables: Tables) -> DataFrame:
    """Rank stores by collated name once, to avoid slow collation on every stock row."""
    stores = tables["stores"].select("store_id", "store_name")
    collated_name = _collate_unicode("store_name")
    distinct_names = stores.select(collated_name.alias("name")).distinct()
    ranks = number_rows(distinct_names, [F.asc_nulls_last("name")], "store_rank")
    return materialize(
        stores.join(ranks, collated_name.eqNullSafe(ranks["name"])).drop("name")
    )


def _collate_unicode(column_name: str) -> Column:
    return F.collate(column_name, "UNICODE")


def _mean_by_name(
    values_df: DataFrame, lookup_df: DataFrame, name_column: str, mean_column: str
) -> DataFrame:
    """Return the mean value per name.

    ``values_df`` must have two columns: the join key to ``lookup_df``, then a decimal value.
    """
    join_key, value_column = values_df.columns
    return (
        values_df.groupBy(join_key)
        .agg(F.sum(value_column).alias("total"), F.count(value_column).alias("count"))
        .join(lookup_df, join_key)
        .groupBy(name_column)
        .agg(exact_mean(F.sum("total"), F.sum("count")).alias(mean_column))
        .orderBy(*_descending_order(mean_column, name_column))
    )


def _descending_order(measure_column: str, name_column: str) -> list[Column]:
    return [F.desc_nulls_first(measure_column), F.asc_nulls_last(name_column)]
