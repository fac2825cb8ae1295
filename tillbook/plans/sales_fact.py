"""Denormalized fact table of order lines with order, store, customer and product attributes.

The table is partitioned by month. A single month can be rebuilt: it is published in a subdirectory
of the current release and overrides that month's original partition on read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import GROSS_TYPE, NET_TYPE, line_gross, line_net
from tillbook.operators.keyed import union_all
from tillbook.sources import filesystem
from tillbook.sources.releases import new_release, list_published_releases
from tillbook.sources.tables import Tables

_NAME = "sales_fact"
_COLUMNS = {
    "order_id": "bigint",
    "item_id": "bigint",
    "order_date": "date",
    "order_month": "date",
    "store_id": "bigint",
    "store_name": "string",
    "customer_id": "bigint",
    "customer_city": "string",
    "product_id": "bigint",
    "product_name": "string",
    "brand_name": "string",
    "category_name": "string",
    "quantity": "int",
    "gross": GROSS_TYPE,
    "net": NET_TYPE,
}


def build_sales_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the sales fact table, with exactly one row per order line.

    Dimension attributes are null where the foreign key is null or unmatched. Lines with a null
    ``order_month`` are written to a separate partition.
    """
    tables = Tables(spark, data_dir)
    return _publish(_build_fact_rows(tables, tables["store_orders"], "left"), target)


def rebuild_sales_month(
    spark: SparkSession, data_dir: str, target: str, month: date
) -> DataFrame:
    """Rebuild one monthly partition of the table in ``target``, leaving the others unchanged."""
    release_dir = Tables(spark, target).folder_of(_NAME)
    month = month.replace(day=1)
    tables = Tables(spark, data_dir)
    in_month = F.col("order_date").between(month, F.last_day(F.lit(month)))
    lines = _build_fact_rows(tables, tables["store_orders"].filter(in_month), "inner")
    return _publish(lines, f"{release_dir}/months/{month}")


def read_sales_fact(spark: SparkSession, target: str) -> DataFrame:
    """Read the current sales fact table. Filters on ``order_month`` use partition pruning."""
    release_dir = Tables(spark, target).folder_of(_NAME)
    rebuilt_months = {
        date.fromisoformat(path.rpartition("/")[2]): path
        for path in filesystem.glob(spark, release_dir, "months/*")
        if list_published_releases(spark, path)
    }
    ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in _COLUMNS.items())
    base_df, *rebuilt_dfs = [
        Tables(spark, path).read(_NAME, ddl)
        for path in (release_dir, *rebuilt_months.values())
    ]
    not_rebuilt = F.col("order_month").isNull() | ~F.col("order_month").isin(
        list(rebuilt_months)
    )
    return union_all([base_df.filter(not_rebuilt), *rebuilt_dfs]).select(*_COLUMNS)


def _build_fact_rows(
    tables: Tables, orders: DataFrame, order_join_type: str
) -> DataFrame:
    """Build the fact rows, partitioned by month.

    To keep shuffled rows narrow, the amounts and the names from the three small dimension tables
    are added after the last shuffle, in the write stage.
    """
    cities = tables["customers"].selectExpr("customer_id", "city AS customer_city")
    return (
        tables["order_items"]
        .join(orders.join(cities, "customer_id", "left"), "order_id", order_join_type)
        .join(tables["products"].drop("list_price"), "product_id", "left")
        .withColumn("order_month", month_start("order_date"))
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        .hint("rebalance", "order_month")
        .sortWithinPartitions("order_month")
        .join(tables["stores"].select("store_id", "store_name"), "store_id", "left")
        .join(tables["brands"], "brand_id", "left")
        .join(tables["categories"], "category_id", "left")
        .withColumns(
            {"gross": line_gross().cast(GROSS_TYPE), "net": line_net().cast(NET_TYPE)}
        )
        .select(*_COLUMNS)
    )


def _publish(lines: DataFrame, target: str | None) -> DataFrame:
    with new_release(lines.sparkSession, target) as release:
        return release.write(_NAME, lines, partition_by=["order_month"])
