"""Incrementally refresh gross sales per store from a saved baseline and the change feeds.

The baseline always reflects the stored tables, and the feed deltas are recomputed and added to it
on every refresh. Reapplying the same feeds is therefore idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import GROSS_TYPE, line_gross, coalesce_zero
from tillbook.operators.joins import ChangedKeys
from tillbook.operators.keyed import (
    latest_change_per_key,
    full_outer_join_by_key,
    union_all,
)
from tillbook.plans.totals import gross_per_store, totals_per_order
from tillbook.schema import ORDER_ITEMS, STORE_ORDERS
from tillbook.sources.releases import new_release
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import Tables

_SAVED = "store_totals"
_SAVED_DDL = f"store_id bigint, sales {GROSS_TYPE}, fingerprint bigint"


def refresh_sales_by_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each store's gross sales before and after applying both change feeds.

    The first run aggregates the stored tables and saves the totals in ``target``. Later runs only
    process changed orders, until the stored orders or order lines are replaced.
    """
    tables = Tables(spark, data_dir)
    target = target or scratch_path(spark)
    delta = coalesce_zero("difference", GROSS_TYPE)
    updated_totals = (
        _load_or_compute_totals(tables, target)
        .join(_compute_feed_deltas(tables), "store_id", "left")
        .select(
            "store_id",
            F.col("sales").alias("sales_before"),
            (F.col("sales") + delta).alias("sales_after"),
            delta.alias("difference"),
        )
    )
    with new_release(spark, target) as release:
        return release.write("sales_by_store", updated_totals)


def _load_or_compute_totals(tables: Tables, target: str) -> DataFrame:
    """Load baseline ``sales`` per store from ``target``; recompute and save if missing or stale."""
    fingerprint = F.lit(tables.fingerprint("stores", "store_orders", "order_items"))
    outputs = Tables(tables.spark, target)
    if _SAVED in outputs:
        saved_totals = outputs.read(_SAVED, _SAVED_DDL).filter(
            F.col("fingerprint") == fingerprint
        )
        if not saved_totals.isEmpty():
            return saved_totals

    sales = gross_per_store(
        totals_per_order(tables["order_items"]), tables["store_orders"]
    )
    totals = (
        tables.keys("stores")
        .join(sales, "store_id", "left")
        .select("store_id", coalesce_zero("gross", GROSS_TYPE).alias("sales"))
        .withColumn("fingerprint", fingerprint.cast("bigint"))
    )
    with new_release(tables.spark, target) as release:
        return release.write(_SAVED, totals)


def _compute_feed_deltas(tables: Tables) -> DataFrame:
    """Compute each store's sales delta (``difference``) from the change feeds.

    For each changed order, subtract its old amount from its old store and add its new amount to its
    new store. This handles new orders, corrected lines and orders moved between stores.
    """
    order_feed = tables["order_feed"]
    line_feed = tables["order_item_feed"]
    changed_keys = ChangedKeys(union_all([order_feed, line_feed]), "order_id")
    line_columns = [*ORDER_ITEMS.key, line_gross().alias("gross")]
    order_amounts = (
        full_outer_join_by_key(
            changed_keys.rows_of(tables["order_items"]).select(line_columns),
            latest_change_per_key(line_feed, ORDER_ITEMS.key).select(line_columns),
            ORDER_ITEMS.key,
        )
        .groupBy("order_id")
        .agg(
            F.expr("sum(stored.gross) AS old_amount"),
            F.expr("sum(coalesce(incoming, stored).gross) AS new_amount"),
        )
    )
    order_columns = ["order_id", "store_id"]
    order_stores = full_outer_join_by_key(
        changed_keys.rows_of(tables["store_orders"]).select(order_columns),
        latest_change_per_key(order_feed, STORE_ORDERS.key).select(order_columns),
        STORE_ORDERS.key,
    )
    return (
        order_amounts.join(order_stores, "order_id")
        .selectExpr(
            """stack(2, stored.store_id, -old_amount,
                        coalesce(incoming, stored).store_id, new_amount) AS (store_id, amount)"""
        )
        .groupBy("store_id")
        .agg(F.sum("amount").alias("difference"))
    )
