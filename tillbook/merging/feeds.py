"""Merge change feeds, in which each row is a complete new version of an order or order line.

Rows may be duplicated or arrive out of order. The latest version by event time always wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import ChangedKeys, prepare_for_skew_join
from tillbook.operators.keyed import upsert
from tillbook.operators.ordered import OrderedGroups
from tillbook.schema import ORDER_ITEM_FEED, ORDER_ITEMS, STORE_ORDERS
from tillbook.sources.releases import new_release
from tillbook.sources.scratch import materialize, temporaries
from tillbook.sources.tables import Tables


def upsert_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the order feed into the orders, and return each order with its merge action."""
    tables = Tables(spark, data_dir)
    merged = upsert(tables["store_orders"], tables["order_feed"], STORE_ORDERS)
    with new_release(spark, target) as release:
        return release.write("store_orders", merged)


def upsert_order_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the line feed into the order lines, quarantining changes with invalid foreign keys.

    A change is quarantined if its order is neither stored nor in the order feed, or if its product
    is not in the catalogue. These changes are deduplicated and written to ``held_back_changes``
    with a reason, and any earlier valid version of the line applies instead.
    """
    tables = Tables(spark, data_dir)
    with temporaries(spark), new_release(spark, target) as release:
        changes = materialize(_validate_line_changes(tables))
        release.write(
            "held_back_changes", changes.filter("reason IS NOT NULL").distinct()
        )
        merged = upsert(
            tables["order_items"], changes.filter("reason IS NULL"), ORDER_ITEMS
        )
        return release.write("order_items", merged)


def order_status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of order statuses from the order feed.

    Consecutive changes with the same status form one period, which ends when the next one begins.
    An order's latest period is open-ended: its ``valid_to`` is null.
    """
    feed = Tables(spark, data_dir)["order_feed"]
    with temporaries(spark), new_release(spark, target) as release:
        return release.write("order_status_history", _build_status_periods(feed))


def _build_status_periods(feed: DataFrame) -> DataFrame:
    changes = feed.select(
        "order_id", "changed_at", "change_id", "order_status"
    ).distinct()
    order_window = OrderedGroups(["order_id"], ["changed_at", "change_id"])
    period_starts = order_window.scan(
        order_window.spread(changes, sized_like=feed),
        running={"change_no": F.lit(1)},
        overall={"all_changes": F.lit(1)},
        previous={"status_before": F.col("order_status")},
    ).filter("change_no = 1 OR NOT (order_status <=> status_before)")
    return order_window.scan(
        period_starts,
        running={"period_no": F.lit(1)},
        following={
            "valid_to": F.col("changed_at"),
            "next_change_no": F.col("change_no"),
        },
    ).selectExpr(
        "order_id",
        "int(period_no) AS period_no",
        "order_status",
        "changed_at AS valid_from",
        "valid_to",
        "coalesce(next_change_no, all_changes + 1) - change_no AS changes",
    )


def _validate_line_changes(tables: Tables) -> DataFrame:
    """Return the line feed with a quarantine ``reason``, which is null for valid changes."""
    changes = tables["order_item_feed"]
    existing_order_ids, _ = ChangedKeys(changes, "order_id").split(
        tables.keys("store_orders")
    )
    known_order_ids = prepare_for_skew_join(
        existing_order_ids.union(tables["order_feed"].select("order_id")).distinct()
    )
    return (
        changes.join(
            known_order_ids.selectExpr("*", "true AS known"), "order_id", "left"
        )
        .join(
            tables.keys("products").selectExpr("*", "true AS listed"),
            "product_id",
            "left",
        )
        .selectExpr(
            *ORDER_ITEM_FEED.columns,
            """CASE WHEN known IS NULL THEN 'unknown_order'
                    WHEN product_id IS NOT NULL AND listed IS NULL THEN 'unknown_product'
               END AS reason""",
        )
    )
