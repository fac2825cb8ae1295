"""Streaming jobs that maintain live views of the order feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day, utc_hour
from tillbook.operators.joins import ChangedKeys
from tillbook.operators.keyed import last_per_key
from tillbook.schema import ORDER_FEED, STORE_ORDERS
from tillbook.sources.tables import Tables
from tillbook.streaming.corrections import build_retraction_stream
from tillbook.streaming.sink import (
    BatchOutput,
    LiveTable,
    LiveView,
    run_stream,
    sum_by_key,
    without_retracted,
)
from tillbook.streaming.source import TriggerConfig, Streams, deduplicate_changes

IS_LATE = "received_at > changed_at + INTERVAL 6 HOURS"


def _select_overdue_orders(at_risk: DataFrame, clock: DataFrame) -> DataFrame:
    (as_of_date,) = FEED_CLOCK.fold(clock).first()
    return at_risk.select(
        "order_id",
        "store_id",
        "required_date",
        F.expr("IF(shipped_date IS NULL, 'waiting', 'shipped_late') AS state"),
        F.datediff(
            F.coalesce("shipped_date", F.lit(as_of_date)), "required_date"
        ).alias("days_overdue"),
    ).filter("days_overdue > 0")


CURRENT_ORDERS = LiveTable(
    "current_orders",
    f"{STORE_ORDERS.ddl}, change_id bigint, changed_at timestamp, changes bigint",
    partial(last_per_key, key=["order_id"], order=["changes"]),
)
ORDERS_BY_CITY = LiveTable(
    "orders_by_city",
    "city string, order_count bigint",
    lambda counts: sum_by_key("city")(counts).filter("order_count != 0"),
)
HOURLY_CHANGES = LiveTable(
    "hourly_changes",
    "hour_start timestamp, order_status int, on_time bigint, late bigint",
    sum_by_key("hour_start", "order_status"),
)
LATE_ARRIVALS = LiveTable("late_arrivals", ORDER_FEED.ddl)
FEED_CLOCK = LiveTable(
    "feed_clock", "today date", lambda dates: dates.selectExpr("max(today) AS today")
)
ORDERS_AT_RISK = LiveTable(
    "orders_at_risk",
    "order_id bigint, store_id bigint, required_date date, shipped_date date, sign bigint",
    without_retracted,
)
OVERDUE_ORDERS = LiveView(
    "overdue_orders", [ORDERS_AT_RISK, FEED_CLOCK], _select_overdue_orders
)


def stream_upsert_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest version and change count of each order into ``CURRENT_ORDERS``.

    A late-arriving change is counted but never overwrites one with a later event time.
    """
    streams = Streams(spark, data_dir, pace)
    latest = F.max(F.struct("changed_at", "change_id", *STORE_ORDERS.value_columns))
    updates = (
        deduplicate_changes(streams["order_feed"].drop("received_at"))
        .groupBy("order_id")
        .agg(latest.alias("latest"), F.count("*").alias("changes"))
        .select("order_id", "latest.*", "changes")
    )

    def write_batch(orders: DataFrame, batch: BatchOutput) -> None:
        batch.add(CURRENT_ORDERS, orders)

    return run_stream(
        streams, updates, write_batch, CURRENT_ORDERS, target, output_mode="update"
    )


def stream_orders_by_city(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``ORDERS_BY_CITY``, counting each order in the city of its latest customer.

    When an order's customer changes, it moves to the new customer's city, or is excluded if that
    customer is unknown. The customers table must not change while the target is in use.
    """
    customers = Tables(spark, data_dir)["customers"]

    def write_batch(deltas: DataFrame, batch: BatchOutput) -> None:
        deltas = batch.stage(
            "moves", without_retracted(deltas.select("customer_id", "sign"))
        )
        enriched = deltas.join(
            ChangedKeys(deltas, "customer_id").rows_of(customers), "customer_id"
        )
        counts = enriched.selectExpr("city", "sign AS order_count")
        batch.add(ORDERS_BY_CITY, ORDERS_BY_CITY.fold(counts))

    streams = Streams(spark, data_dir, pace)
    stream = build_retraction_stream(
        streams["order_feed"], ["order_id"], ["customer_id"]
    )
    return run_stream(streams, stream, write_batch, ORDERS_BY_CITY, target)


def stream_hourly_order_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``HOURLY_CHANGES``: distinct on-time and late changes per UTC hour and status.

    A change is late if it was received more than six hours after its event time. Late changes are
    also written to ``LATE_ARRIVALS``.
    """

    def write_batch(changes: DataFrame, batch: BatchOutput) -> None:
        changes = batch.stage("new_changes", changes)
        counts = changes.groupBy(
            utc_hour("changed_at").alias("hour_start"), "order_status"
        ).agg(
            F.expr(f"count_if(NOT {IS_LATE}) AS on_time"),
            F.expr(f"count_if({IS_LATE}) AS late"),
        )
        batch.add(HOURLY_CHANGES, counts)
        batch.add(LATE_ARRIVALS, changes.filter(IS_LATE))

    streams = Streams(spark, data_dir, pace)
    stream = deduplicate_changes(streams["order_feed"])
    return run_stream(streams, stream, write_batch, HOURLY_CHANGES, target)


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``OVERDUE_ORDERS``: orders "shipped_late" or "waiting" past their required date.

    The as-of date is the UTC date of the latest change seen. Each batch publishes that date, plus
    additions and retractions for its unshipped or late orders. Days overdue are computed at read
    time, so an order can become overdue without a new change and without being rewritten.
    """

    def write_batch(versions: DataFrame, batch: BatchOutput) -> None:
        versions = batch.stage("versions", versions)
        batch.merge(
            FEED_CLOCK, versions.agg(utc_day(F.max("changed_at")).alias("today"))
        )
        at_risk = versions.filter("required_date IS NOT NULL").filter(
            "shipped_date IS NULL OR shipped_date > required_date"
        )
        batch.add(ORDERS_AT_RISK, without_retracted(at_risk.drop("changed_at")))

    streams = Streams(spark, data_dir, pace)
    value_columns = ["order_id", "store_id", "required_date", "shipped_date"]
    stream = build_retraction_stream(streams["order_feed"], ["order_id"], value_columns)
    return run_stream(streams, stream, write_batch, OVERDUE_ORDERS, target)
