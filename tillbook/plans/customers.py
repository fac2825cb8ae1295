"""Customer analyses: RFM scoring, cohort retention, reorder gaps and identity resolution."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import NET_TYPE, coalesce_zero
from tillbook.operators.components import connected_components, link_by_shared_value
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.quantiles import exact_quantiles
from tillbook.plans.totals import totals_per_customer, with_net_amount
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import Tables


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value.

    A score is the value's quintile across all customers. Tied values share the lowest score that
    any of them would get.
    """
    tables = Tables(spark, data_dir)
    orders = tables["store_orders"].filter("order_date IS NOT NULL")
    customers = materialize(totals_per_customer(tables, orders))
    measures = {
        "recency_score": F.unix_date("last_order").cast(NET_TYPE),
        "frequency_score": F.col("orders").cast(NET_TYPE),
        "monetary_score": F.col("net"),
    }
    quintiles = exact_quantiles(customers, measures, parts=5)
    return customers.withColumns(
        {
            name: sum(
                ((value > threshold).cast("int") for threshold in quintiles[name]),
                F.lit(1),
            )
            for name, value in measures.items()
        }
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    tables = Tables(spark, data_dir)
    # Both windows have at most one row per month in each partition.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        tables["store_orders"]
        .filter("order_date IS NOT NULL")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.count("*").alias("orders"))
        .join(tables.keys("customers"), "customer_id")
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("orders").alias("orders"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and cumulative spend."""
    tables = Tables(spark, data_dir)
    valid_orders = tables["store_orders"].filter(
        "order_date IS NOT NULL AND customer_id IS NOT NULL"
    )
    orders = (
        with_net_amount(valid_orders, tables["order_items"])
        .join(tables.keys("customers"), "customer_id")
        .select("order_id", "customer_id", "order_date", "net")
    )
    customer_groups = OrderedGroups(["customer_id"], ["order_date", "order_id"])
    return customer_groups.scan(
        customer_groups.spread(orders, sized_like=valid_orders),
        running={"order_no": F.lit(1), "net_to_date": F.col("net")},
        previous={
            "previous_order_id": F.col("order_id"),
            "previous_date": F.col("order_date"),
        },
    ).selectExpr(
        "order_id",
        "customer_id",
        "order_no",
        "previous_order_id",
        "datediff(order_date, previous_date) AS days_since_previous",
        "net_to_date",
    )


@keeps_only_result
def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or phone number, directly or transitively.

    Emails are trimmed and ASCII-lowercased, and phone numbers are reduced to digits. ``group_id``
    is the group's lowest ``customer_id``, and ``group_orders`` counts the orders of all members.
    """
    tables = Tables(spark, data_dir)
    email = f"translate(trim(email), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    phone = "regexp_replace(phone, '[^0-9]+', '')"
    contacts = (
        tables["customers"]
        .selectExpr(
            "customer_id AS node",
            f"posexplode(array({email}, {phone})) AS (kind, value)",
        )
        .filter("value != ''")
    )
    components = connected_components(link_by_shared_value(contacts, ["kind", "value"]))
    order_counts = (
        tables["store_orders"].groupBy("customer_id").agg(F.count("*").alias("orders"))
    )
    members = components.toDF("customer_id", "linked_to")
    group_totals = (
        members.join(order_counts, "customer_id", "left")
        .groupBy("linked_to")
        .agg(F.count("*").alias("members"), F.sum("orders").alias("members_orders"))
    )
    return (
        tables.keys("customers")
        .join(order_counts, "customer_id", "left")
        .join(
            members.join(prepare_for_skew_join(group_totals), "linked_to"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            F.coalesce("linked_to", "customer_id").alias("group_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            coalesce_zero(F.coalesce("members_orders", "orders")).alias("group_orders"),
        )
    )
