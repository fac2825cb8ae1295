"""Fulfilment analyses: shipping delays and order backlog by store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_date_range
from tillbook.functions.money import coalesce_zero
from tillbook.periods import PERIOD_END, PERIOD_START
from tillbook.sources.tables import Tables


def shipping_delays_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, shipped and late order counts and days to ship, per store and year.

    The median and the 95th percentile are exact. They are computed from a histogram of days to
    ship, so no task has to sort a store's orders.
    """
    tables = Tables(spark, data_dir)
    histogram = (
        tables["store_orders"]
        .filter("order_date IS NOT NULL")
        .groupBy(
            "store_id",
            F.year("order_date").alias("year"),
            F.datediff("shipped_date", "order_date").alias("days"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count("shipped_date").alias("shipped"),
            F.expr("count_if(shipped_date > required_date) AS late"),
        )
    )
    store_year_window = Window.partitionBy("store_id", "year")

    def percentile(percent: int) -> Column:
        return F.expr(
            f"min(days) FILTER (WHERE shipped_by * 100 >= all_shipped * {percent})"
        )

    return (
        histogram.withColumns(
            {
                "shipped_by": F.sum("shipped").over(store_year_window.orderBy("days")),
                "all_shipped": F.sum("shipped").over(store_year_window),
            }
        )
        .groupBy("store_id", "year")
        .agg(
            *[F.sum(name).alias(name) for name in ("orders", "shipped", "late")],
            F.expr("try_divide(sum(days * shipped), sum(shipped)) AS avg_days"),
            percentile(50).alias("median_days"),
            percentile(95).alias("p95_days"),
        )
        .join(tables.keys("stores"), "store_id")
    )


def daily_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Count each store's open and overdue orders at the end of every day.

    An order is open from its order date until the day before it ships, and overdue once its
    required date has passed. The counts are running sums of +1 at each interval's start and -1 at
    its end, so the cost does not grow with how long orders stay open.
    """
    tables = Tables(spark, data_dir)
    daily_deltas = (
        tables["store_orders"]
        .filter("order_date IS NOT NULL")
        .selectExpr(
            "store_id",
            "shipped_date",
            """stack(2, 'open', order_date,
                        'overdue', IF(required_date < order_date, order_date, required_date + 1))
               AS (span, since)""",
        )
        .filter("since IS NOT NULL AND (shipped_date IS NULL OR shipped_date > since)")
        .selectExpr(
            "store_id", "span", "stack(2, since, 1, shipped_date, -1) AS (day, step)"
        )
        .filter(F.col("day") <= last_day)
        .groupBy("store_id", F.greatest("day", F.lit(first_day)).alias("day"))
        .agg(
            F.expr("sum(step) FILTER (WHERE span = 'open') AS open_orders"),
            F.expr("sum(step) FILTER (WHERE span = 'overdue') AS overdue_orders"),
        )
    )
    running_window = Window.partitionBy("store_id").orderBy("day")
    return (
        tables["stores"]
        .select("store_id", explode_date_range(first_day, last_day).alias("day"))
        .join(daily_deltas, ["store_id", "day"], "left")
        .withColumns(
            {
                name: coalesce_zero(F.sum(name).over(running_window))
                for name in ("open_orders", "overdue_orders")
            }
        )
    )
