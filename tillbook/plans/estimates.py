"""Approximate metrics from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import NET_TYPE
from tillbook.operators.ordered import number_rows
from tillbook.plans.totals import totals_per_order
from tillbook.sources.releases import new_release
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# The standard error is 0.8% with 2^14 HyperLogLog registers, and 0.55% with 2^15 theta entries.
HLL_BITS = 14
THETA_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch of this capacity overcounts by less than 1/37,000 of all rows.
TRACKED_PRODUCTS = 90_000
BEST_SELLER_SHARE = 10_000
_SKETCHES_PER_MERGE = 256


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct purchasing customers per store and month, with subtotals and a grand total.

    One sketch per store and month is saved as ``customer_sketches``. All estimates derive from
    these sketches, so later rollups do not need to rescan the orders.
    """
    sketches = (
        Tables(spark, data_dir)["store_orders"]
        .filter(
            "customer_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL"
        )
        .groupBy("store_id", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
        )
    )
    with new_release(spark, target) as release:
        return combine_customer_sketches(release.write("customer_sketches", sketches))


def combine_customer_sketches(sketches: DataFrame) -> DataFrame:
    """Cube order and customer counts from any saved sketches. A null store or month means all."""
    return sketches.cube("store_id", "month").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of net order value per store. Each is an observed order value."""
    tables = Tables(spark, data_dir)
    orders = (
        totals_per_order(tables["order_items"])
        .filter("net IS NOT NULL")
        .join(tables["store_orders"], "order_id")
    )
    quantiles = F.percentile_approx(
        "net", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        orders.groupBy("store_id")
        .agg(F.count("*").alias("orders"), quantiles.alias("values"))
        .join(tables.keys("stores"), "store_id")
        .select("store_id", "orders", F.posexplode("values").alias("place", "value"))
        .select(
            "store_id",
            F.get(F.lit(list(percents)), "place").alias("percent"),
            "orders",
            F.col("value").cast(NET_TYPE).alias("order_value"),
        )
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products on more than one in 10,000 order lines, without counting every product.

    The sketch never undercounts, so there are no false negatives; a few products just below the
    threshold may be included. Per-task sketches are merged in two stages, so no task gets them all.
    """
    # Upper bound on the number of products whose estimate can exceed the threshold.
    max_candidates = 2 * BEST_SELLER_SHARE
    return (
        Tables(spark, data_dir)["order_items"]
        .filter("product_id IS NOT NULL")
        .selectExpr(
            "product_id", f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS tier"
        )
        .groupBy("tier")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS}) AS sketch"
            ),
            F.expr("count(*) AS lines"),
        )
        # Spark cannot combine zero sketches. Group by a constant so empty input yields no groups.
        .groupBy(F.lit("all tiers"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS}) AS sketch"),
            F.expr("sum(lines) AS total_lines"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_lines"
        )
        .toDF("product_id", "lines", "total_lines")
        .filter(f"lines * {BEST_SELLER_SHARE} > total_lines")
    )


def approx_store_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of stores.

    Orders are aggregated to one sketch per store first, which avoids a customer-level self-join.
    """
    tables = Tables(spark, data_dir)
    sketches = materialize(
        tables["store_orders"]
        .filter("customer_id IS NOT NULL")
        .join(tables.keys("stores"), "store_id")
        .groupBy("store_id")
        .agg(F.theta_sketch_agg("customer_id", THETA_BITS).alias("sketch"))
    )
    stores = number_rows(sketches, ["store_id"], "place")
    pairs = (
        stores.filter("place > 1")
        .selectExpr("explode(sequence(1, place - 1)) AS place_a", "place AS place_b")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", THETA_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        pairs.join(stores.toDF("store_a", "sketch_a", "place_a"), "place_a")
        .join(stores.toDF("store_b", "sketch_b", "place_b"), "place_b")
        .select(
            "store_a",
            "store_b",
            union_size.alias("either_store"),
            intersection_size.alias("both_stores"),
        )
        .withColumn("both_stores", F.least("both_stores", "either_store"))
    )
