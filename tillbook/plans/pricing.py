"""Pricing analyses: the effect and cost of discounts, and sale prices versus catalogue prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import GROSS_TYPE, NET_TYPE, coalesce_zero
from tillbook.sources.tables import Tables


def discount_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of quantity on discount and sum discount cost per category.

    The fit uses exact integer sums, so a category with zero discount variance gets a null slope
    instead of floating-point noise.
    """
    tables = Tables(spark, data_dir)
    regression_terms = {
        "n": "1",
        "x": "percent",
        "y": "quantity",
        "xx": "percent * percent",
        "xy": "percent * quantity",
    }
    product_totals = (
        tables["order_items"]
        .filter("quantity IS NOT NULL AND discount IS NOT NULL")
        .selectExpr("*", "bigint(discount * 100) AS percent")
        .groupBy("product_id")
        .agg(
            *[
                F.expr(f"sum({term}) AS {name}")
                for name, term in regression_terms.items()
            ],
            F.expr("sum(quantity * list_price * discount) AS given"),
        )
    )
    return (
        product_totals.join(tables["products"], "product_id")
        .groupBy("category_id")
        .agg(
            *[
                F.expr(f"sum(CAST({name} AS decimal(38,0))) AS {name}")
                for name in regression_terms
            ],
            coalesce_zero(F.sum("given"), NET_TYPE).alias("discount_given"),
        )
        .join(tables.keys("categories"), "category_id")
        .selectExpr(
            "*", "try_divide(double(n * xy - x * y), double(n * xx - x * x)) AS rise"
        )
        .selectExpr(
            "category_id",
            "bigint(n) AS lines",
            "rise * 100 AS slope",
            "(double(y) - rise * double(x)) / double(n) AS intercept",
            "discount_given",
        )
    )


def sale_price_vs_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines sold below, at and above the current catalogue price per brand and year.

    ``price_gap`` is actual revenue minus revenue at current catalogue prices, before discounts.
    """
    tables = Tables(spark, data_dir)
    catalogue = tables["products"].selectExpr(
        "product_id", "brand_id", "list_price AS price_today"
    )
    price_gap = F.expr("quantity * (list_price - price_today)")
    return (
        tables["order_items"]
        .join(tables["store_orders"].filter("order_date IS NOT NULL"), "order_id")
        .join(catalogue, "product_id")
        .filter("list_price IS NOT NULL AND price_today IS NOT NULL")
        .groupBy("brand_id", F.year("order_date").alias("year"))
        .agg(
            F.expr("count_if(list_price < price_today) AS lines_below"),
            F.expr("count_if(list_price = price_today) AS lines_equal"),
            F.expr("count_if(list_price > price_today) AS lines_above"),
            coalesce_zero(F.sum(price_gap), GROSS_TYPE).alias("price_gap"),
        )
        .join(tables.keys("brands"), "brand_id")
    )
