"""Sales analyses by period, product, category and brand. All order statuses are included."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_date_range, month_start
from tillbook.functions.money import GROSS_TYPE, NET_TYPE, line_net, coalesce_zero
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.operators.keyed import top_n_per_key, union_all
from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.skew import has_hot_key, probe
from tillbook.periods import PERIOD_END, PERIOD_START
from tillbook.plans.totals import totals_per_order
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# A product gets the first class whose bound exceeds the sales share (%) of higher-ranked products.
ABC_BOUNDS = {"A": 80, "B": 95, "C": 100}


def monthly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, gross and net sales per store and month, with prior-year net."""
    tables = Tables(spark, data_dir)
    month_index = F.year("month") * 12 + F.month("month")
    prior_year_window = (
        Window.partitionBy("store_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        totals_per_order(tables["order_items"])
        .join(tables["store_orders"].filter("order_date IS NOT NULL"), "order_id")
        .groupBy("store_id", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("gross").cast(GROSS_TYPE).alias("gross"),
            F.sum("net").cast(NET_TYPE).alias("net"),
        )
        .join(tables["stores"], "store_id")
        .select("store_id", "month", "store_name", "orders", "units", "gross", "net")
        .withColumn("net_year_before", F.max("net").over(prior_year_window))
    )


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net sales by year, category and brand, with subtotals and a grand total.

    ``level`` is the number of dimensions a row is grouped by, which distinguishes a subtotal from
    a group with a null name. ``orders`` is the distinct count of orders with a line in the group.
    """
    tables = Tables(spark, data_dir)
    dimensions = ["year", "category_name", "brand_name"]
    sales_by_level = (
        _sales_per_year_category_and_brand(tables)
        .join(tables["categories"], "category_id", "left")
        .join(tables["brands"], "brand_id", "left")
        .selectExpr(
            "*",
            "posexplode(array(in_year, in_year, in_category, in_brand)) AS (level, orders)",
        )
    )
    empty_grand_total = spark.range(1, numPartitions=1).selectExpr("0 AS level")
    grouping_cols = [
        F.when(F.col("level") > index, F.col(name)).alias(name)
        for index, name in enumerate(dimensions)
    ]
    return (
        union_all([sales_by_level, empty_grand_total])
        .groupBy("level", *grouping_cols)
        .agg(
            coalesce_zero(F.sum("lines")).alias("lines"),
            coalesce_zero(F.sum("orders")).alias("orders"),
            coalesce_zero(F.sum("net"), NET_TYPE).alias("net"),
        )
    )


def daily_sales_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Compute daily net sales per store, with trailing 7-day, 28-day and year-to-date totals."""
    tables = Tables(spark, data_dir)
    lookback_start = min(
        first_day - timedelta(days=27), first_day.replace(month=1, day=1)
    )
    orders = tables["store_orders"].filter(
        F.col("order_date").between(lookback_start, last_day)
    )
    daily_sales = (
        totals_per_order(tables["order_items"])
        .join(orders, "order_id")
        .groupBy("store_id", F.col("order_date").alias("day"))
        .agg(F.sum("net").alias("net"))
    )
    # Window partitions have one row per calendar day, regardless of a store's sales volume.
    daily_window = Window.partitionBy("store_id").orderBy("day")
    ytd_window = Window.partitionBy("store_id", F.year("day")).orderBy("day")
    return (
        tables["stores"]
        .select("store_id", explode_date_range(lookback_start, last_day).alias("day"))
        .join(daily_sales, ["store_id", "day"], "left")
        .withColumn("net", coalesce_zero("net", NET_TYPE))
        .withColumns(
            {
                "net_7d": F.sum("net").over(daily_window.rowsBetween(-6, 0)),
                "net_28d": F.sum("net").over(daily_window.rowsBetween(-27, 0)),
                "net_ytd": F.sum("net").over(ytd_window),
            }
        )
        .filter(F.col("day") >= first_day)
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top products by net sales per category and year, breaking ties by lowest ID."""
    tables = Tables(spark, data_dir)
    sales = (
        tables["order_items"]
        .filter(
            "quantity IS NOT NULL AND list_price IS NOT NULL AND discount IS NOT NULL"
        )
        .join(tables["store_orders"].filter("order_date IS NOT NULL"), "order_id")
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_net()).cast(NET_TYPE).alias("net"),
        )
        .join(tables["products"], "product_id")
    )
    sort_order = [F.desc("net"), "product_id"]
    return (
        top_n_per_key(sales, ["category_id", "year"], sort_order, count, "position")
        .join(tables.keys("categories"), "category_id")
        .select(
            "category_id",
            "year",
            "position",
            "product_id",
            "product_name",
            "units",
            "net",
        )
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes by cumulative share of net sales, ranking products in descending order.

    Class A covers the first 80% of sales, B the next 15% and C the rest. Products with zero or
    negative net sales get the class "none" and a null position.
    """
    tables = Tables(spark, data_dir)
    sales = (
        tables["order_items"].groupBy("product_id").agg(F.sum(line_net()).alias("net"))
    )
    products = (
        tables.keys("products")
        .join(sales, "product_id", "left")
        .withColumn("net", coalesce_zero("net", NET_TYPE))
    )
    ranking = OrderedGroups([], [F.desc("net"), "product_id"])
    when_clauses = " ".join(
        f"WHEN (net_so_far - net) * 100 < earnings * {bound} THEN '{name}'"
        for name, bound in ABC_BOUNDS.items()
    )
    return ranking.scan(
        ranking.spread(products),
        running={"position": F.lit(1), "net_so_far": F.col("net")},
        overall={"earnings": F.greatest("net", F.lit(0))},
    ).selectExpr(
        "product_id",
        "net",
        "IF(net > 0, position, NULL) AS position",
        "IF(net > 0, double(net_so_far - net) / double(earnings), NULL) AS share_before",
        f"CASE WHEN net <= 0 THEN 'none' {when_clauses} END AS abc_class",
    )


def _sales_per_year_category_and_brand(tables: Tables) -> DataFrame:
    """Aggregate ``lines``, ``net`` and three additive order counts per year, category and brand.

    Each order is counted only at its first occurrence: once overall for ``in_year``, once per
    category for ``in_category``, and once per category and brand for ``in_brand``. Sorting each
    order's lines once avoids a distinct count and its shuffle at every rollup level.
    """
    group_keys = ["category_id", "brand_id"]
    products = tables["products"].select("product_id", *group_keys)
    products = _canonicalize_keys_by_name(
        products, tables["categories"], "category_id", "category_name"
    )
    products = _canonicalize_keys_by_name(
        products, tables["brands"], "brand_id", "brand_name"
    )

    sales = tables["order_items"].join(materialize(products), "product_id")
    agg_exprs = [F.count("*").alias("lines"), F.sum(line_net()).alias("net")]
    if has_hot_key(probe(tables["order_items"]), ["order_id"]):
        # Limit skew by pre-aggregating each order per category and brand, at one extra shuffle.
        sales = sales.groupBy("order_id", *group_keys).agg(*agg_exprs)
        agg_exprs = [F.sum("lines").alias("lines"), F.sum("net").alias("net")]

    order_window = Window.partitionBy("order_id").orderBy(*group_keys)
    is_new_order = F.col("before").isNull()
    is_new_category = is_new_order | ~F.col("before.category_id").eqNullSafe(
        F.col("category_id")
    )
    is_new_brand = is_new_category | ~F.col("before.brand_id").eqNullSafe(
        F.col("brand_id")
    )
    return (
        sales.withColumn("before", F.lag(F.struct(*group_keys)).over(order_window))
        .join(tables["store_orders"], "order_id")
        .groupBy(F.year("order_date").alias("year"), *group_keys)
        .agg(
            *agg_exprs,
            F.count_if(is_new_order).alias("in_year"),
            F.count_if(is_new_category).alias("in_category"),
            F.count_if(is_new_brand).alias("in_brand"),
        )
    )


def _canonicalize_keys_by_name(
    products: DataFrame, parents: DataFrame, key: str, name_col: str
) -> DataFrame:
    """Replace ``key`` with the lowest parent key of the same name, or null if the name is unknown.

    This allows grouping order lines by name while carrying only the numeric key.
    """
    min_key = F.min(key).over(Window.partitionBy(name_col)).alias("namesake")
    key_map = prepare_for_skew_join(
        parents.filter(F.col(name_col).isNotNull()).select(key, min_key)
    )
    return (
        products.join(key_map, key, "left").drop(key).withColumnRenamed("namesake", key)
    )
