"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.keyed import union_all
from tillbook.operators.sizing import bounded_tasks
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import Tables


@keeps_only_result
def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, for cross-selling.

    ``confidence_ab`` is the fraction of baskets with product a that also contain b. ``lift`` is the
    ratio of observed co-occurrence to that expected if the products were independent.
    """
    basket_items = _get_basket_items(Tables(spark, data_dir))
    item_counts, pair_counts = find_frequent_itemsets(
        basket_items, min_baskets, max_size=2
    )
    with bounded_tasks(spark, basket_items.count()):
        total_baskets = basket_items.select("basket").distinct().count()
    return (
        pair_counts.toDF("product_a", "product_b", "together")
        .join(item_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(item_counts.toDF("product_b", "baskets_b"), "product_b")
        .selectExpr(
            "product_a",
            "product_b",
            "together",
            "baskets_a",
            "baskets_b",
            "together / baskets_a AS confidence_ab",
            "together / baskets_b AS confidence_ba",
            f"double(together) * {total_baskets} / (double(baskets_a) * baskets_b) AS lift",
        )
    )


@keeps_only_result
def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Find sets of two or more products in at least ``min_baskets`` baskets, for bundling.

    Each set's product ids are in ascending order, padded with nulls up to ``max_size``.
    """
    if max_size < 2:
        raise ValueError("A set has at least two products.")
    itemsets_by_size = find_frequent_itemsets(
        _get_basket_items(Tables(spark, data_dir)), min_baskets, max_size
    )
    bundles = union_all(
        df.withColumn("set_size", F.lit(size))
        for size, df in enumerate(itemsets_by_size[1:], start=2)
    )
    product_cols = [f"item_{i} AS product_{i}" for i in range(1, max_size + 1)]
    return bundles.selectExpr(*product_cols, "set_size", "baskets")


def _get_basket_items(tables: Tables) -> DataFrame:
    order_items = tables["order_items"].filter("product_id IS NOT NULL")
    with bounded_tasks(tables.spark, order_items.count()):
        return materialize(
            order_items.selectExpr(
                "order_id AS basket", "product_id AS item"
            ).distinct()
        )
