"""Top-N product recommendations per customer.

The model assumes a customer picks a category by preference, then a product by its popularity in
that category. Preferences come from past purchases, smoothed toward the chain-wide distribution
(a Dirichlet-multinomial model). The prior strength is estimated from variation between customers.

Products in a category therefore rank the same for every customer. The best candidates must be near
the top of a category the customer has bought from, or of the overall ranking, so the exact top N
can be found without scoring every customer-product pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.keyed import top_n_per_key
from tillbook.operators.ordered import OrderedGroups
from tillbook.periods import LEARNING_CUTOFF
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import Tables

# Key of a popularity ranking (products by buyer count). There is one per category and one overall.
_CHART = ["overall", "category_id"]
_PLACES_PER_ROW = 10_000


@keeps_only_result
def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = LEARNING_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend the top unpurchased products to each customer who bought before ``cutoff``.

    Only purchases before the cutoff are used. Within a customer's list, ``score`` is proportional
    to the probability that the product is their next purchase.
    """
    purchases = materialize(_get_distinct_purchases(Tables(spark, data_dir), cutoff))
    preferences = materialize(
        _expand_to_rankings(purchases, "customer_id")
        .groupBy("customer_id", *_CHART)
        .agg(F.count("*").alias("bought"))
    )
    totals = preferences.filter("overall").selectExpr(
        "ifnull(sum(bought), 1)", "ifnull(max(bought), 0)"
    )
    total_purchases, max_purchases = totals.first()
    rankings = materialize(
        _build_popularity_rankings(purchases).filter(
            F.col("place") <= max_purchases + count
        )
    )
    affinity = F.expr("IF(overall, 0, bought / chart_buyers)")
    score = F.col("buyers") * (
        affinity + _estimate_prior_strength(preferences) / total_purchases
    )
    candidates = (
        _get_candidate_ranks(
            _with_score_lower_bound(preferences, rankings, score, count), count
        )
        .join(rankings, [*_CHART, "place"])
        .filter(score >= F.col("assured"))
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    top_n = top_n_per_key(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], count, "position"
    )
    return top_n.select("customer_id", "position", "product_id", "score")


def _get_distinct_purchases(tables: Tables, cutoff: date) -> DataFrame:
    """Return the distinct customer-product pairs purchased before ``cutoff``, with their category."""
    orders = tables["store_orders"].filter(F.col("order_date") < cutoff)
    # Join on order_id last so that deduplication gets its own shuffle. Reusing the shuffle of a
    # customer or product join would prevent Spark from splitting skewed partitions.
    return (
        tables["order_items"]
        .join(tables["products"], "product_id")
        .join(orders.join(tables.keys("customers"), "customer_id"), "order_id")
        .select("customer_id", "product_id", "category_id")
        .distinct()
    )


def _expand_to_rankings(rows: DataFrame, *columns: str) -> DataFrame:
    """Emit each row once for the overall ranking and once for its category's ranking, if any."""
    ranking_keys = "stack(2, true, 0L, false, category_id) AS (overall, category_id)"
    return rows.selectExpr(*columns, ranking_keys).filter("category_id IS NOT NULL")


def _build_popularity_rankings(purchases: DataFrame) -> DataFrame:
    buyer_counts = purchases.groupBy("product_id", "category_id").agg(
        F.count("*").alias("buyers")
    )
    ranking = OrderedGroups(_CHART, [F.desc("buyers"), "product_id"])
    return ranking.scan(
        ranking.slice(_expand_to_rankings(buyer_counts, "product_id", "buyers")),
        running={"place": F.lit(1)},
        overall={"chart_buyers": F.col("buyers")},
    ).select(*_CHART, "place", "product_id", "buyers", "chart_buyers")


def _estimate_prior_strength(preferences: DataFrame) -> float:
    """Estimate the concentration of the chain-wide Dirichlet prior, as a purchase pseudo-count.

    Uses the method of moments, comparing how often two purchases by the same customer share a
    category with how often any two purchases do.
    """
    category_counts = preferences.filter("NOT overall")
    within_customer = (
        category_counts.groupBy("customer_id")
        .agg(F.expr("sum(bought) AS n"), F.expr("sum(bought * (bought - 1)) AS alike"))
        .selectExpr("'within' AS kind", "avg(try_divide(alike, n * (n - 1))) AS alike")
    )
    baseline = (
        category_counts.groupBy("category_id")
        .agg(F.expr("double(sum(bought)) AS n"))
        .selectExpr("'chance' AS kind", "sum(n * n) / (sum(n) * sum(n)) AS alike")
    )
    match_rates = dict(within_customer.union(baseline).fillna(0.0).collect())
    excess_rate = max(match_rates["within"] - match_rates["chance"], 0.001)
    return round(max((1 - match_rates["within"]) / excess_rate, 0.1), 3)


def _with_score_lower_bound(
    preferences: DataFrame, rankings: DataFrame, score: Column, count: int
) -> DataFrame:
    """Add ``assured``, a lower bound on the scores of a customer's top ``count`` recommendations.

    The top ``bought + count`` products of a ranking include at least ``count`` unpurchased ones.
    Candidates from any ranking that score below the last of them can be pruned before the shuffles.
    """
    boundary_ranks = preferences.withColumn("place", F.col("bought") + count)
    # Each window partition is bounded: a customer has one row per ranking.
    lower_bound = F.coalesce(
        F.max("last_score").over(Window.partitionBy("customer_id")), F.lit(0.0)
    )
    return (
        boundary_ranks.join(rankings, [*_CHART, "place"], "left")
        .select(*preferences.columns, score.alias("last_score"))
        .select(*preferences.columns, lower_bound.alias("assured"))
    )


def _get_candidate_ranks(preferences: DataFrame, count: int) -> DataFrame:
    """Generate enough top ranks per customer and ranking to include ``count`` unpurchased products.

    A customer who has bought most of the catalogue needs a very large range, so it is split into
    chunks that are exploded by separate tasks.
    """
    depth = f"bought + {count}"
    return (
        preferences.selectExpr(
            "*", f"explode(sequence(1L, {depth}, {_PLACES_PER_ROW}L)) AS start"
        )
        .hint("rebalance", "customer_id", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_PLACES_PER_ROW - 1}, {depth}))) AS place",
        )
    )
