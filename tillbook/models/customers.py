"""Customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models.fitting import (
    assemble_features,
    fit_logistic_regression,
    standardise_features,
)
from tillbook.periods import LEARNING_CUTOFF, PERIOD_END
from tillbook.plans.totals import totals_per_customer
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import Tables

_SEEDS = range(10)


def segment_customers(
    spark: SparkSession, data_dir: str, segments: int = 5, last_day: date = PERIOD_END
) -> DataFrame:
    """Cluster customers with orders up to ``last_day`` using k-means on RFM features.

    Recency, frequency and spend are log-transformed and standardised so that no feature dominates.
    Segments are numbered by descending mean log spend, which keeps labels stable across runs.
    """
    tables = Tables(spark, data_dir)
    orders = tables["store_orders"].filter(F.col("order_date") <= last_day)
    days_since = F.datediff(F.lit(last_day + timedelta(days=1)), "last_order").alias(
        "days_since"
    )
    customers = materialize(
        totals_per_customer(tables, orders).select(
            "customer_id", days_since, "orders", "net"
        )
    )
    rfm_exprs = ["log1p(days_since)", "log1p(orders)", "log1p(greatest(net, 0))"]
    segments = customers.selectExpr(*rfm_exprs).distinct().limit(segments).count()
    if segments < 2:
        return customers.withColumn("segment", F.lit(1))

    train_df = customers.select(
        "*", assemble_features(standardise_features(customers, rfm_exprs))
    )
    # Retry with a new seed in the rare case that k-means produces an empty cluster.
    for seed in _SEEDS:
        model = KMeans(k=segments, seed=seed, tol=0.01, maxIter=60).fit(train_df)
        clustered = model.transform(train_df)
        spend = dict(
            clustered.groupBy("prediction").agg(F.avg(F.expr(rfm_exprs[-1]))).collect()
        )
        if len(spend) == segments:
            break
    clusters_by_spend = F.lit(sorted(spend, key=spend.get, reverse=True))
    segment = F.array_position(clusters_by_spend, F.col("prediction")).cast("int")
    return clustered.select(*customers.columns, segment.alias("segment"))


@keeps_only_result
def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LEARNING_CUTOFF,
    horizon_days: int = 184,
) -> DataFrame:
    """Predict each customer's probability of ordering again within ``horizon_days`` of ``cutoff``.

    Only customers with an order before the cutoff are scored. A logistic regression is trained on
    a snapshot taken one horizon earlier, so its labels are known by the cutoff. ``ordered_again``
    is the actual outcome.
    """
    tables = Tables(spark, data_dir)
    train_cutoff = cutoff - timedelta(days=horizon_days)
    snapshots = materialize(
        tables["store_orders"]
        .select(
            "customer_id",
            "order_date",
            F.explode(F.lit([train_cutoff, cutoff])).alias("as_of"),
        )
        .selectExpr("customer_id", "as_of", "datediff(as_of, order_date) AS age")
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr("count_if(age > 0) AS past_orders"),
            F.expr("count_if(age BETWEEN 1 AND 182) AS last_half_year"),
            F.expr("count_if(age BETWEEN 1 AND 365) AS last_year"),
            F.expr("min(age) FILTER (WHERE age > 0) AS silence"),
            F.expr("max(age) AS tenure"),
            F.expr(f"bool_or(-age BETWEEN 0 AND {horizon_days - 1}) AS ordered_again"),
        )
        .filter("past_orders > 0")
        .join(tables.keys("customers"), "customer_id")
    )
    feature_cols = ["past_orders", "last_half_year", "last_year", "silence", "tenure"]
    orders_missed = "silence * past_orders / tenure"
    is_train = F.col("as_of") == train_cutoff
    train_df = snapshots.filter(is_train).selectExpr(
        "*", "int(ordered_again) AS label", "1 AS weight"
    )
    features = standardise_features(
        train_df, [f"log1p({expr})" for expr in (*feature_cols, orders_missed)]
    )
    probability = fit_logistic_regression(train_df, features).alias("probability")
    return snapshots.filter(~is_train).select(
        "customer_id", "past_orders", probability, "ordered_again"
    )
