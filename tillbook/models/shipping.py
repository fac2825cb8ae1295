"""Late shipment prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models.fitting import fit_logistic_regression
from tillbook.periods import LEARNING_CUTOFF
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import Tables

# Features available at order time, in addition to the store.
_CIRCUMSTANCES = {
    "month": "month(order_date)",
    "weekday": "dayofweek(order_date)",
    "days_promised": "least(greatest(datediff(required_date, order_date), -1), 30)",
}
_TERMS = [
    "coalesce(store_lateness, 0)",
    "int(days_promised < 0)",
    "days_promised",
    "ln(days_promised + 2)",
    *[
        f"{fn}({harmonic} * pi() * month / 6)"
        for harmonic in (1, 2)
        for fn in ("sin", "cos")
    ],
    *[f"int(weekday = {day})" for day in range(2, 8)],
]

# Prior strength: above this many shipped orders, a store's history outweighs the chain-wide prior.
_PRIOR_ORDERS = 5


@keeps_only_result
def predict_late_shipment(
    spark: SparkSession, data_dir: str, cutoff: date = LEARNING_CUTOFF
) -> DataFrame:
    """Predict the probability that each order placed from ``cutoff`` ships after its required date.

    A logistic regression on store history, season, weekday and promised lead time is trained on
    orders shipped before the cutoff. Orders with identical features are pre-aggregated into
    weighted rows, so fitting cost does not grow with order volume. ``late`` is the actual outcome,
    if known.
    """
    orders = (
        Tables(spark, data_dir)["store_orders"]
        .filter("required_date IS NOT NULL")
        .selectExpr(
            "*",
            "shipped_date > required_date AS late",
            *[f"{expr} AS {name}" for name, expr in _CIRCUMSTANCES.items()],
        )
    )
    train_df = materialize(
        orders.filter((F.col("order_date") < cutoff) & (F.col("shipped_date") < cutoff))
        .groupBy("store_id", *_CIRCUMSTANCES, F.expr("int(late) AS label"))
        .agg(F.count("*").alias("weight"))
    )
    store_effects = materialize(_estimate_store_effects(train_df))
    probability = fit_logistic_regression(
        train_df.join(store_effects, "store_id", "left"), [*map(F.expr, _TERMS)]
    )
    return (
        orders.filter(F.col("order_date") >= cutoff)
        .join(store_effects, "store_id", "left")
        .select("order_id", probability.alias("probability"), "late")
    )


def _estimate_store_effects(train_df: DataFrame) -> DataFrame:
    """Estimate each store's smoothed log odds ratio of shipping late, relative to the chain."""
    counts = [
        F.expr("sum(weight * label) AS late"),
        F.expr("sum(weight * (1 - label)) AS on_time"),
    ]
    chain_counts = train_df.agg(*counts).fillna(0).first()
    rate = (chain_counts.late + 1) / (chain_counts.late + chain_counts.on_time + 2)
    odds_ratio = (F.col("late") / rate + _PRIOR_ORDERS) / (
        F.col("on_time") / (1 - rate) + _PRIOR_ORDERS
    )
    store_counts = train_df.groupBy("store_id").agg(*counts)
    return store_counts.select("store_id", F.log(odds_ratio).alias("store_lateness"))
