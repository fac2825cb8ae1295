"""Demand forecasting and store replenishment planning."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.models.fitting import weighted_sum
from tillbook.operators.keyed import union_all
from tillbook.periods import FORECAST_START, PERIOD_END
from tillbook.plans.inventory import SHELF, get_demand_lines
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import Tables

_WEEKS_PER_YEAR = 365.25 / 7
_YEAR_ANGLE = f"(2 * pi() * week / {_WEEKS_PER_YEAR}D)"
_SHARE_HALF_LIFE_WEEKS = 26
_CURVE_HALF_LIFE_WEEKS = 260

# Ridge penalties, relative to the sample weight of a typical week. With weekly noise of 0.1, they
# imply prior scales of about 1 for annual growth and 0.2 for seasonality, on the log scale.
_GROWTH_PENALTY = 0.01
_SEASON_PENALTY = 0.25

# Prior strength: above this many units, a store's sales of a product outweigh the chain-wide prior.
_PRIOR_UNITS = 10


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, weeks: int = 13
) -> DataFrame:
    """Forecast weekly units per category from ``start`` and return them with the actuals.

    All earlier orders are used. Trend and annual seasonality are fitted at chain level, where the
    signal is strongest. The forecast is then allocated top-down by category share, giving the most
    weight to recent weeks and weeks in the same season.
    """
    tables = Tables(spark, data_dir)
    week = F.floor(F.datediff("order_date", F.lit(start)) / 7).cast("int")
    weekly_demand = materialize(
        tables["order_items"]
        .join(tables["store_orders"].select("order_id", week.alias("week")), "order_id")
        .filter(F.col("week") < weeks)
        .join(tables["products"], "product_id")
        .groupBy("category_id", "week")
        .agg(F.sum("quantity").alias("units"))
        .join(tables.keys("categories"), "category_id")
    )
    history = weekly_demand.filter("week < 0")
    chain_demand = (
        history.groupBy("week").agg(F.sum("units").alias("units")).filter("units > 0")
    )
    demand_curve = _fit_chain_demand(chain_demand)

    seasonal_weight = f"exp(cos({_YEAR_ANGLE} - pi() * {weeks / _WEEKS_PER_YEAR}D))"
    weight = F.expr(f"pow(2, week / {_SHARE_HALF_LIFE_WEEKS}) * {seasonal_weight}")
    # Cap the curve: a downward trend overflows if extrapolated back to a date mistyped by centuries.
    (max_units,) = chain_demand.agg(F.max("units")).first()
    (exposure,) = chain_demand.agg(
        F.sum(weight * F.least(demand_curve, F.lit(max_units)))
    ).first()
    share = F.sum(weight * F.col("units")) / (exposure or 1.0)
    return (
        tables["categories"]
        .selectExpr("category_id", f"explode(sequence(0, {weeks - 1})) AS week")
        .join(
            history.groupBy("category_id").agg(share.alias("share")),
            "category_id",
            "left",
        )
        .join(weekly_demand, ["category_id", "week"], "left")
        .select(
            "category_id",
            F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
            F.expr("coalesce(units, 0) AS actual_units"),
            F.round(F.greatest(F.col("share") * demand_curve, F.lit(0.0)), 3).alias(
                "forecast_units"
            ),
        )
    )


def _fit_chain_demand(chain_demand: DataFrame) -> Column:
    """Fit chain-wide weekly ``units`` and return an expression for the demand in any ``week``.

    Log demand is a linear trend plus two annual harmonics. Weeks are weighted by units, as in a
    Poisson fit, with exponential time decay so that an outlier order does not distort the trend.
    A short history cannot separate trend from seasonality, so ridge penalties shrink the fit toward
    the best linear trend. Their effect fades with more data, so one model suits any history length.
    """
    harmonics = [f"{fn}({k} * {_YEAR_ANGLE})" for k in (1, 2) for fn in ("sin", "cos")]
    terms = ["1D", f"(week / {_WEEKS_PER_YEAR}D)", *harmonics]
    weight = f"units * pow(2, week / {_CURVE_HALF_LIFE_WEEKS})"
    cross_products = [
        f"sum({weight} * {a} * {b})" for a in terms for b in (*terms, "ln(units)")
    ]
    mean_units, *sums = chain_demand.selectExpr(
        f"try_divide(sum({weight} * units), sum({weight}))", *cross_products
    ).first()
    if not mean_units:
        return F.lit(0.0)
    moments = np.reshape(sums, (len(terms), -1)) / mean_units
    penalties = np.diag([0, _GROWTH_PENALTY, *[_SEASON_PENALTY] * len(harmonics)])
    normal_matrix = moments[:, :-1] + penalties
    rhs = moments[:, -1]
    linear_trend = np.pad(
        np.linalg.lstsq(normal_matrix[:2, :2], rhs[:2])[0], (0, len(harmonics))
    )
    coefficients = np.linalg.lstsq(normal_matrix, rhs + penalties @ linear_trend)[0]
    return F.exp(weighted_sum([F.expr(term) for term in terms], coefficients))


@keeps_only_result
def plan_replenishment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PERIOD_END,
    cover_days: int = 28,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute store reorder quantities that cover unshipped orders and ``cover_days`` of demand.

    ``reorder_units`` is ``open_units`` + ``expected_units`` + ``safety_units`` - ``on_hand``, in
    whole units. Only positive quantities for known stores and products are returned.

    Expected demand is the trailing year's sales rate, seasonally scaled using the same period last
    year. Store-level sales are too sparse for most products, so they are shrunk toward a prior
    based on store size and product popularity. Safety stock is ``safety_factor`` standard
    deviations of Poisson demand; 1.65 gives a cycle service level of about 95%.
    """
    tables = Tables(spark, data_dir)
    age_days = F.datediff(F.lit(as_of), "order_date")
    demand = get_demand_lines(tables).select(
        *SHELF,
        F.when(F.col("shipped_date").isNull(), F.col("quantity")).alias("open_units"),
        F.when(age_days.between(0, 364), F.col("quantity")).alias("sold"),
        F.when(age_days.between(365 - cover_days, 364), F.col("quantity")).alias(
            "sold_in_season"
        ),
    )
    stock = tables["stocks"].selectExpr(*SHELF, "greatest(quantity, 0) AS on_hand")
    measures = ["on_hand", "open_units", "sold", "sold_in_season"]
    inventory = materialize(
        union_all([stock, demand])
        .groupBy(*SHELF)
        .agg(*[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures])
        .join(tables.keys("stores"), "store_id")
        .join(tables.keys("products"), "product_id")
    )
    chain_sold, season_sold = inventory.selectExpr(
        "sum(sold)", "sum(sold_in_season)"
    ).first()
    season_share = season_sold / chain_sold if season_sold else cover_days / 365

    store_totals = materialize(
        inventory.groupBy("store_id").agg(F.sum("sold").alias("store_sold"))
    )
    # Each window partition is bounded: a product has one row per store.
    product_sold = F.sum("sold").over(Window.partitionBy("product_id"))
    prior_mean = product_sold * (F.col("store_sold") / (chain_sold or 1))
    annual_demand = (
        prior_mean * (F.col("sold") + _PRIOR_UNITS) / (prior_mean + _PRIOR_UNITS)
    )
    expected_units = F.round(annual_demand * season_share, 2)
    return (
        inventory.join(store_totals, "store_id")
        .select(*SHELF, "on_hand", "open_units", expected_units.alias("expected_units"))
        .withColumn(
            "safety_units", F.round(safety_factor * F.sqrt("expected_units"), 2)
        )
        .withColumn(
            "reorder_units",
            F.expr(
                "open_units + bigint(round(expected_units + safety_units)) - on_hand"
            ),
        )
        .filter("reorder_units > 0")
    )
