"""Anomaly detection for order discounts, prices and quantities.

Baselines are computed per ``desk``, a (store, seller) pair. Orders with a null store, and those
with a null or unknown seller, form separate groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import prepare_for_skew_join
from tillbook.sources.scratch import materialize, workspace
from tillbook.sources.tables import Tables

# Prior strength: above this many order lines, a group's own data outweighs its parent's baseline
# (the store for a desk, the chain for a store).
_PRIOR_LINES = 100


@dataclass(frozen=True)
class _Signal:
    """An order line metric. Its statistics are stored in columns named ``<name>_<statistic>``."""

    name: str
    value: str
    is_logarithm: bool
    least_spread: float

    def summaries(self) -> list[Column]:
        value = F.col(self.name)
        return [
            F.count(value).alias(f"{self.name}_count"),
            F.sum(value).alias(f"{self.name}_sum"),
            F.sum(value * value).alias(f"{self.name}_squares"),
            F.min(value).alias(f"{self.name}_min"),
            F.max(value).alias(f"{self.name}_max"),
        ]

    def score(self) -> Column:
        """Return the absolute z-score of an order's most extreme line."""
        variance = self._column("mean_square") - self._column("mean") * self._column(
            "mean"
        )
        stddev = F.sqrt(F.greatest(variance, F.lit(self.least_spread**2)))
        return F.abs(self._extreme() - self._column("mean")) / stddev

    def finding(self) -> Column:
        return F.struct(
            self.score().alias("score"),
            F.lit(self.name).alias("signal"),
            self._in_own_unit(self._extreme()).alias("observed"),
            self._in_own_unit(self._column("mean")).alias("usual"),
        )

    def _extreme(self) -> Column:
        minimum, mean, maximum = map(self._column, ("min", "mean", "max"))
        return F.when(mean - minimum > maximum - mean, minimum).otherwise(maximum)

    def _in_own_unit(self, value: Column) -> Column:
        return F.exp(value) if self.is_logarithm else value

    def _column(self, statistic: str) -> Column:
        return F.col(f"{self.name}_{statistic}")


# Prices and quantities vary multiplicatively, so they are log-transformed. Returned items use their
# absolute quantity.
_SIGNALS = (
    _Signal("discount", "double(discount)", is_logarithm=False, least_spread=0.02),
    _Signal(
        "price_ratio",
        "ln(IF(list_price <= 0, 0.01, list_price)) - ln(catalogue_price)",
        is_logarithm=True,
        least_spread=0.02,
    ),
    _Signal(
        "quantity", "ln(abs(double(quantity)))", is_logarithm=True, least_spread=0.2
    ),
)

# Maps each baseline average to its numerator (total) and denominator (count) columns.
_AVERAGES = {
    f"{signal.name}_{average}": (f"{signal.name}_{total}", f"{signal.name}_count")
    for signal in _SIGNALS
    for average, total in (("mean", "sum"), ("mean_square", "squares"))
}


def detect_unusual_orders(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Return anomalous orders, sorted by descending score.

    Three signals are checked on every line: "discount", "price_ratio" (relative to the catalogue
    price) and "quantity". Their baseline mean and standard deviation are estimated per store and
    seller, and shrunk toward the store and chain baselines when a seller has few lines.

    An order is returned once if any line is more than ``threshold`` standard deviations from the
    baseline. ``signal`` names the highest-scoring signal, ``observed`` and ``usual`` are its actual
    and baseline values, and ``score`` is its absolute z-score.
    """
    top_finding = F.greatest(*[signal.finding() for signal in _SIGNALS])
    with workspace(spark) as scratch_dir:
        orders = materialize(_summarize_orders(Tables(spark, data_dir)), scratch_dir)
        # Use a struct as a null-safe join key: structs match even when their fields are null.
        orders = orders.selectExpr(
            "*", "struct(store_id, IF(on_staff, staff_id, NULL)) AS desk"
        )
        anomalies = materialize(
            orders.join(_compute_baselines(orders, scratch_dir), "desk")
            .filter(F.greatest(*[signal.score() for signal in _SIGNALS]) > threshold)
            .select("order_id", "store_id", "staff_id", top_finding.alias("finding"))
        )
    return anomalies.select(
        "order_id",
        "store_id",
        "staff_id",
        "finding.signal",
        *[
            F.round(f"finding.{name}", 3).alias(name)
            for name in ("observed", "usual", "score")
        ],
    ).orderBy(F.desc("score"), "order_id")


def _summarize_orders(tables: Tables) -> DataFrame:
    """Aggregate the line-level signals per order and attach the order's store and seller."""
    catalogue = tables["products"].selectExpr(
        "product_id", "double(list_price) AS catalogue_price"
    )
    staff = tables.keys("staffs").withColumn("on_staff", F.lit(True))
    orders = tables["store_orders"].select("order_id", "store_id", "staff_id")
    return (
        tables["order_items"]
        .join(catalogue, "product_id", "left")
        .select(
            "order_id",
            *[F.expr(signal.value).alias(signal.name) for signal in _SIGNALS],
        )
        .groupBy("order_id")
        .agg(*[summary for signal in _SIGNALS for summary in signal.summaries()])
        .join(orders.join(staff, "staff_id", "left"), "order_id")
    )


def _compute_baselines(orders: DataFrame, scratch_dir: str) -> DataFrame:
    """Compute the smoothed ``_AVERAGES`` for each (store, seller) pair."""
    stat_cols = sorted({name for col_pair in _AVERAGES.values() for name in col_pair})
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in stat_cols]
    seller_totals = materialize(orders.groupBy("desk").agg(*sums), scratch_dir)
    seller_totals = seller_totals.withColumn("store", F.struct("desk.store_id"))

    chain_totals = seller_totals.agg(*sums).first()
    chain_means = {
        average: F.lit(chain_totals[total] / max(chain_totals[count], 1))
        for average, (total, count) in _AVERAGES.items()
    }
    store_means = _shrink_to_parent_means(
        seller_totals.groupBy("store").agg(*sums).withColumns(chain_means), "store"
    )
    return materialize(
        _shrink_to_parent_means(
            seller_totals.join(prepare_for_skew_join(store_means), "store"), "desk"
        ),
        scratch_dir,
    )


def _shrink_to_parent_means(group_totals: DataFrame, key: str) -> DataFrame:
    """Compute each group's means from its totals, shrunk toward the parent group's means."""
    return group_totals.selectExpr(
        key,
        *[
            f"({total} + {_PRIOR_LINES} * {average}) / ({count} + {_PRIOR_LINES}) AS {average}"
            for average, (total, count) in _AVERAGES.items()
        ],
    )
