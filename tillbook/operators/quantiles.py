"""Exact quantiles of columns that are too large for one task to sort or count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import OrderedGroups


def exact_quantiles(
    df: DataFrame, measures: Mapping[str, Column], parts: int
) -> dict[str, list]:
    """Compute the ``parts - 1`` quantiles that split each measure into equal-frequency buckets.

    Quantile ``i`` is the smallest value with at least ``i / parts`` of the rows at or below it. The
    measures must be non-null and of the same type. Empty input gives an empty list per measure.
    """
    frequencies = (
        df.select(*[value.alias(name) for name, value in measures.items()])
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    measure_groups = OrderedGroups(["measure"], ["value"])
    cumulative = measure_groups.scan(
        measure_groups.slice(frequencies),
        running={"at_or_below": F.col("count")},
        overall={"rows": F.col("count")},
    )
    quantiles_sql = ", ".join(
        f"min(value) FILTER (WHERE at_or_below * {parts} >= rows * {i})"
        for i in range(1, parts)
    )
    quantiles = dict(
        cumulative.groupBy("measure").agg(F.expr(f"array({quantiles_sql})")).collect()
    )
    return {name: quantiles.get(name, []) for name in measures}
