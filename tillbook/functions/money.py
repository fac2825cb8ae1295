"""Monetary column expressions. Amounts use decimal types, so totals are exact at any size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROSS_TYPE = "decimal(38,2)"
NET_TYPE = "decimal(38,4)"


def line_gross() -> Column:
    """Return the order line amount before discount, or null if any input is null."""
    return F.expr("quantity * list_price")


def line_net() -> Column:
    """Return the order line amount after discount, or null if any input is null."""
    return F.expr("quantity * list_price * (1 - discount)")


def coalesce_zero(value: Column | str, sql_type: str = "bigint") -> Column:
    return F.coalesce(value, F.lit(0)).cast(sql_type)


def exact_mean(total: Column, count: Column) -> Column:
    """Return the double nearest to ``total / count``, or null if there are no rows.

    ``total`` must have two decimal places. Both operands are scaled to integers, which doubles
    represent exactly, so only the quotient is rounded and partitioning does not affect the result.
    """
    return F.try_divide((total * 100).cast("double"), count.cast("double") * 100)
