"""Array column expressions with no built-in Spark equivalent."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute prefix sums (or maxima) of non-negative integers in O(n log n) rather than O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(values: Column) -> Column:
        max_level = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_level), values, scan_step)

    return let(numbers, scan)
