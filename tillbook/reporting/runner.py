"""Run a list of numbered queries, continuing past individual failures."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillbook.reporting.display import preview
from tillbook.sources.tables import local_table

log = logging.getLogger(__name__)

ShowCallback = Callable[[str], None]


class UnknownQueryNumberError(LookupError):
    """Raised when no report or statement has the requested number."""


@dataclass(frozen=True)
class NumberedQuery:
    number: int
    description: str
    build: Callable[[], DataFrame]
    sql: str = ""


@dataclass(frozen=True)
class QueryOutcome:
    number: int
    description: str
    status: str
    row_count: int | None = None
    error: str | None = None


def select_queries(
    queries: Sequence[NumberedQuery], numbers: Sequence[int] | None
) -> list[NumberedQuery]:
    """Return the queries with the given numbers, or all if None. Raise if any number is unknown."""
    if numbers is None:
        return list(queries)
    by_number = {query.number: query for query in queries}
    for number in numbers:
        if number not in by_number:
            raise UnknownQueryNumberError(
                f"There is no number {number} among {list(by_number)}."
            )
    return [by_number[number] for number in numbers]


def run_queries(
    spark: SparkSession, queries: Sequence[NumberedQuery], show: ShowCallback
) -> DataFrame:
    """Run the queries in order, pass their previews to ``show``, and return their outcomes."""
    outcomes = [astuple(_run_query(query, show)) for query in queries]
    ddl = (
        "number int, description string, status string, row_count bigint, error string"
    )
    return local_table(spark, outcomes, ddl)


def _run_query(query: NumberedQuery, show: ShowCallback) -> QueryOutcome:
    title = f"{query.number}. {query.description}\n{query.sql}".rstrip()
    try:
        result = preview(query.build())
    except Exception as error:
        message = summarize_error(error)
        log.error("Number %d failed: %s", query.number, message)
        show(f"{title}\nFailed: {message}\n")
        return QueryOutcome(query.number, query.description, "failed", error=message)
    show(f"{title}\n{result}\n")
    return QueryOutcome(query.number, query.description, "ok", result.total_rows)


def summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
