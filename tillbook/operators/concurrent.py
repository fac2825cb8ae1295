"""Concurrent execution of Spark jobs across tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import Table

# Enough threads for the nine tables and their auxiliary outputs.
_MAX_THREADS = 12


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's scratch directory and cancellation scope."""

    def __init__(self, spark: SparkSession):
        super().__init__(max_workers=_MAX_THREADS)
        self._spark = spark

    def submit(self, job: Callable, /, *args, **kwargs) -> Future:
        run_in_context = partial(copy_context().run, job, *args, **kwargs)
        return super().submit(inheritable_thread_target(self._spark)(run_in_context))


def run_in_dependency_order(
    spark: SparkSession,
    tables: Iterable[Table],
    step: Callable[[Table, Callable[[str], DataFrame]], DataFrame],
) -> dict[str, DataFrame]:
    """Run ``step(table, get_result)`` concurrently for ``tables``, which must be in load order.

    A step blocks only when it calls ``get_result(parent)``, so a small table does not leave the
    cluster idle.
    """
    futures: dict[str, Future] = {}
    with JobPool(spark) as pool:
        for table in tables:
            futures[table.name] = pool.submit(
                step, table, lambda name: futures[name].result()
            )
    return {name: future.result() for name, future in futures.items()}
