"""Registry of the library's jobs, keyed by name.

A job is a public function ``job(spark, data_dir or source, ...) -> DataFrame`` in one of the
modules below. Its docstring becomes its CLI help text, and its remaining parameters become CLI
options.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillbook.loading import (
    diagnostics,
    export,
    layout,
    refresh,
    retention,
    retry,
    strict,
)
from tillbook.merging import corrections, feeds, files, store_totals
from tillbook.models import customers as customer_models
from tillbook.models import demand, products, recommendations, shipping, unusual_orders
from tillbook.plans import (
    baskets,
    customers,
    estimates,
    fulfilment,
    inventory,
    pricing,
    sales,
    sales_fact,
    staff,
)
from tillbook.quality import integrity, source_files
from tillbook.reporting import catalogue, reports, script
from tillbook.streaming import orders as live_orders
from tillbook.streaming import sales as live_sales
from tillbook.streaming import stock as live_stock

Job = Callable[..., DataFrame]

JOB_CATEGORIES = {
    "Loading": (refresh, strict, retry, diagnostics, layout, export, retention),
    "Reports": (reports, catalogue, script),
    "Quality": (source_files, integrity),
    "Merging": (feeds, files, store_totals, corrections),
    "Sales": (sales_fact, sales, pricing, baskets, estimates),
    "Stores and customers": (inventory, fulfilment, staff, customers),
    "Streams": (live_orders, live_sales, live_stock),
    "Models": (
        demand,
        customer_models,
        recommendations,
        products,
        shipping,
        unusual_orders,
    ),
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def all_jobs() -> dict[str, Job]:
    return discover_jobs(
        *(module for modules in JOB_CATEGORIES.values() for module in modules)
    )


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2]
        in (["spark", "data_dir"], ["spark", "source"])
        and signature.return_annotation == "DataFrame"
    )
