"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import (
    corrections,
    daily,
    databases,
    deliveries,
    estimates,
    extraction,
    lateness,
    lifecycle,
    models,
    monitoring,
    quality,
    recovery,
    sales,
    streams,
    upkeep,
    validation,
)

type Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    daily,
    recovery,
    deliveries,
    databases,
    upkeep,
    extraction,
    validation,
    quality,
    lateness,
    corrections,
    monitoring,
    lifecycle,
    sales,
    streams,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
