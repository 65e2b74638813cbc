"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; any other parameters have defaults.
Queries that persist tables write them to scratch storage and read the result back.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.queries import (
    audits,
    customers,
    estimates,
    lifecycle,
    models,
    monitoring,
    predictions,
    products,
    reports,
    streams,
    trends,
)

Query = Callable[..., DataFrame]

AREAS = (
    models,
    monitoring,
    audits,
    reports,
    lifecycle,
    trends,
    customers,
    products,
    streams,
    estimates,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in ``AREAS`` order."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
