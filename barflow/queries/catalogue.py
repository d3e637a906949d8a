"""Discover queries and look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barflow.queries import (
    analysis,
    archive,
    dashboard,
    quality,
    research,
    responses,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions in the query modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            responses,
            archive,
            storage,
            analysis,
            dashboard,
            quality,
            research,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
