"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbside.queries import (
    audits,
    cleaning,
    demand,
    fares,
    loading,
    market,
    modelling,
    streams,
    tipping,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    cleaning,
    warehouse,
    audits,
    market,
    demand,
    tipping,
    fares,
    modelling,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
