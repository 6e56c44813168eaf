"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plotmill.queries import (
    cleaning,
    database,
    dictionary,
    estimates,
    exports,
    files,
    indicators,
    loading,
    maintenance,
    quality,
    spatial,
    streams,
)

_MODULES = (
    loading,
    database,
    files,
    dictionary,
    cleaning,
    quality,
    exports,
    spatial,
    maintenance,
    indicators,
    streams,
    estimates,
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, _is_query)
}
