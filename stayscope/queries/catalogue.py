"""Registry of built-in queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayscope.queries import (
    campaigns,
    decisions,
    delivery,
    evaluation,
    explanations,
    feeds,
    history,
    models,
    portfolio,
    quality,
    segments,
    statistics,
)

QUERY_MODULES = (
    delivery,
    quality,
    portfolio,
    segments,
    statistics,
    models,
    evaluation,
    explanations,
    campaigns,
    decisions,
    history,
    feeds,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
