"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civitally.queries import (
    ingest,
    loads,
    models,
    places,
    quality,
    streams,
    trends,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (ingest, loads, models, quality, upkeep, streams, trends, places)

QUERIES: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
