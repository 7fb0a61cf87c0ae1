"""The ready-made queries by name. Each takes a session and a folder of input tables."""

from collections.abc import Callable
from inspect import getmembers, isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from annuary.analytics import queries as analytics
from annuary.plans import queries as plans
from annuary.quality import queries as quality
from annuary.sources import queries as sources
from annuary.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """The public functions that the modules themselves define."""
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(sources, plans, quality, analytics, streaming)
