"""Registry of reports that can be run by name over a directory of input tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.analytics import queries as analytics
from tarnhouse.learning import queries as learning
from tarnhouse.models import queries as models
from tarnhouse.plans import queries as plans
from tarnhouse.quality import queries as quality
from tarnhouse.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = discover_queries(models, quality, sources, plans, analytics, learning)
