"""Registry of the queries that run on a dataset directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from flagfall.estimates import queries as estimates
from flagfall.models import queries as models
from flagfall.network import queries as network
from flagfall.operators import queries as operators
from flagfall.plans import queries as plans
from flagfall.quality import queries as quality
from flagfall.reports import queries as reports
from flagfall.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(
    reports, quality, network, estimates, models, plans, sources, operators
)
