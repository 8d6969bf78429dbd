"""Registry of named queries. Each takes a SparkSession and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import closebell.analytics.queries
import closebell.listings.queries
import closebell.models.queries
import closebell.operators.queries
import closebell.plans.queries
import closebell.quality.queries
import closebell.reports.queries
import closebell.streaming.queries

QUERY_MODULES = (
    closebell.plans.queries,
    closebell.reports.queries,
    closebell.operators.queries,
    closebell.quality.queries,
    closebell.listings.queries,
    closebell.analytics.queries,
    closebell.streaming.queries,
    closebell.models.queries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
