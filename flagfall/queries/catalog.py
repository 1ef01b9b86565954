"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flagfall.queries import (
    deliveries,
    demand,
    estimates,
    fares,
    files,
    models,
    quality,
    reports,
    reuse,
    revenue,
    routes,
    screening,
    streams,
    tips,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_ANALYSIS_MODULES = (
    demand,
    estimates,
    fares,
    models,
    quality,
    revenue,
    routes,
    screening,
    tips,
    zones,
)
_JOB_MODULES = (deliveries, files, reports, reuse, streams)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (*_ANALYSIS_MODULES, *_JOB_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
