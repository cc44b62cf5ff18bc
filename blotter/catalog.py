"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.changes import queries as changes
from blotter.estimates import queries as estimates
from blotter.models import queries as models
from blotter.monitoring import queries as monitoring
from blotter.plans import queries as plans
from blotter.quality import queries as quality
from blotter.reports import queries as reports
from blotter.reports import steps
from blotter.sources import queries as sources
from blotter.spatial import queries as spatial
from blotter.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        plans,
        sources,
        reports,
        steps,
        quality,
        changes,
        monitoring,
        spatial,
        streaming,
        estimates,
        models,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
