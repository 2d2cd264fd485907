"""Registry of built-in jobs for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagesift.plans import (
    analysis,
    discovery,
    indexing,
    ingest,
    reports,
    search,
    streams,
    suggest,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in this package's job modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            analysis,
            indexing,
            search,
            suggest,
            reports,
            discovery,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
