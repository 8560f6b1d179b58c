"""Every job and report as a function of a session and a folder of input tables.

The folder is only read. A job that stores something runs in a fresh scratch lake and returns what
it reads back from there; to keep its output, call the same job in ``plans``, ``streaming`` or
``models`` with a lake of your own.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderhouse.queries import (
    analytics,
    ingest,
    marts,
    models,
    quality,
    steps,
    streams,
    warehouse,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of this package's modules, by name."""
    modules = (ingest, warehouse, quality, marts, analytics, streams, models, steps)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
