"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import (
    dimensions,
    facts,
    history,
    loads,
    models,
    quality,
    reports,
    staging,
    streams,
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public functions in the job modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            staging,
            dimensions,
            facts,
            loads,
            reports,
            history,
            quality,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
