"""Discover built-in queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from goalcast.queries import (
    encoding,
    evaluation,
    features,
    ingest,
    profiling,
    results,
    scoring,
    streams,
    training,
)
from goalcast.sources.tables import write_table
from goalcast.sources.versions import publishing

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            results,
            features,
            encoding,
            training,
            scoring,
            evaluation,
            profiling,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def save_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a built-in query on a data directory and publish its output as the `result` table."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query named {name!r}; choose from {', '.join(sorted(queries))}"
        )
    with publishing(spark, output) as version_dir:
        return write_table(queries[name](spark, data), f"{version_dir}/result")
