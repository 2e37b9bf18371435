"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rimewatch.queries import (
    baselines,
    detection,
    ingest,
    live,
    models,
    operations,
    outliers,
    quality,
    scoring,
    trends,
)

TOPICS = (
    detection,
    ingest,
    quality,
    outliers,
    baselines,
    trends,
    models,
    scoring,
    operations,
    live,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in TOPICS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
