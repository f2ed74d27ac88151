"""Named queries: each takes ``(spark, data_dir)``, reads the tables there and returns a DataFrame.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``. To choose the
output path, call the corresponding job in ``offerlens.jobs`` or ``offerlens.streaming``.

Where a query can be expressed in SQL, the ``<NAME>_SQL`` constant above it holds the DuckDB
equivalent, and the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans import (
    churn,
    collection,
    estimates,
    files,
    live,
    premiums,
    preparation,
    prices,
    profiles,
    tracking,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    collection,
    files,
    preparation,
    prices,
    premiums,
    profiles,
    churn,
    tracking,
    live,
    estimates,
)


def get_query_catalogue() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
