"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    This also makes Spark compile the enclosing projection column by column. Fused into a single
    generated method, the conversions for all offer fields exceed the JVM's JIT size limit and
    run up to ten times slower.
    """
    return transform(array(value), body)[0]
