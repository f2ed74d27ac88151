"""Null-safe joins and size-checked broadcast hints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    struct,
    to_json,
)

from offerlens.primitives import dealing
from offerlens.session import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Right and full joins are not supported."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def repartitioned_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Like ``null_safe_join``, but with partitions sized for about ``n_rows`` across both sides.

    Spark does not split these partitions, so the join keys must not be skewed.
    """

    def repartition_by_key(df: DataFrame) -> DataFrame:
        # Null struct fields compare equal. A null-safe join would shuffle the data a second time.
        key = struct(*keys)
        df = df.repartition(dealing.estimate_num_partitions(df, n_rows), key)
        return df.withColumn("_key", key).drop(*keys)

    default_join = null_safe_join(left, right, keys, how)
    if n_rows <= dealing.ROWS_PER_TASK:
        return default_join
    if how == "left_anti":
        # Use a left join and filter, since Spark would push an anti join below the repartition.
        right_keys = right.select(*keys, lit(True).alias("_found"))
        return (
            repartitioned_join(left, right_keys, keys, n_rows, "left")
            .filter("_found IS NULL")
            .drop("_found")
        )
    joined = (
        repartition_by_key(left)
        .join(repartition_by_key(right), "_key", how)
        .select("*", "_key.*")
    )
    return joined.select(*[f"`{name}`" for name in default_join.columns])


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``aggregates`` on ``key`` in a way that lets Spark split skewed partitions.

    AQE skew join handling applies only when both sides come directly from a shuffle. An aggregate
    is already partitioned by its key, so the key is wrapped in a no-op expression to force one.
    """
    return df.join(aggregates.withColumn(key, greatest(key, key)), key, how)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into exactly one row. Empty inputs yield nulls."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is within ``max_bytes``.

    This helps when Spark overestimates the small side of a join and would shuffle the much larger
    side before AQE can switch to a broadcast join.
    """
    df = checkpoint(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df
