"""Exact order statistics for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module
counts rows per value first, then splits each group into narrow value buckets (the ``band`` column)
that are distributed across the cluster. Only a group's bucket totals go to a single task. They
give each bucket's starting rank, so only the buckets that contain a requested rank are sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    expr,
    floor,
    row_number,
    struct,
    zeroifnull,
)

from offerlens.primitives.joins import broadcast_if_small
from offerlens.session import checkpoint

# Log-scale buckets, each about 3% wide. Fewer than 50,000 cover all finite doubles, and nulls
# get a separate bucket that sorts last.
BAND = "coalesce(floor(32 * signum(value) * log1p(abs(value) * 1000)), 9223372036854775807)"
MAX_BAND_VALUES = 100_000
SUB_BANDS = 1024


def named_percentiles(percents: Iterable[int]) -> dict[str, int]:
    """Map column names to percentiles: 10 and 50 give ``{"p10": 10, "p50": 50}``."""
    return {f"p{percent}": percent for percent in percents}


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    percents: Mapping[str, float],
    weight: str | None = None,
    unrounded: bool = False,
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value`` per group.

    Returns the keys, ``n_rows`` and one column for each name in ``percents`` (0 to 100). Null
    values count towards ``n_rows`` only; an all-null group has null percentiles. ``weight`` names
    a column of frequency weights: the number of rows that each input row represents.

    Stored prices have four decimals, which bounds the distinct values per bucket. For other values,
    set ``unrounded`` to measure the buckets and split oversized ones. This triggers Spark jobs.
    """
    counts = _bucketed_counts(df, keys, value, weight, unrounded)
    positions = {
        name: f"greatest(n_values - 1, 0) * {percent}D / 100"
        for name, percent in percents.items()
    }
    target_buckets = _bucket_totals(counts).filter(
        " OR ".join(
            f"rows_before <= ceil({position}) AND rows_before + band_rows > floor({position})"
            for position in positions.values()
        )
    )
    return (
        _rank_values(counts, target_buckets)
        .groupBy("key")
        .agg(
            F.max("n_rows").alias("n_rows"),
            *[_value_at(position).alias(name) for name, position in positions.items()],
        )
        .select(*[f"key.{key}" for key in keys], "n_rows", *percents)
    )


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value: str, unrounded: bool = False
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its rank and running count.

    ``level`` is the ascending dense rank starting at 1, ``n`` counts the rows with that value and
    ``cumulative`` counts those at or below it.
    """
    counts = _bucketed_counts(
        df.filter(col(value).isNotNull()), keys, value, None, unrounded
    )
    return _rank_values(counts, _bucket_totals(counts)).select(
        *[f"key.{key}" for key in keys],
        col("value").alias(value),
        "level",
        "n",
        "cumulative",
    )


def _bucketed_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    weight: str | None,
    unrounded: bool,
) -> DataFrame:
    """Count rows per group and value, and repartition by group and bucket.

    The bucket totals, the join and the ranking all reuse this partitioning.
    """
    value = col(value) if isinstance(value, str) else value
    counts = (
        df.groupBy(*keys, value.cast("double").alias("value")).agg(
            (F.sum(weight) if weight else count("*")).alias("n")
        )
        # Wrap the keys in a struct so that null keys still match in an ordinary equi-join.
        .select(struct(*keys).alias("key"), expr(BAND).alias("band"), "value", "n")
    )
    return (_split_large_buckets(counts) if unrounded else counts).repartition(
        "key", "band"
    )


def _split_large_buckets(counts: DataFrame) -> DataFrame:
    """Split oversized buckets into equal-width sub-buckets until all are within the size limit.

    ``band`` becomes an array with one bucket index per level.
    """
    counts = checkpoint(counts.withColumn("band", array("band")))
    bounds = [F.min("value").alias("low"), F.max("value").alias("high")]
    sub_bucket = floor(
        (col("value") - col("low")) / (col("high") - col("low")) * SUB_BANDS
    )
    while True:
        buckets = counts.groupBy("key", "band").agg(count("*").alias("size"), *bounds)
        oversized = broadcast_if_small(buckets.filter(col("size") > MAX_BAND_VALUES))
        if oversized.isEmpty():
            return counts
        joined = counts.join(oversized, ["key", "band"], "left")
        rebucketed = joined.withColumn(
            "band", array_append("band", zeroifnull(sub_bucket))
        )
        counts = checkpoint(rebucketed.select(counts.columns))


def _bucket_totals(counts: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("key")
    running_window = group_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        counts.groupBy("key", "band")
        .agg(
            F.sum("n").alias("band_rows"),
            count("*").alias("band_levels"),
            expr("sum(if(value IS NULL, 0, n))").alias("band_values"),
        )
        .withColumns(
            {
                "rows_before": F.sum("band_rows").over(running_window)
                - col("band_rows"),
                "levels_before": F.sum("band_levels").over(running_window)
                - col("band_levels"),
                "n_rows": F.sum("band_rows").over(group_window),
                "n_values": F.sum("band_values").over(group_window),
            }
        )
    )


def _rank_values(counts: DataFrame, buckets: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy("key", "band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.join(buckets, ["key", "band"]).withColumns(
        {
            "cumulative": col("rows_before") + F.sum("n").over(running_window),
            "level": col("levels_before") + row_number().over(running_window),
        }
    )


def _value_at(position: str) -> Column:
    """Build an aggregate that interpolates the ranked values at a fractional, 0-based position."""
    low = f"min(if(cumulative > floor({position}), value, NULL))"
    high = f"min(if(cumulative > ceil({position}), value, NULL))"
    return expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")
