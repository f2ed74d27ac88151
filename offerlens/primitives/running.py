"""Cumulative calculations: running maxima over whole tables, and run ids within a window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, shiftright, when

# Bits of a 64-bit position covered by the two lower levels; the top level covers the other 24.
BLOCK_BITS = (18, 22)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``max_before``: the maximum of ``value_col`` over all lower positions in the group.

    Keys must be non-null, and positions must be integers that are unique within a group. A plain
    window would sort each group in one task. Instead, each block of adjacent positions is scanned
    independently and combined with the maximum of the preceding blocks, computed recursively.
    No window partition exceeds 2**24 rows, regardless of how the positions are distributed.
    """

    def preceding_max(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(position_col)
        return F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if not block_bits:
        return df.withColumn("max_before", preceding_max(*keys))

    block_col = f"{position_col}_block"
    with_blocks = df.withColumn(block_col, shiftright(position_col, block_bits[0]))
    block_maxima = with_blocks.groupBy(*keys, block_col).agg(
        F.max(value_col).alias(value_col)
    )
    prefix_maxima = running_max(
        block_maxima, keys, block_col, value_col, block_bits[1:]
    ).select(*keys, block_col, col("max_before").alias("inherited"))
    return (
        with_blocks.join(prefix_maxima, [*keys, block_col])
        .withColumn(
            "max_before", greatest("inherited", preceding_max(*keys, block_col))
        )
        .drop(block_col, "inherited")
    )


def assign_run_ids(
    df: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a ``run`` id that increments at each row where ``continues_run`` is false or null."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_start_flags = df.withColumn("run", when(continues_run, 0).otherwise(1))
    return with_start_flags.withColumn("run", F.sum("run").over(running_window))
