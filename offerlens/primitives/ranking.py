"""Top-N rows per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

NUM_SALT_BUCKETS = 256


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    *limits: Column | int,
) -> DataFrame:
    """Return the rows whose 1-based ``rank`` in their group is within all ``limits``.

    Rows are ranked within salt buckets first, and only each bucket's top rows are ranked again.
    A limit may be a column. Also pass a constant limit where one is known: Spark applies constant
    limits of up to 1,000 before the first shuffle.
    """

    def rank_and_filter(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        ranked = candidates.withColumn("rank", rank)
        for limit in limits:
            ranked = ranked.filter(col("rank") <= limit)
        return ranked

    # Salting by input partition also spreads exact duplicates, which a hash would keep together.
    salted = df.withColumn("slice", spark_partition_id() % NUM_SALT_BUCKETS)
    return rank_and_filter(
        rank_and_filter(salted, *keys, "slice").drop("slice", "rank"), *keys
    )
