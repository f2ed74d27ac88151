"""Repartition by key, deriving the number of partitions from the row count.

Spark sizes partitions by compressed bytes. Offers compress so well that one partition can hold
millions of rows, all of which a sort or a high-cardinality aggregation then keeps in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK = 250_000
# Rows are counted per hash bucket, so the collected result stays small at any key cardinality.
BUCKETS = 1024

CombineFn = Callable[[DataFrame], DataFrame]


def estimate_num_partitions(rows: DataFrame, n_rows: int) -> int:
    """Return the partition count needed for ``n_rows``, at least the default parallelism."""
    return max(
        -(-n_rows // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism
    )


def collapse_by_key(
    rows: DataFrame, key: Sequence[str], collapse: CombineFn
) -> DataFrame:
    """Apply ``collapse`` over partitions of bounded size. Triggers a job to count the rows.

    ``collapse`` must deduplicate rows within each ``key`` and be idempotent.
    """
    rows, n_rows = _combine_hot_keys(rows, key, collapse)
    if n_rows > ROWS_PER_TASK:
        rows = rows.repartition(estimate_num_partitions(rows, n_rows), *key)
    return collapse(rows)


def collapse_in_order(
    rows: DataFrame, key: Sequence[str], collapse: CombineFn
) -> DataFrame:
    """Like ``collapse_by_key``, but range-partition by ``key``, which requires a sampling pass."""
    rows, n_rows = _combine_hot_keys(rows, key, collapse)
    return collapse(_repartition_by_range(rows, key, n_rows))


def range_partition_by_size(
    rows: DataFrame, key: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Range-partition by ``key`` into partitions of bounded size. Triggers a job to count the rows.

    Duplicates share a partition, so dropping them with ``distinct`` needs no second shuffle.
    """
    if distinct:
        return collapse_in_order(rows, key, lambda df: df.distinct())
    return _repartition_by_range(rows, key, rows.count())


def _repartition_by_range(
    rows: DataFrame, key: Sequence[str], n_rows: int
) -> DataFrame:
    partition_args = (
        [estimate_num_partitions(rows, n_rows)] if n_rows > ROWS_PER_TASK else []
    )
    return rows.repartitionByRange(*partition_args, *key)


def _combine_hot_keys(
    rows: DataFrame, key: Sequence[str], collapse: CombineFn
) -> tuple[DataFrame, int]:
    """Deduplicate skewed keys before the shuffle; return the result and the input row count."""
    bucket = pmod(xxhash64(*key), lit(BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_counts.values())
    if skewed_buckets := [
        b
        for b, count in bucket_counts.items()
        if count > n_rows / BUCKETS + ROWS_PER_TASK
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        rows = rows.filter(~is_skewed).unionByName(collapse(rows.filter(is_skewed)))
    return rows, n_rows
