"""Compact the collector's small files within each (side, day) partition."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from offerlens.sources import folders
from offerlens.sources.stored_table import Partition, StoredTable
from offerlens.streaming.collector import COLLECTED_OFFERS_SCHEMA, PARTITION_COLUMNS

ROWS_PER_FILE = 8_000_000
# Sentinel batch ID for compacted rows; never used by a streaming query.
COMPACTED_BATCH_ID = -1


def files_by_day(table: StoredTable) -> dict[Partition, list[str]]:
    """Map each (side, day) partition of a collector table to its batch IDs, one per data file."""
    batches = defaultdict(list)
    for path in folders.glob_paths(
        table.spark, table.path, "side=*/day=*/batch=*/part-*"
    ):
        side, day, batch = (part.partition("=")[2] for part in path.split("/")[-4:-1])
        batches[side, day].append(batch)
    return dict(batches)


def compact_offers(
    spark: SparkSession,
    folder: str,
    schema: str = COLLECTED_OFFERS_SCHEMA,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the collector table in ``folder``; return before/after file counts per partition.

    Skips the latest day, which is still open, days that are already compacted, and days with
    rows from an uncommitted batch, since the collector will replay that batch.
    Run this while the collector is paused. The next writer completes an interrupted compaction.
    """
    table = StoredTable(spark, f"{folder}/offers", schema, PARTITION_COLUMNS)
    table.recover()
    before = files_by_day(table)
    open_day = max((day for _, day in before), default="")
    uncommitted = _get_uncommitted_batches(spark, folder)
    to_compact = {
        (side, day): batches
        for (side, day), batches in before.items()
        if day < open_day
        and len(batches) > 1
        and set(batches) != {str(COMPACTED_BATCH_ID)}
        and uncommitted.isdisjoint(batches)
    }
    if to_compact:
        _compact_partitions(table, to_compact, rows_per_file)

    after = files_by_day(table)
    report = [
        (*key, key[1] < open_day, len(before[key]), len(after[key])) for key in before
    ]
    report_schema = "side string, day string, is_closed boolean, n_files_before long, n_files_after long"
    return spark.createDataFrame(report, report_schema).withColumn(
        "day", to_date("day")
    )


def _get_uncommitted_batches(spark: SparkSession, folder: str) -> set[str]:
    def list_batch_ids(log_name: str) -> set[str]:
        paths = folders.glob_paths(spark, folder, f"checkpoint/{log_name}/[0-9]*")
        return {path.rpartition("/")[2] for path in paths}

    return list_batch_ids("offsets") - list_batch_ids("commits")


def _compact_partitions(
    table: StoredTable, batch_ids: dict[Partition, list[str]], rows_per_file: int
) -> None:
    """Rewrite partitions into as few files as needed, avoiding a shuffle for single-file output."""

    def read_partitions(*keys: Partition) -> DataFrame:
        return table.read({(*key, batch) for key in keys for batch in batch_ids[key]})

    def compact_partition(key: Partition) -> DataFrame:
        df = read_partitions(key).withColumn(
            "batch", lit(COMPACTED_BATCH_ID).cast("bigint")
        )
        n_files = min(-(-row_counts[key] // rows_per_file), len(batch_ids[key]) - 1)
        return df.coalesce(1) if n_files == 1 else df.repartition(n_files)

    counts = read_partitions(*batch_ids).groupBy("side", "day").count().collect()
    row_counts = {(side, str(day)): count for side, day, count in counts}
    table.replace_folders(row_counts, compact_partition)
