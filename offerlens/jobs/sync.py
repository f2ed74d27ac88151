"""Sync the analyst's mirror of the daily files with the collectors' folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.primitives.joins import broadcast_if_small
from offerlens.schema import LINES_SCHEMA
from offerlens.session import checkpoint
from offerlens.sources.daily_files import compare_files, file_day, file_digests
from offerlens.sources.stored_table import StoredTable


class FileMirror:
    """Files stored as a table of lines, partitioned by the date in the file name.

    A sync typically changes the last day or two, and only affected partitions are rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark, folder, f"{LINES_SCHEMA}, file_day string", ["file_day"]
        )

    def read(self) -> DataFrame:
        """Return the lines of all mirrored files."""
        return self.table.read().drop("file_day")

    def seed(self, lines: DataFrame) -> None:
        """Initialize the mirror from files of any type."""
        self.table.overwrite(lines.withColumn("file_day", file_day()))

    def sync(self, source: DataFrame) -> DataFrame:
        """Sync the mirror's ``.csv`` files with ``source`` and return the action taken per file."""
        self.table.recover()
        is_csv = col("file_path").endswith(".csv")
        before, after = (
            file_digests(lines.filter(is_csv)) for lines in (self.read(), source)
        )
        actions = checkpoint(compare_files(before, after))
        changed_files = broadcast_if_small(
            actions.filter("action != 'unchanged'").select("file_path")
        )
        new_lines = source.join(changed_files, "file_path", "left_semi").withColumn(
            "file_day", file_day()
        )

        def apply_changes(stored: DataFrame) -> DataFrame:
            return stored.join(changed_files, "file_path", "left_anti").unionByName(
                new_lines
            )

        if partitions := self.table.partitions_of(
            changed_files.withColumn("file_day", file_day())
        ):
            self.table.rewrite(partitions, apply_changes)
        return actions
