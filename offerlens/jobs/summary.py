"""Daily summary table of 1-GPU prices, refreshed incrementally from the daily files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerlens.operators.cleaning import clean_offers, filter_by_gpu_count
from offerlens.primitives.quantiles import percentiles
from offerlens.session import checkpoint
from offerlens.sources.daily_files import (
    LINE_RULES,
    ParseRules,
    file_digests,
    file_side,
    with_file_order,
    parse_files,
    parsed_offers,
)
from offerlens.sources.stored_table import Partition, StoredTable

DAY_KEY = ("side", "day")
SUMMARY_SCHEMA = "side string, day date, n_offers bigint, median_price double"
SOURCES_SCHEMA = "file_path string, digest string, side string, day date"


def _parse_single_gpu_offers(
    lines: DataFrame, files: DataFrame, rules: ParseRules
) -> DataFrame:
    """Parse the 1-GPU offers in ``files``, reading only the columns the summary needs."""
    columns = ("machine_id", "num_gpus", "dph_total")
    return filter_by_gpu_count(parsed_offers(parse_files(lines, rules, columns, files)))


class DailySummary:
    """Count and median price of cleaned 1-GPU offers per side and day.

    A manifest tracks each file's digest and the days it has rows for, so a refresh parses
    only the changed files and those that share a partition with them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ParseRules = LINE_RULES
    ):
        self.rules = rules
        self.days = StoredTable(spark, f"{folder}/summary", SUMMARY_SCHEMA, DAY_KEY)
        self.sources = StoredTable(spark, f"{folder}/sources", SOURCES_SCHEMA, ["side"])

    def read(self) -> DataFrame:
        """Return the stored summary."""
        return self.days.read()

    def update(self, lines: DataFrame) -> None:
        """Update the summary from ``lines``, which must be a full snapshot of the current files."""
        self.days.recover()
        self.sources.recover()
        side = file_side(self.rules)
        digests = file_digests(lines.filter(side.isNotNull()))
        files = checkpoint(
            self.sources.read().join(digests, ["file_path", "digest"], "full")
        )
        is_new = col("side").isNull()
        is_stale = col("n_lines").isNull()
        if files.filter(is_new | is_stale).isEmpty():
            return

        changed_files, unchanged_files = files.filter(is_new), files.filter(
            ~is_new & ~is_stale
        )
        offers = _parse_single_gpu_offers(lines, changed_files, self.rules)
        file_days = offers.select("file_path", "day").distinct()
        changed_files = (
            changed_files.drop("day")
            .join(file_days, "file_path", "left")
            .withColumn("side", side)
        )
        changes = files.filter(is_stale).unionByName(changed_files)
        affected_partitions = self.days.partitions_of(changes.dropna(subset="day"))
        overlapping_files = unchanged_files.filter(
            self.days.within(affected_partitions)
        )
        if not overlapping_files.isEmpty():
            offers = offers.unionByName(
                _parse_single_gpu_offers(lines, overlapping_files, self.rules)
            )
        # Write a sentinel digest that matches no file. If this run is interrupted, the next one
        # recomputes these partitions regardless of how the files have changed in the meantime.
        self.sources.append(changed_files.withColumn("digest", lit("pending")))
        self._restate(affected_partitions, offers)
        self.sources.rewrite(
            self.sources.partitions(),
            lambda _: unchanged_files.unionByName(changed_files),
        )

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Update the summary and return the before and after metrics per side and day."""
        self.days.recover()
        before = checkpoint(self._figures("before"))
        self.update(lines)
        return (
            before.join(self._figures("after"), list(DAY_KEY), "full")
            .select(*DAY_KEY, "n_before", "n_after", "median_before", "median_after")
            .fillna(0, ["n_before", "n_after"])
        )

    def _figures(self, suffix: str) -> DataFrame:
        return self.read().toDF(*DAY_KEY, f"n_{suffix}", f"median_{suffix}")

    def _restate(self, partitions: Collection[Partition], offers: DataFrame) -> None:
        cleaned_offers = clean_offers(
            with_file_order(offers.filter(self.days.within(partitions)))
        )
        metrics = percentiles(
            cleaned_offers, DAY_KEY, "dph_total", {"median_price": 50}
        )
        self.days.rewrite(
            partitions, lambda _: metrics.withColumnRenamed("n_rows", "n_offers")
        )
