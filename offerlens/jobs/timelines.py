"""Incremental price history and machine session tables that handle late-arriving data."""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, inline, lit

from offerlens.functions.times import utc_day
from offerlens.operators import runs
from offerlens.operators.cleaning import (
    align_snapshots,
    dedupe_offers,
    filter_known_machines,
    filter_priced_offers,
    filter_standard_configs,
    with_day,
)
from offerlens.primitives.joins import broadcast_if_small
from offerlens.schema import LISTING_KEY
from offerlens.session import cached
from offerlens.sources.stored_table import Partition, StoredTable

OBSERVATIONS_SCHEMA = (
    "side string, ts timestamp, machine_id bigint, num_gpus int, seq bigint, dph_total double, "
    "day date"
)
OPEN_END_DATE = dt.date(9999, 12, 31)


def get_partitions_since(table: StoredTable, start_date: dt.date) -> set[Partition]:
    """Return the partitions of a date-partitioned table on or after ``start_date``."""
    return {
        partition
        for partition in table.partitions()
        if partition[0] >= start_date.isoformat()
    }


@dataclass(frozen=True)
class RecomputeCutoffs:
    """The cutoff date ``cut`` (earliest row) of each entity in a batch, and the overall minimum."""

    by_subject: DataFrame
    first: dt.date

    def mark(self, df: DataFrame, day: Column) -> DataFrame:
        """Add an ``outdated`` flag that is true for rows on or after their entity's cutoff."""
        joined = df.join(self.by_subject, self.by_subject.drop("cut").columns, "left")
        return joined.withColumn("outdated", day >= col("cut")).drop("cut")

    def since(self, df: DataFrame, day: Column) -> DataFrame:
        """Filter to the batch's entities, keeping rows on or after each entity's cutoff."""
        return self.mark(df, day).filter("outdated").drop("outdated")


class Timeline(ABC):
    """Runs of consecutive observations, stored alongside the log they are derived from.

    Each load appends to the log. For every entity in the batch, stored runs are truncated at the
    midnight before its earliest new row and merged with segments recomputed from the log from that
    point on. Runs are partitioned by end date, so older partitions are pruned and only those with
    affected runs are rewritten. Duplicate log rows count once, which makes loads idempotent.
    """

    log_schema: str
    run_schema: str
    # Key columns of the entity that a run belongs to.
    subject: tuple[str, ...]
    # Columns that are constant across a run's daily segments.
    shared_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.log = StoredTable(spark, f"{folder}/log", self.log_schema, ["day"])
        self.runs = StoredTable(spark, f"{folder}/runs", self.run_schema, ["end_day"])

    @abstractmethod
    def sightings(self, offers: DataFrame) -> DataFrame:
        """Convert ``offers`` to observation log rows."""

    @abstractmethod
    def pieces(self, log_df: DataFrame) -> DataFrame:
        """Build run segments from complete days of the log."""

    @abstractmethod
    def stitch(self, segments: DataFrame) -> DataFrame:
        """Merge segments into runs and add ``end_day``."""

    def load(self, offers: DataFrame) -> RecomputeCutoffs | None:
        """Merge ``offers`` into the timeline. Return the cutoffs, or None if nothing was loaded."""
        with cached(self.sightings(offers).select(*self.log.columns)) as observations:
            cutoff_df = observations.groupBy(*self.subject).agg(
                F.min("day").alias("cut")
            )
            cutoff_df = broadcast_if_small(cutoff_df)
            cutoffs = RecomputeCutoffs(
                cutoff_df, cutoff_df.agg(F.min("cut")).first()[0]
            )
            if cutoffs.first is None:
                return None
            self.log.append(observations)
        log_df = self.log.read(get_partitions_since(self.log, cutoffs.first))
        recomputed = self.pieces(cutoffs.since(log_df, col("day")))

        self.runs.recover()
        # A run that ended just before midnight may still be extended the next day.
        day_after_end = date_add("end_day", 1)
        partitions = get_partitions_since(
            self.runs, cutoffs.first - dt.timedelta(days=1)
        )
        existing = cutoffs.since(self.runs.read(partitions), day_after_end)
        segments = cutoffs.mark(
            existing.select(*self.shared_columns, inline("days")), col("day")
        )
        merged = self.stitch(
            segments.filter("NOT outdated").drop("outdated").unionByName(recomputed)
        )
        self.runs.replace(
            partitions, lambda runs_df: cutoffs.mark(runs_df, day_after_end), merged
        )
        return cutoffs

    def backfill(self, offers: DataFrame, n_loads: int) -> None:
        """Backfill history in ``n_loads`` batches, in arrival order, to keep each job small."""
        min_seq, max_seq = offers.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is not None:
            step = (max_seq - min_seq) // n_loads + 1
            for start in range(min_seq, max_seq + 1, step):
                self.load(
                    offers.filter(
                        col("seq").between(start, min(start + step - 1, max_seq))
                    )
                )


class PriceHistory(Timeline):
    """Price versions of each listing with their validity intervals (SCD Type 2)."""

    log_schema = OBSERVATIONS_SCHEMA
    run_schema = (
        "side string, machine_id bigint, num_gpus int, valid_from timestamp, valid_to timestamp, "
        "dph_total double, next_price double, n_sightings bigint, "
        "days array<struct<day: date, start: timestamp, n: bigint>>, end_day date"
    )
    subject = LISTING_KEY
    shared_columns = (*LISTING_KEY, "dph_total")

    def sightings(self, offers: DataFrame) -> DataFrame:
        return with_day(
            align_snapshots(filter_standard_configs(filter_known_machines(offers)))
        )

    def pieces(self, log_df: DataFrame) -> DataFrame:
        return runs.to_price_segments(filter_priced_offers(dedupe_offers(log_df)))

    def stitch(self, segments: DataFrame) -> DataFrame:
        end_day = coalesce(utc_day("valid_to"), lit(OPEN_END_DATE))
        return runs.price_versions(segments).withColumn("end_day", end_day)

    def read(self) -> DataFrame:
        """Return all price versions. Each listing's current version has a null ``valid_to``."""
        return self.runs.read().drop("next_price", "days", "end_day")


class SessionHistory(Timeline):
    """Sessions during which each machine was on the market in any configuration."""

    log_schema = (
        "seq bigint, machine_id bigint, timestamp timestamp, num_gpus int, day date"
    )
    run_schema = (
        "machine_id bigint, session_start timestamp, session_end timestamp, n_rows bigint, "
        "max_gpus int, days array<struct<day: date, start: timestamp, end: timestamp, n: bigint, "
        "gpus: int>>, end_day date"
    )
    subject = shared_columns = ("machine_id",)

    def sightings(self, offers: DataFrame) -> DataFrame:
        return with_day(filter_known_machines(offers))

    def pieces(self, log_df: DataFrame) -> DataFrame:
        return runs.build_partial_sessions(log_df.distinct())

    def stitch(self, segments: DataFrame) -> DataFrame:
        return runs.machine_sessions(segments).withColumn(
            "end_day", utc_day("session_end")
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.runs.read().drop("days", "end_day")
