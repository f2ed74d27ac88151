"""The calendar of snapshots, against which presence and absence are measured.

It has at most one row per side and minute, half a million a year, however many offers there are.
That makes a window over one side's calendar safe, where one over its rows would not be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, count, lead, row_number

from offerlens.primitives.joins import broadcast_if_small
from offerlens.schema import LISTING_KEY, SNAPSHOT_KEY


def listing_history_window() -> WindowSpec:
    """A listing's clean rows in time order: at most one a minute."""
    return Window.partitionBy(*LISTING_KEY).orderBy("ts")


def side_calendar_window() -> WindowSpec:
    """A side's snapshots in time order. Only for rows already reduced to one per snapshot."""
    return Window.partitionBy("side").orderBy("ts")


def snapshot_counts(clean: DataFrame) -> DataFrame:
    """``n_snapshots`` per side, marked for broadcast since there are only two sides."""
    minutes = clean.select(*SNAPSHOT_KEY).distinct()
    return broadcast(minutes.groupBy("side").agg(count("*").alias("n_snapshots")))


def build_snapshot_calendar(clean: DataFrame) -> DataFrame:
    """Each side's snapshots, with ``snapshot_no`` from 1 and ``next_ts``, null for the last."""
    return (
        clean.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "snapshot_no": row_number().over(side_calendar_window()).cast("bigint"),
                "next_ts": lead("ts").over(side_calendar_window()),
            }
        )
    )


def with_calendar(clean: DataFrame) -> DataFrame:
    """Add ``snapshot_no`` and ``next_ts``. Measuring the calendar for broadcast runs a job."""
    return clean.join(
        broadcast_if_small(build_snapshot_calendar(clean)), list(SNAPSHOT_KEY)
    )
