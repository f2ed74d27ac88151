"""Host-reported listing states: ``listed``, ``rented``, ``offline`` or null (unknown).

Polls only show that a listing is absent; host logs give the reason. Logs are first deduplicated to
one row per listing and minute, which bounds window sizes regardless of how often a host reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    last,
    lead,
    max_by,
    struct,
    timestamp_seconds,
    try_divide,
    unix_millis,
)

from offerlens.functions.times import MINUTE, minutes_between

STATES = ("listed", "rented", "offline")
LOG_LISTING_KEY = ("machine_id", "num_gpus")


def logged_states(logs: DataFrame) -> DataFrame:
    """Return the ``state`` in effect from the start of minute ``ts`` until the listing's next row.

    Timestamps are rounded up to the minute, and the latest entry per listing and minute is kept.
    Timestamp ties are broken by the highest ``log_id``, which represents a correction.
    """
    effective_ts = timestamp_seconds(
        ceil(unix_millis("timestamp") / (1000 * MINUTE)) * MINUTE
    )
    latest_state = max_by("state", struct("timestamp", "log_id"))
    return logs.groupBy(*LOG_LISTING_KEY, effective_ts.alias("ts")).agg(
        latest_state.alias("state")
    )


def logged_utilisation(logs: DataFrame) -> DataFrame:
    """Compute each listing's minutes per state and the share of its active time spent rented.

    Time in an unknown state or after the listing's last log entry is excluded. ``utilisation`` is
    null if the listing has no active (listed or rented) time.
    """
    history_window = Window.partitionBy(*LOG_LISTING_KEY).orderBy("ts")
    state_totals = [
        expr(f"zeroifnull(sum(if(state = '{state}', held, 0))) AS {state}_minutes")
        for state in STATES
    ]
    active_minutes = col("rented_minutes") + col("listed_minutes")
    return (
        logged_states(logs)
        .withColumn("held", minutes_between("ts", lead("ts").over(history_window)))
        .groupBy(*LOG_LISTING_KEY)
        .agg(*state_totals)
        .withColumn("utilisation", try_divide("rented_minutes", active_minutes))
    )


def with_logged_state(df: DataFrame, logs: DataFrame, minute_col: str) -> DataFrame:
    """Add each row's listing ``state`` with an as-of join on ``minute_col``, or null if unknown."""
    lookup_rows = df.select(
        *LOG_LISTING_KEY, col(minute_col).alias("ts"), struct("*").alias("row")
    )
    # Wrap the state in a struct so the forward fill propagates null states instead of skipping them.
    state_rows = logged_states(logs).select(
        *LOG_LISTING_KEY, "ts", struct("state").alias("line")
    )
    history_window = Window.partitionBy(*LOG_LISTING_KEY).orderBy("ts")
    return (
        lookup_rows.unionByName(state_rows, allowMissingColumns=True)
        .withColumn("line", last("line", ignorenulls=True).over(history_window))
        .filter(col("row").isNotNull())
        .select("row.*", "line.state")
    )
