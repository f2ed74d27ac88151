"""Monitor feed health: failed polling cycles, outages and late-arriving data.

The minute-level windows hold one row per minute (about half a million per year) regardless of
market size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    unix_micros,
    unix_millis,
    when,
)

from offerlens.functions.times import minutes_between
from offerlens.operators.cleaning import align_snapshots
from offerlens.primitives.joins import broadcast_if_small
from offerlens.primitives.running import running_max
from offerlens.schema import ASK, BID, SIDES, SNAPSHOT_KEY
from offerlens.session import checkpoint

# The market is polled every five minutes.
POLL_MINUTES = 5
ALERT_AFTER_MINUTES = 2 * POLL_MINUTES


def _all_ok() -> Column:
    """Return an aggregate that is true if both sides responded in a minute with no failures."""
    has_both_sides = bool_or(col("side") == ASK) & bool_or(col("side") == BID)
    return has_both_sides & (count("failure") == 0)


def feed_health(outcomes: DataFrame) -> DataFrame:
    """Aggregate response outcomes into per-minute offer counts, failure counts and ``all_ok``."""
    offer_counts = [
        F.sum(when(col("side") == side, col("n_offers")).otherwise(0)).alias(
            f"n_{side}_offers"
        )
        for side in SIDES
    ]
    return (
        align_snapshots(outcomes.distinct())
        .groupBy("ts")
        .agg(
            *offer_counts, count("failure").alias("n_failed"), _all_ok().alias("all_ok")
        )
    )


def minute_health(aligned_outcomes: DataFrame) -> DataFrame:
    """Compute ``all_ok`` for each minute ``ts`` with a response. Duplicates have no effect."""
    return aligned_outcomes.groupBy("ts").agg(_all_ok().alias("all_ok"))


def liveness_alerts(
    health_df: DataFrame, after_minutes: int = ALERT_AFTER_MINUTES
) -> DataFrame:
    """Return outages that lasted more than ``after_minutes`` from the last healthy minute.

    ``recovered_ts`` is null for an ongoing outage. Durations use event time, not wall-clock time.
    """
    lookahead_window = Window.orderBy(desc("ts")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    recovered_ts = F.min(when(col("all_ok"), col("ts"))).over(lookahead_window)
    outage_minutes = minutes_between(
        "ts", coalesce(recovered_ts, F.max("ts").over(lookahead_window))
    )
    return (
        health_df.withColumns(
            {"recovered_ts": recovered_ts, "silent_minutes": outage_minutes}
        )
        .filter(col("all_ok") & (col("silent_minutes") > after_minutes))
        .select(col("ts").alias("last_ok_ts"), "recovered_ts", "silent_minutes")
    )


def feed_gaps(offers: DataFrame, poll_minutes: int = POLL_MINUTES) -> DataFrame:
    """Return the intervals in which a side has no rows, with the number of missed polls."""
    return (
        align_snapshots(offers)
        .select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("prev_ts", lag("ts").over(Window.partitionBy("side").orderBy("ts")))
        .withColumn(
            "n_missed", ceil(minutes_between("prev_ts", "ts") / poll_minutes) - 1
        )
        .filter(col("n_missed") > 0)
        .select("side", "prev_ts", "ts", "n_missed")
    )


def late_arrivals(offers: DataFrame) -> DataFrame:
    """Return the late row count and maximum delay for each poll with late-arriving rows.

    A row is late if it arrives after any row of a newer poll on the same side. A poll's last row
    has its largest delay, so each poll's first and last ``seq`` identify the affected polls, and
    only late rows are shuffled. Finding those polls triggers Spark jobs.
    """
    poll_key = ["side", "timestamp"]
    polls = checkpoint(
        offers.groupBy(*poll_key).agg(
            F.min("seq").alias("first"), F.max("seq").alias("last")
        )
    )
    seq_bounds = polls.select(
        *poll_key, explode(array_distinct(array("first", "last"))).alias("seq")
    )
    delay_ms = unix_millis("max_before") - unix_millis("timestamp")
    delays = (
        running_max(seq_bounds, ["side"], "seq", "timestamp")
        .filter(delay_ms > 0)
        .groupBy(*poll_key)
        .agg(F.max(delay_ms).alias("max_delay_ms"))
    )
    # With timestamp and seq order reversed, the running max finds the lowest seq of any newer poll.
    reversed_polls = polls.select(
        *poll_key,
        (-unix_micros("timestamp")).alias("age"),
        bitwise_not("first").alias("earliness"),
    )
    late_cutoffs = running_max(reversed_polls, ["side"], "age", "earliness").select(
        *poll_key, bitwise_not("max_before").alias("overtaken_at")
    )
    return (
        offers.join(broadcast_if_small(delays.join(late_cutoffs, poll_key)), poll_key)
        .filter(col("seq") > col("overtaken_at"))
        .groupBy(*poll_key)
        .agg(
            count_distinct("seq").alias("n_late"),
            F.max("max_delay_ms").alias("max_delay_ms"),
        )
    )
