"""Incremental price versioning and machine sessionization.

Each run (a price version or a session) is merged from segments that each fall within one day. The
run stores one segment per day in ``days``, so it can be truncated at any day boundary and merged
with newer segments without rereading its source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    struct,
    unix_millis,
)

from offerlens.functions.labels import percent_above
from offerlens.functions.times import MINUTE, floor_time, utc_day
from offerlens.operators.pricing import PRICE_TOLERANCE
from offerlens.primitives.running import assign_run_ids
from offerlens.schema import LISTING_KEY

SESSION_GAP_MINUTES = 15
MOVE_THRESHOLD = 0.1


def to_price_segments(priced_offers: DataFrame) -> DataFrame:
    """Convert each cleaned, priced offer to a segment with one observation."""
    return priced_offers.select(
        *LISTING_KEY,
        "dph_total",
        utc_day("ts").alias("day"),
        col("ts").alias("start"),
        lit(1).cast("bigint").alias("n"),
    )


def price_versions(segments: DataFrame) -> DataFrame:
    """Merge a listing's consecutive same-price segments into one version, regardless of gaps."""
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("start")
    version_window = Window.partitionBy(*LISTING_KEY).orderBy("run")
    return (
        assign_run_ids(
            segments,
            listing_window,
            col("dph_total") == lag("dph_total").over(listing_window),
        )
        .groupBy(*LISTING_KEY, "run", "dph_total", "day")
        .agg(F.min("start").alias("start"), F.sum("n").alias("n"))
        .groupBy(*LISTING_KEY, "run", "dph_total")
        .agg(
            F.min("start").alias("valid_from"),
            F.sum("n").alias("n_sightings"),
            collect_list(struct("day", "start", "n")).alias("days"),
        )
        .withColumns(
            {
                "valid_to": lead("valid_from").over(version_window),
                "next_price": lead("dph_total").over(version_window),
            }
        )
        .drop("run")
    )


def price_moves(versions: DataFrame, threshold: float = MOVE_THRESHOLD) -> DataFrame:
    """Return version transitions whose relative price change exceeds ``threshold``."""
    old_price = col("dph_total")
    new_price = col("next_price")
    return versions.filter(
        F.abs(new_price - old_price) > threshold * old_price + PRICE_TOLERANCE
    ).select(
        *LISTING_KEY,
        col("valid_to").alias("ts"),
        old_price.alias("prev_price"),
        new_price.alias("dph_total"),
        percent_above(new_price, old_price).alias("change_pct"),
    )


def build_partial_sessions(
    observations: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate each machine's rows into one segment per ``gap_minutes`` time bucket.

    Rows in a bucket always belong to the same session. This limits skew: even a machine with a
    third of all rows contributes only about a hundred segments a day to the downstream window.
    """
    time_bucket = floor_time("timestamp", gap_minutes * MINUTE).alias("slot")
    return (
        observations.groupBy(
            "machine_id", utc_day("timestamp").alias("day"), time_bucket
        )
        .agg(
            F.min("timestamp").alias("start"),
            F.max("timestamp").alias("end"),
            count("*").alias("n"),
            F.max("num_gpus").alias("gpus"),
        )
        .drop("slot")
    )


def machine_sessions(
    segments: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each machine's segments into sessions, split at gaps longer than ``gap_minutes``."""
    machine_window = Window.partitionBy("machine_id").orderBy("start")
    elapsed_millis = unix_millis("start") - unix_millis(lag("end").over(machine_window))
    return (
        assign_run_ids(
            segments, machine_window, elapsed_millis <= gap_minutes * MINUTE * 1000
        )
        .groupBy("machine_id", "run", "day")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("n").alias("n"),
            F.max("gpus").alias("gpus"),
        )
        .groupBy("machine_id", "run")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("n").alias("n_rows"),
            F.max("gpus").alias("max_gpus"),
            collect_list(struct("day", "start", "end", "n", "gpus")).alias("days"),
        )
        .drop("run")
    )
