"""Measure how often listings are present in market snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from offerlens.functions.times import HOUR, floor_time
from offerlens.operators.snapshots import snapshot_counts
from offerlens.primitives.joins import null_safe_join
from offerlens.primitives.quantiles import percentiles
from offerlens.schema import LISTING_KEY

# Snapshot count thresholds for classifying a listing as persistent (>=) or transient (<).
PERSISTENT_THRESHOLD = 70
TRANSIENT_THRESHOLD = 10
# Minimum share of snapshots in which a listing must appear to be considered highly available.
HIGH_AVAILABILITY_THRESHOLD = 0.5


def _count_appearances(clean_df: DataFrame) -> DataFrame:
    return clean_df.groupBy(*LISTING_KEY).agg(count("*").alias("n_present"))


def listing_presence(clean_df: DataFrame) -> DataFrame:
    """Return the count and share of snapshots in which each listing appears, per side."""
    return (
        _count_appearances(clean_df)
        .join(snapshot_counts(clean_df), "side")
        .withColumn("presence_share", col("n_present") / col("n_snapshots"))
        .drop("n_snapshots")
    )


def churn_summary(
    clean_df: DataFrame,
    high: int = PERSISTENT_THRESHOLD,
    low: int = TRANSIENT_THRESHOLD,
) -> DataFrame:
    """Return the median presence and the persistent and transient listing counts, per side.

    Persistent listings appear in at least ``high`` snapshots, transient ones in fewer than ``low``.
    """
    listings = _count_appearances(clean_df)
    churn_counts = listings.groupBy("side").agg(
        count_if(col("n_present") >= high).alias("n_persistent"),
        count_if(col("n_present") < low).alias("n_transient"),
    )
    medians = percentiles(listings, ["side"], "n_present", {"median_present": 50})
    summary = null_safe_join(
        null_safe_join(medians, churn_counts, ["side"]),
        snapshot_counts(clean_df),
        ["side"],
    )
    return summary.select(
        "side",
        col("n_rows").alias("n_listings"),
        "median_present",
        (col("median_present") / col("n_snapshots")).alias("median_share"),
        "n_persistent",
        "n_transient",
    )


def _with_availability(clean_df: DataFrame, min_share: float) -> DataFrame:
    """Add ``is_available``: whether the listing appears in at least ``min_share`` of snapshots."""
    return (
        clean_df.withColumn(
            "n_present", count("*").over(Window.partitionBy(*LISTING_KEY))
        )
        .join(snapshot_counts(clean_df), "side")
        .withColumn("is_available", col("n_present") / col("n_snapshots") >= min_share)
    )


def high_availability_offers(
    clean_df: DataFrame, min_share: float = HIGH_AVAILABILITY_THRESHOLD
) -> DataFrame:
    """Keep rows for listings that appear in at least ``min_share`` of their side's snapshots."""
    return (
        _with_availability(clean_df, min_share)
        .filter("is_available")
        .select(*clean_df.columns)
    )


def high_availability_trend(
    single_gpu_offers: DataFrame, min_share: float = HIGH_AVAILABILITY_THRESHOLD
) -> DataFrame:
    """Compute hourly median prices for the whole market and for the high-availability panel."""
    scopes = expr("if(is_available, array('market', 'panel'), array('market'))")
    scoped_prices = _with_availability(single_gpu_offers, min_share).select(
        "side",
        floor_time("ts", HOUR).alias("hour_start"),
        "dph_total",
        explode(scopes).alias("scope"),
    )

    def value_for_scope(scope: str, column: str):
        return F.max(when(col("scope") == scope, col(column)))

    return (
        percentiles(
            scoped_prices, ["side", "hour_start", "scope"], "dph_total", {"median": 50}
        )
        .groupBy("side", "hour_start")
        .agg(
            value_for_scope("market", "n_rows").alias("n_rows"),
            value_for_scope("market", "median").alias("median_price"),
            coalesce(value_for_scope("panel", "n_rows"), lit(0)).alias("n_panel_rows"),
            value_for_scope("panel", "median").alias("panel_median_price"),
        )
    )
