"""Detect persistent level shifts in market price and supply.

The mix-adjusted price index controls for listing churn, and comparing each hour only with the
same hour on other days removes daily seasonality. Each series has one row per hour, so window
partitions stay small regardless of market size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log,
    median,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from offerlens.functions.times import DAY, HOUR, floor_time
from offerlens.models.price_index import mix_adjusted_price_index
from offerlens.schema import SNAPSHOT_KEY

SERIES_KEY = ("side", "metric")
# Minimum number of non-null hourly comparisons required to score a 24-hour window.
MIN_HOURS = 12
# Scale factor from median absolute deviation to standard deviation for normal noise.
MAD_TO_SIGMA = 1.4826
NOISE_FLOOR = 1e-3
# Detecting percent-level shifts does not require an index accurate to eleven digits.
INDEX_TOLERANCE = 1e-5


def market_levels(clean_df: DataFrame) -> DataFrame:
    """Return the hourly ``level`` of the price index and mean listings per snapshot, by side."""
    prices = mix_adjusted_price_index(clean_df, INDEX_TOLERANCE).select(
        "side",
        lit("price").alias("metric"),
        "hour_start",
        col("price_index").alias("level"),
    )
    supply = (
        clean_df.groupBy(*SNAPSHOT_KEY)
        .count()
        .groupBy("side", floor_time("ts", HOUR).alias("hour_start"))
        .agg(avg("count").alias("level"))
    )
    return prices.unionByName(supply.withColumn("metric", lit("supply")))


def detect_shifts(
    levels: DataFrame, min_shift_pct: float = 3, min_score: float = 3
) -> DataFrame:
    """Score each hour in ``levels`` as a candidate start of a persistent level shift.

    ``shift_pct`` compares the 24 hours starting at this hour with the previous 24, and ``score``
    normalizes the shift by the series' typical day-over-day change. ``is_shift`` flags the hour
    with the largest shift within a day on either side, if it meets both thresholds and persists:
    at least half remains a day later and relative to two days earlier, where data is available.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    time_window = series_window.orderBy(unix_seconds("hour_start"))

    def log_level(days: int) -> Column:
        return F.max(log("level")).over(
            time_window.rangeBetween(days * DAY, days * DAY)
        )

    def forward_daily_mean(name: str) -> Column:
        day_window = time_window.rangeBetween(0, DAY - HOUR)
        return when(
            count(name).over(day_window) >= MIN_HOURS, avg(name).over(day_window)
        )

    log_changes = {
        "shift": log_level(0) - log_level(-1),
        "day_after": log_level(1) - log_level(-1),
        "two_days_back": log_level(0) - log_level(-2),
    }
    shift, magnitude = col("shift"), F.abs("shift")
    noise = greatest(
        MAD_TO_SIGMA * median(magnitude).over(series_window), lit(NOISE_FLOOR)
    )
    # Break ties by the latest hour, which is the first one at the new level.
    peak_key = struct(magnitude.alias("size"), "hour_start")
    is_peak = peak_key == F.max(peak_key).over(
        time_window.rangeBetween(HOUR - DAY, DAY - HOUR)
    )
    persistence_ratio = least(*[try_divide(name, shift) for name in log_changes])
    is_large = (magnitude >= math.log1p(min_shift_pct / 100)) & (
        col("score") >= min_score
    )
    return (
        levels.withColumns(log_changes)
        .withColumn("noise", noise)
        .withColumns({name: forward_daily_mean(name) for name in log_changes})
        .withColumn("score", magnitude / col("noise"))
        .select(
            *SERIES_KEY,
            "hour_start",
            "level",
            (100 * expm1(shift)).alias("shift_pct"),
            "score",
            (is_peak & is_large & (persistence_ratio >= 0.5))
            .eqNullSafe(True)
            .alias("is_shift"),
        )
    )
