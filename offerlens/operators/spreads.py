"""On-demand versus spot price spreads. ``pairs`` holds matched listings with their ``spread``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    try_divide,
    when,
)

from offerlens.functions.labels import country, percent_above, regime
from offerlens.functions.times import minutes_between
from offerlens.primitives.joins import null_safe_join, combine_single_rows
from offerlens.primitives.quantiles import named_percentiles, percentiles
from offerlens.primitives.running import assign_run_ids
from offerlens.schema import PAIR_KEY

# The reported spread percentiles.
SPREAD_PERCENTS = (10, 25, 50, 75, 90)


def with_premium_pct(pairs: DataFrame) -> DataFrame:
    """Add ``premium_pct``: the percentage by which the on-demand price exceeds the spot price."""
    return pairs.withColumn(
        "premium_pct", percent_above("dph_total_ask", "dph_total_bid")
    )


def with_spread_regime(pairs: DataFrame) -> DataFrame:
    """Add ``regime``: whether the spread is positive, zero or negative."""
    return pairs.withColumn("regime", regime(col("spread")))


def listing_premiums(pairs: DataFrame) -> DataFrame:
    """Return each pair's ask and bid prices, dollar and percentage premiums, and spread regime."""
    return with_spread_regime(with_premium_pct(pairs)).select(
        *PAIR_KEY,
        col("dph_total_ask").alias("ask_price"),
        col("dph_total_bid").alias("bid_price"),
        col("spread").alias("premium"),
        "premium_pct",
        "regime",
    )


def spread_bands(
    pairs: DataFrame, percents: Sequence[int] = SPREAD_PERCENTS
) -> DataFrame:
    """Compute the pair count and spread percentiles per minute."""
    bands = percentiles(pairs, ["ts"], "spread", named_percentiles(percents))
    return bands.withColumnRenamed("n_rows", "n_pairs")


def spread_percentiles(
    pairs: DataFrame, percents: Sequence[int] = SPREAD_PERCENTS
) -> DataFrame:
    """Compute spread percentiles per minute."""
    return spread_bands(pairs, percents).drop("n_pairs")


def _coverage_aggregates() -> list[Column]:
    return [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_distinct("ts").alias("n_snapshots"),
        count("*").alias("n_pairs"),
    ]


def match_coverage(pairs: DataFrame) -> DataFrame:
    """Return one row with the time range, snapshot count and pair count."""
    return pairs.agg(*_coverage_aggregates())


def spread_summary(pairs: DataFrame, group_key: str = "num_gpus") -> DataFrame:
    """Compute coverage, median spread and mean spread over the whole period by ``group_key``."""
    totals = pairs.groupBy(group_key).agg(
        *_coverage_aggregates(), avg("spread").alias("mean_spread")
    )
    medians = percentiles(pairs, [group_key], "spread", {"median_spread": 50})
    return null_safe_join(totals, medians, [group_key]).select(
        group_key,
        "first_ts",
        "last_ts",
        "n_snapshots",
        "n_pairs",
        "median_spread",
        "mean_spread",
    )


def spread_stats(pairs: DataFrame) -> DataFrame:
    """Return one row with the overall median and mean spread, even for empty input."""
    keyed_pairs = pairs.withColumn("everything", lit(True))
    median = percentiles(keyed_pairs, ["everything"], "spread", {"median_spread": 50})
    return combine_single_rows(
        median.select("median_spread"), pairs.agg(avg("spread").alias("mean_spread"))
    )


def negative_spread_machines(pairs: DataFrame) -> DataFrame:
    """Report the frequency and size of negative spreads (spot above on-demand) per machine.

    Machines with no negative spreads are omitted.
    """
    is_negative = col("spread") < 0
    return (
        pairs.groupBy("machine_id")
        .agg(
            count("spread").alias("n_pairs"),
            count_if(is_negative).alias("n_negative"),
            try_divide(count_if(is_negative), count("spread")).alias("negative_share"),
            F.min("spread").alias("min_spread"),
            F.max(when(is_negative, col("ts"))).alias("last_negative_ts"),
        )
        .filter(col("n_negative") > 0)
    )


def negative_spread_episodes(pairs: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Group each machine's consecutive negative spreads into episodes. Expects one bundle size."""
    machine_window = Window.partitionBy("machine_id").orderBy("ts")
    continues_episode = (lag("spread").over(machine_window) < 0) & (
        minutes_between(lag("ts").over(machine_window), "ts") <= max_gap_minutes
    )
    return (
        assign_run_ids(
            pairs.filter(col("spread").isNotNull()), machine_window, continues_episode
        )
        .filter(col("spread") < 0)
        .groupBy("machine_id", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_pairs"),
            F.min("spread").alias("min_spread"),
        )
        .drop("run")
    )


def spread_regime_profile(
    pairs: DataFrame,
    hardware_columns: Sequence[str] = ("cpu_cores", "cpu_ram", "inet_down"),
) -> DataFrame:
    """Compute each spread regime's share of pairs and median hardware specs per country."""
    hardware_values = (
        with_spread_regime(pairs.filter(col("spread").isNotNull()))
        .groupBy(
            country("geolocation_ask").alias("country"),
            "regime",
            *[
                col(f"{name}_ask").cast("double").alias(name)
                for name in hardware_columns
            ],
        )
        .count()
        .unpivot(
            ["country", "regime", "count"],
            list(hardware_columns),
            "attribute",
            "reading",
        )
    )
    medians = percentiles(
        hardware_values,
        ["country", "regime", "attribute"],
        "reading",
        {"median": 50},
        weight="count",
    )
    pivot_exprs = {
        f"median_{name}": F.max(when(col("attribute") == name, col("median")))
        for name in hardware_columns
    }
    share = col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("country"))
    return (
        medians.groupBy("country", "regime")
        .agg(
            F.max("n_rows").alias("n_pairs"),
            *[c.alias(name) for name, c in pivot_exprs.items()],
        )
        .select("country", "regime", "n_pairs", share.alias("share"), *pivot_exprs)
    )
