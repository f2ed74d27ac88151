"""Supply and price metrics by location, reliability, hour of day and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, lit

from offerlens.functions.labels import RELIABILITY_EDGES, country, reliability_tier
from offerlens.functions.times import hour_of_day, utc_day
from offerlens.primitives.joins import null_safe_join
from offerlens.primitives.quantiles import percentiles


def _summarise(
    row_counts: DataFrame,
    keys: Sequence[str],
    price_column: str,
    median_alias: str,
    subtotals: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count, distinct machine count and median price per group.

    ``row_counts`` is pre-aggregated by machine and price. Prices rarely change between polls, so
    it has far fewer rows than the source data.
    """

    def count_by(column: str) -> DataFrame:
        if not subtotals:
            return row_counts
        # Medians and distinct counts are non-additive, so replicate rows into each subtotal group.
        counts = row_counts.groupBy(*keys, column).agg(F.sum("count").alias("count"))
        for dimension in subtotals:
            counts = counts.withColumn(dimension, explode(array(dimension, lit(None))))
        return counts

    totals = (
        count_by("machine_id")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct("machine_id").alias("n_machines"),
        )
    )
    medians = percentiles(
        count_by(price_column), keys, price_column, {median_alias: 50}, weight="count"
    )
    return null_safe_join(totals, medians.drop("n_rows"), keys)


def _segment(single_gpu_offers: DataFrame, dimension: str, label: Column) -> DataFrame:
    row_counts = single_gpu_offers.groupBy(
        "side", label.alias(dimension), "machine_id", "dph_total"
    ).count()
    return _summarise(row_counts, ["side", dimension], "dph_total", "median_price")


def segment_by_location(single_gpu_offers: DataFrame) -> DataFrame:
    """Compute the row count, machine count and median price per side and country."""
    return _segment(single_gpu_offers, "country", country("geolocation"))


def segment_by_reliability(
    single_gpu_offers: DataFrame, edges: tuple[float, float, float] = RELIABILITY_EDGES
) -> DataFrame:
    """Compute the row count, machine count and median price per side and reliability tier."""
    return _segment(
        single_gpu_offers, "tier", reliability_tier(col("reliability2"), edges)
    )


def daily_market_rollup(clean_offers: DataFrame) -> DataFrame:
    """Compute the row count, machine count and median price per GPU for each side.

    Groups by day, country and bundle size, with subtotals. A null in one of those three columns
    marks a subtotal over that dimension.
    """
    keys = ["side", "day", "country", "num_gpus"]
    row_counts = (
        clean_offers.withColumns(
            {"day": utc_day("ts"), "country": country("geolocation")}
        )
        .groupBy(*keys, "machine_id", "price_per_gpu")
        .count()
    )
    return _summarise(
        row_counts, keys, "price_per_gpu", "median_price_per_gpu", subtotals=keys[1:]
    )


def hour_of_day_profile(single_gpu_offers: DataFrame) -> DataFrame:
    """Compute mean supply per snapshot and the p10 and median prices by side and UTC hour."""
    keys = ["side", "hour_of_day"]
    offers = single_gpu_offers.withColumn("hour_of_day", hour_of_day("ts"))
    snapshot_counts = offers.select(*keys, "ts").distinct().groupBy(*keys).count()
    prices = percentiles(
        offers, keys, "dph_total", {"p10_price": 10, "median_price": 50}
    )
    return null_safe_join(prices, snapshot_counts, keys).select(
        *keys,
        col("count").alias("n_snapshots"),
        (col("n_rows") / col("count")).alias("mean_supply"),
        "p10_price",
        "median_price",
    )
