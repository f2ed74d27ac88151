"""Price and supply metrics. ``single_gpu_offers`` holds cleaned offers of one bundle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from offerlens.functions.labels import percent_above, price_band
from offerlens.operators.cleaning import (
    filter_by_side,
    filter_priced_offers,
    with_arrival_order,
)
from offerlens.primitives.joins import null_safe_join
from offerlens.primitives.quantiles import (
    cumulative_counts,
    named_percentiles,
    percentiles,
)
from offerlens.schema import ASK, BID, SIDES, SNAPSHOT_KEY, STANDARD_GPU_COUNTS

# Reported price percentiles, concentrated on the low prices that matter most to renters.
PRICE_PERCENTS = (1, 5, 10, 25, 50, 75, 95)

# Prevents floating-point error from pushing a price that equals a threshold across it.
PRICE_TOLERANCE = 1e-9


def value_for_side(side: str, column: str) -> Column:
    """Return an aggregate that selects ``column`` from the group's only row for ``side``."""
    return F.max(when(col("side") == side, col(column)))


def price_bands(
    single_gpu_offers: DataFrame, percents: Sequence[int] = PRICE_PERCENTS
) -> DataFrame:
    """Compute the offer count and price percentiles per side and minute."""
    bands = percentiles(
        single_gpu_offers, SNAPSHOT_KEY, "dph_total", named_percentiles(percents)
    )
    return bands.withColumnRenamed("n_rows", "n_offers")


def price_percentiles(
    single_gpu_offers: DataFrame, percents: Sequence[int] = PRICE_PERCENTS
) -> DataFrame:
    """Compute price percentiles per side and minute."""
    return price_bands(single_gpu_offers, percents).drop("n_offers")


def supply_by_side(single_gpu_offers: DataFrame) -> DataFrame:
    """Count priced and unpriced offers per side and minute. Minutes with no offers are omitted."""
    return single_gpu_offers.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("n_offers"))


def supply_for_side(single_gpu_offers: DataFrame, side: str = ASK) -> DataFrame:
    """Count offers per minute for one side."""
    return supply_by_side(filter_by_side(single_gpu_offers, side)).drop("side")


def distinct_gpu_counts(clean_offers: DataFrame) -> DataFrame:
    """Return the distinct on-demand bundle sizes in ascending order."""
    return (
        filter_by_side(clean_offers, ASK)
        .select("num_gpus")
        .distinct()
        .orderBy("num_gpus")
    )


def unit_price_series(clean_offers: DataFrame) -> DataFrame:
    """Compute median price per GPU by side, bundle size and minute, for sizes offered on demand."""
    keys = ["side", "num_gpus", "ts"]
    medians = percentiles(
        clean_offers, keys, "price_per_gpu", {"median_price_per_gpu": 50}
    )
    return null_safe_join(
        medians, distinct_gpu_counts(clean_offers), ["num_gpus"], "left_semi"
    ).drop("n_rows")


def percentile_ladder(
    single_gpu_offers: DataFrame, percents: Sequence[int] = PRICE_PERCENTS
) -> DataFrame:
    """Compute ask and bid price percentiles over the whole period.

    Returns one row per percentile, even for empty input. Unmatched offers are included, so
    ``spread`` is the difference between the ask and bid percentiles.
    """
    percents_by_name = named_percentiles(percents)
    percentile_structs = [
        struct(
            lit(percent).alias("pct"),
            value_for_side(ASK, name).alias("ask_price"),
            value_for_side(BID, name).alias("bid_price"),
        )
        for name, percent in percents_by_name.items()
    ]
    return (
        percentiles(single_gpu_offers, ["side"], "dph_total", percents_by_name)
        .agg(array(*percentile_structs).alias("rungs"))
        .select(inline("rungs"))
        .withColumn("spread", col("ask_price") - col("bid_price"))
    )


def price_range(single_gpu_offers: DataFrame) -> DataFrame:
    """Return one row with each side's min, median and max price and the premium between medians."""
    percents_by_name = {"min": 0, "median": 50, "max": 100}
    return (
        percentiles(single_gpu_offers, ["side"], "dph_total", percents_by_name)
        .agg(
            *[
                value_for_side(side, name).alias(f"{side}_{name}")
                for side in SIDES
                for name in percents_by_name
            ]
        )
        .withColumn("median_premium_pct", percent_above("ask_median", "bid_median"))
    )


def config_comparison(clean_offers: DataFrame) -> DataFrame:
    """Compare each on-demand bundle size's median price per GPU with the single-GPU median.

    A negative delta is a bulk discount. ``n_offers`` counts distinct on-demand IDs, treating null
    as one ID.
    """
    keys = ["side", "num_gpus"]
    price_counts = clean_offers.groupBy(*keys, "id", "price_per_gpu").count()
    offer_counts = price_counts.groupBy(*keys).agg(
        F.sum("count").alias("n_sightings"),
        count_distinct(struct("id")).alias("n_offers"),
    )
    base_price = F.max(when(col("num_gpus") == 1, col("median"))).over(
        Window.partitionBy("side")
    )
    medians = percentiles(
        price_counts, keys, "price_per_gpu", {"median": 50}, weight="count"
    )
    return (
        null_safe_join(
            medians.withColumn("delta_pct", percent_above("median", base_price)),
            offer_counts,
            keys,
        )
        .groupBy("num_gpus")
        .agg(
            value_for_side(ASK, "n_sightings").alias("n_asks"),
            value_for_side(ASK, "n_offers").alias("n_offers"),
            *[
                value_for_side(side, name).alias(f"{side}_{name}")
                for name in ("median", "delta_pct")
                for side in SIDES
            ],
        )
        .filter(col("n_asks") > 0)
        .drop("n_asks")
    )


def config_box_stats(clean_offers: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute box plot statistics of the price per GPU by side and bundle size.

    Whiskers extend at most ``iqr_multiplier`` times the interquartile range beyond the quartiles.
    """
    keys = ["side", "num_gpus"]
    quartiles = {"q1": 25, "median": 50, "q3": 75}
    price_counts = (
        filter_priced_offers(clean_offers).groupBy(*keys, "price_per_gpu").count()
    )
    price_quartiles = percentiles(
        price_counts, keys, "price_per_gpu", quartiles, weight="count"
    )

    price = col("price_per_gpu")
    q1 = col("q1")
    q3 = col("q3")
    is_outlier = (
        greatest(q1 - price, price - q3) > iqr_multiplier * (q3 - q1) + PRICE_TOLERANCE
    )
    return (
        null_safe_join(price_counts, price_quartiles, keys)
        .groupBy(*keys, *quartiles)
        .agg(
            F.min(when(~is_outlier, price)).alias("whisker_low"),
            F.max(when(~is_outlier, price)).alias("whisker_high"),
            F.sum(when(is_outlier, col("count")).otherwise(0)).alias("n_outliers"),
        )
    )


def price_band_supply(single_gpu_offers: DataFrame) -> DataFrame:
    """Compute the count and share of each snapshot's priced offers by price band."""
    n_priced = F.sum("n_offers").over(Window.partitionBy(*SNAPSHOT_KEY))
    return (
        filter_priced_offers(single_gpu_offers)
        .groupBy(*SNAPSHOT_KEY, price_band(col("dph_total")).alias("price_band"))
        .agg(count("*").alias("n_offers"))
        .withColumn("share", col("n_offers") / n_priced)
    )


def market_depth(clean_offers: DataFrame) -> DataFrame:
    """Compute the offer count and cumulative count at each price per GPU in every snapshot.

    Both sides accumulate in ascending price order, because both are prices that a renter pays.
    """
    return cumulative_counts(clean_offers, SNAPSHOT_KEY, "price_per_gpu").select(
        *SNAPSHOT_KEY,
        col("level").cast("int").alias("price_level"),
        "price_per_gpu",
        col("n").alias("n_offers"),
        col("cumulative").alias("cum_offers"),
    )


def bulk_discount_within_machine(
    aligned_offers: DataFrame, gpu_counts: Sequence[int] = STANDARD_GPU_COUNTS
) -> DataFrame:
    """Compare each bundle's price per GPU with the 1-GPU price for the same machine and minute.

    The input need not be deduplicated: one aggregation selects the first row to arrive per size.
    """

    def first_price_per_gpu(num_gpus: int) -> Column:
        return expr(
            f"min_by(dph_total, if(num_gpus = {num_gpus}, seq, NULL)) / {num_gpus}"
        )

    bundle_structs = [
        struct(
            lit(num_gpus).alias("num_gpus"),
            first_price_per_gpu(num_gpus).alias("price"),
        )
        for num_gpus in gpu_counts
        if num_gpus != 1
    ]
    keys = ["side", "num_gpus"]
    base_price = col("base")
    delta_pct = col("delta")
    delta_counts = (
        with_arrival_order(aligned_offers)
        .groupBy(*SNAPSHOT_KEY, "machine_id")
        .agg(
            first_price_per_gpu(1).alias("base"),
            array(*bundle_structs).alias("bundles"),
        )
        .select("side", "machine_id", "base", inline("bundles"))
        .filter((base_price > 0) & col("price").isNotNull())
        .groupBy(
            *keys,
            "machine_id",
            ((col("price") - base_price) / base_price * 100).alias("delta"),
        )
        .count()
    )
    totals = delta_counts.groupBy(*keys).agg(
        F.sum("count").alias("n_comparisons"),
        count_distinct("machine_id").alias("n_machines"),
        F.sum(when(delta_pct < 0, col("count")).otherwise(0)).alias("n_discounted"),
    )
    medians = percentiles(
        delta_counts, keys, delta_pct, {"median_delta_pct": 50}, "count", unrounded=True
    )
    return null_safe_join(totals, medians.drop("n_rows"), keys)
