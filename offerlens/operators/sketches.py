"""Bounded-size daily sketches that can be merged for approximate queries over longer periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    unix_date,
)

from offerlens.operators.cleaning import filter_priced_offers, with_day
from offerlens.operators.pricing import PRICE_PERCENTS

# A KLL sketch of this size takes about 100 KB and has a rank error below 0.1%.
PRICE_SKETCH_SIZE = 4096
# A HyperLogLog sketch with 2**16 buckets takes 64 KB and has a standard error of 0.4%.
ENTITY_SKETCH_BITS = 16

ENTITY_ID_COLUMNS = {"offer": "id", "machine": "machine_id", "host": "host_id"}

PRICE_SKETCHES_SCHEMA = (
    "side string, num_gpus int, day date, n_values bigint, sketch binary"
)
ENTITY_SKETCHES_SCHEMA = (
    "side string, day date, entity string, n_rows bigint, sketch binary"
)


def daily_price_sketches(clean_offers: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of the price per GPU for each side, bundle size and day."""
    return (
        with_day(filter_priced_offers(clean_offers), "ts")
        .groupBy("side", "num_gpus", "day")
        .agg(
            count("*").alias("n_values"),
            kll_sketch_agg_double("price_per_gpu", PRICE_SKETCH_SIZE).alias("sketch"),
        )
    )


def approx_price_ladder(
    sketches: DataFrame, percents: Sequence[int] = PRICE_PERCENTS
) -> DataFrame:
    """Estimate price percentiles per day and for the whole period, marked by a null ``day``."""
    fractions = lit([percent / 100 for percent in percents])
    percentile_structs = arrays_zip(
        lit(list(percents)).alias("pct"),
        kll_sketch_get_quantile_double("sketch", fractions).alias("price_per_gpu"),
    )
    return (
        sketches.withColumn("day", explode(array("day", lit(None))))
        .groupBy("side", "num_gpus", "day")
        .agg(
            F.sum("n_values").alias("n_values"),
            kll_merge_agg_double("sketch", PRICE_SKETCH_SIZE).alias("sketch"),
        )
        .select("*", inline(percentile_structs))
        .select("side", "num_gpus", "day", "pct", "n_values", "price_per_gpu")
    )


def daily_entity_sketches(offers: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the offer, machine and host IDs for each side and day."""
    sketch_structs = [
        struct(
            lit(entity).alias("entity"),
            count(column).alias("n_rows"),
            hll_sketch_agg(column, ENTITY_SKETCH_BITS).alias("sketch"),
        )
        for entity, column in ENTITY_ID_COLUMNS.items()
    ]
    return (
        with_day(offers)
        .groupBy("side", "day")
        .agg(array(*sketch_structs).alias("summaries"))
        .select("side", "day", inline("summaries"))
    )


def approx_entity_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day and over a trailing window of seven calendar days."""
    week_window = (
        Window.partitionBy("side", "entity")
        .orderBy(unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "side",
        "day",
        "entity",
        "n_rows",
        hll_sketch_estimate("sketch").alias("n_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias("n_week"),
    )
