"""Data profiling for the offer history: volume, entity cardinality and the effects of cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from offerlens.functions.times import utc_day
from offerlens.operators.cleaning import align_snapshots, filter_standard_configs
from offerlens.schema import DEDUPE_KEY, STANDARD_GPU_COUNTS

HARDWARE_COLUMNS = ("cpu_cores", "cpu_ram", "inet_up", "inet_down", "reliability2")


def snapshot_sizes(offers: DataFrame) -> DataFrame:
    """Count rows per side and exact poll timestamp, before any cleaning."""
    return offers.groupBy("side", "timestamp").agg(count("*").alias("n_offers"))


def volume_profile(offers: DataFrame) -> DataFrame:
    """Compute the poll count, row count, poll size statistics and time range per side."""
    return (
        snapshot_sizes(offers)
        .groupBy("side")
        .agg(
            count("*").alias("n_snapshots"),
            F.sum("n_offers").alias("n_rows"),
            avg("n_offers").alias("mean_offers"),
            F.min("n_offers").alias("min_offers"),
            F.max("n_offers").alias("max_offers"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def entity_cardinality(offers: DataFrame) -> DataFrame:
    """Compute exact distinct counts of offer IDs, machines and hosts per side."""
    # Deduplicate first, because Spark expands each row once per distinct aggregate.
    return (
        offers.select("side", "id", "machine_id", "host_id")
        .distinct()
        .groupBy("side")
        .agg(
            count_distinct("id").alias("n_offers"),
            count_distinct("machine_id").alias("n_machines"),
            count_distinct("host_id").alias("n_hosts"),
        )
    )


def config_distribution(offers: DataFrame) -> DataFrame:
    """Count distinct offer IDs per side and standard bundle size."""
    by_size = filter_standard_configs(offers).groupBy("side", "num_gpus")
    return by_size.agg(count_distinct("id").alias("n_offers"))


def hardware_ranges(
    clean_offers: DataFrame, columns: Sequence[str] = HARDWARE_COLUMNS
) -> DataFrame:
    """Compute the minimum and maximum of each hardware column per side."""
    range_structs = [
        struct(
            lit(name).alias("attribute"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    by_side = clean_offers.groupBy("side").agg(array(*range_structs).alias("ranges"))
    return by_side.select("side", inline("ranges"))


def cleaning_audit(
    offers: DataFrame, gpu_counts: Sequence[int] = STANDARD_GPU_COUNTS
) -> DataFrame:
    """Count rows that cleaning drops, by reason, and nulls in retained rows, per side and day."""
    is_standard = coalesce(col("num_gpus").isin(*gpu_counts), lit(False))
    null_check_columns = {
        "price": "dph_total",
        "machine": "machine_id",
        "host": "host_id",
        "id": "id",
    }
    first_values = [
        min_by(name, "seq").alias(name) for name in ("dph_total", "host_id", "id")
    ]
    return (
        align_snapshots(offers)
        .groupBy(*DEDUPE_KEY)
        .agg(count("*").alias("n"), *first_values)
        .groupBy("side", utc_day("ts").alias("day"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(is_standard, 0).otherwise(col("n"))).alias("n_odd_config"),
            F.sum(when(is_standard, col("n") - 1).otherwise(0)).alias("n_duplicates"),
            count_if(is_standard).alias("n_clean"),
            *[
                count_if(is_standard & col(column).isNull()).alias(f"n_no_{name}")
                for name, column in null_check_columns.items()
            ],
        )
    )
