"""Shared inputs for named queries, as Spark DataFrames and DuckDB common table expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import cleaning
from offerlens.operators.matching import matched_pairs
from offerlens.schema import OFFER_FIELDS, SEARCH_FIELDS, Field
from offerlens.sources.tables import read_table


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offer history table."""
    return read_table(spark, data_dir, "offers")


def load_aligned_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load offers with standard GPU counts, aligned to the minute but not deduplicated."""
    return cleaning.align_snapshots(
        cleaning.filter_standard_configs(offers(spark, data_dir))
    )


def load_clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean offers. Later side, machine or GPU count filters are pushed down to the scan."""
    return cleaning.clean_offers(offers(spark, data_dir))


def load_single_gpu_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean 1-GPU offers."""
    return cleaning.filter_by_gpu_count(load_clean_offers(spark, data_dir))


def load_tracked_offers(
    spark: SparkSession, data_dir: str, side: str | None = None
) -> DataFrame:
    """Load clean offers with a non-null machine ID, optionally filtered by side."""
    offers_df = cleaning.filter_known_machines(load_clean_offers(spark, data_dir))
    return cleaning.filter_by_side(offers_df, side) if side else offers_df


def load_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load matched ask/bid pairs for all standard GPU counts."""
    return matched_pairs(load_aligned_offers(spark, data_dir))


def load_single_gpu_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load matched 1-GPU ask/bid pairs."""
    return cleaning.filter_by_gpu_count(load_matched_pairs(spark, data_dir))


def percentiles_sql(expr: str, percentiles: Iterable[int]) -> str:
    """Build a SQL select list with one ``pN`` column per percentile."""
    return ", ".join(f"quantile_cont({expr}, {p / 100}) AS p{p}" for p in percentiles)


def fixed_point_sql(number: str, decimals: int) -> str:
    """Build a SQL expression that formats a number as a fixed-point string.

    ``printf`` rounds half to even, so exact ties are nudged away from zero first.
    """
    is_tie = f"abs({number}) * {2 ** (decimals + 1)} % 2 = 1"
    return f"printf('%.{decimals}f', if({is_tie}, nextafter({number}, 2 * {number}), {number}))"


def _normalised_sql(table: str, fields: Iterable[Field]) -> str:
    double_cols = [field.name for field in fields if field.type == "double"]
    nan_to_null_exprs = [
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_cols
    ]
    replacements = ", ".join(
        ["make_timestamp(epoch_us(timestamp)) AS timestamp", *nan_to_null_exprs]
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


STORED_FIELDS_SQL = ", ".join(
    (
        f"{fixed_point_sql(f.name, f.decimals)}::DOUBLE AS {f.name}"
        if f.decimals
        else f.name
    )
    for f in OFFER_FIELDS
)

MARKET_CTE = (
    f"WITH market AS ({_normalised_sql('market_offers', OFFER_FIELDS + SEARCH_FIELDS)})"
)

HISTORY_CTE = f"""
WITH RECURSIVE history AS (
    SELECT *, date_trunc('minute', timestamp) AS ts, date_trunc('hour', timestamp) AS hour_start,
        timestamp::DATE AS day,
        coalesce(nullif(trim(string_split(geolocation, ',')[-1], ' '), ''), 'unknown') AS country
    FROM ({_normalised_sql("offers", OFFER_FIELDS)})
), clean AS (
    SELECT *, dph_total / num_gpus AS price_per_gpu,
        CASE WHEN dph_total < 0.4 THEN 'cheap' WHEN dph_total < 0.7 THEN 'mid'
            WHEN dph_total >= 0.7 THEN 'expensive' END AS price_band
    FROM history WHERE num_gpus IN (1, 2, 4, 8)
    QUALIFY row_number() OVER (PARTITION BY side, ts, machine_id, num_gpus ORDER BY seq) = 1
), single AS (
    SELECT * FROM clean WHERE num_gpus = 1
), tracked AS (
    SELECT *, dense_rank() OVER (PARTITION BY side ORDER BY ts) AS snapshot_no
    FROM clean WHERE machine_id IS NOT NULL
), pairs AS (
    SELECT a.*, a.id AS id_ask, b.id AS id_bid,
        a.dph_total AS dph_total_ask, b.dph_total AS dph_total_bid,
        a.dph_total - b.dph_total AS spread,
        (a.dph_total / nullif(b.dph_total, 0) - 1) * 100 AS premium_pct,
        ['negative', 'zero', 'positive'][sign(a.dph_total - b.dph_total) + 2] AS regime
    FROM clean a JOIN clean b ON a.ts = b.ts AND a.num_gpus = b.num_gpus
        AND a.machine_id IS NOT DISTINCT FROM b.machine_id
    WHERE a.side = 'ask' AND b.side = 'bid'
)"""
