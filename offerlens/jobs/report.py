"""Build the market report's summary tables and chart data from the daily files."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerlens.jobs.loading import quarantine_rejects
from offerlens.operators import pricing, spreads
from offerlens.operators.cleaning import clean_offers, filter_by_gpu_count
from offerlens.operators.matching import matched_pairs
from offerlens.primitives.joins import combine_single_rows
from offerlens.session import checkpoint
from offerlens.sources import folders
from offerlens.sources.daily_files import (
    LINE_RULES,
    ParseRules,
    with_file_order,
    parse_files,
    parsed_offers,
)

REQUIRED_COLUMNS = ("id", "machine_id", "num_gpus", "dph_total")
SUCCESS_MARKER = "_SUCCESS"


def market_summary(single_gpu_offers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row with match coverage, spread statistics and each side's median price."""
    medians = pricing.price_range(single_gpu_offers).select("ask_median", "bid_median")
    return combine_single_rows(
        spreads.match_coverage(pairs), spreads.spread_stats(pairs), medians
    )


def report_tables(cleaned_offers: DataFrame) -> dict[str, DataFrame]:
    """Build the report tables, keyed by name."""
    single_gpu_offers = filter_by_gpu_count(cleaned_offers)
    pairs = matched_pairs(single_gpu_offers)
    return {
        "summary": market_summary(single_gpu_offers, pairs),
        "percentile_ladder": pricing.percentile_ladder(single_gpu_offers),
        "config_comparison": pricing.config_comparison(cleaned_offers),
        "price_percentiles": pricing.price_percentiles(single_gpu_offers),
        "spread_percentiles": spreads.spread_percentiles(pairs),
        "supply_series": pricing.supply_for_side(single_gpu_offers),
        "unit_price_series": pricing.unit_price_series(cleaned_offers),
    }


def latest_report(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete report (a folder of Parquet tables), or None."""
    markers = folders.glob_paths(spark, folder, f"report-*/{SUCCESS_MARKER}")
    return max(markers).removesuffix(f"/{SUCCESS_MARKER}") if markers else None


def analyze_market(
    lines: DataFrame, folder: str, rules: ParseRules = LINE_RULES
) -> DataFrame:
    """Write a new report and the quarantine table under ``folder``; return the report summary.

    The files are parsed and cleaned once for all tables, which are then written concurrently.
    Each report gets a timestamped folder, so earlier reports are preserved.
    """
    spark = lines.sparkSession
    parsed = parse_files(lines, rules, REQUIRED_COLUMNS)
    quarantine_rejects(parsed, folder)
    offers = with_file_order(parsed_offers(parsed))
    cleaned_offers = checkpoint(
        clean_offers(offers, whole_rows=True).drop("seq", "day", "timestamp")
    )
    # The rows are already deduplicated, so the arrival-order tiebreaker can be a constant.
    tables = report_tables(cleaned_offers.withColumn("seq", lit(0)))
    report_dir = f"{folder}/report-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%fZ}"

    @inheritable_thread_target(spark)
    def write_table(name: str) -> None:
        tables[name].write.parquet(f"{report_dir}/{name}")

    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(write_table, tables))
    folders.touch(spark, f"{report_dir}/{SUCCESS_MARKER}")
    return spark.read.schema(tables["summary"].schema).parquet(
        folders.literal(f"{report_dir}/summary")
    )
