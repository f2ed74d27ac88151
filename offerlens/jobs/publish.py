"""Jobs that compute and write a table. A rerun overwrites the partitions it covers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerlens.operators import sketches
from offerlens.operators.cleaning import conform_offers, with_day
from offerlens.operators.search import (
    DEFAULT_SEARCH,
    SearchCriteria,
    top_k_offers,
    search_offers,
)
from offerlens.operators.segments import daily_market_rollup
from offerlens.schema import DAILY_OFFERS_SCHEMA
from offerlens.sources.csv_sink import build_manifest, write_offer_csv
from offerlens.sources.stored_table import StoredTable

ROLLUP_SCHEMA = (
    "side string, day date, country string, num_gpus int, n_rows bigint, n_machines bigint, "
    "median_price_per_gpu double"
)


def _write_table(
    df: DataFrame, folder: str, schema: str, *partition_by: str
) -> DataFrame:
    table = StoredTable(df.sparkSession, folder, schema, partition_by)
    table.overwrite(df)
    return table.read()


def search_and_collect(
    market: DataFrame, folder: str, criteria: SearchCriteria = DEFAULT_SEARCH
) -> DataFrame:
    """Write each poll's top matching offers, rounded and ranked, partitioned by side and day."""
    top_offers = top_k_offers(
        search_offers(market, criteria), criteria.max_offers, criteria.order
    )
    conformed = with_day(conform_offers(top_offers, keep=["rank"]))
    return _write_table(
        conformed, folder, f"{DAILY_OFFERS_SCHEMA}, rank int", "side", "day"
    )


def export_history_csv(offers: DataFrame, folder: str) -> DataFrame:
    """Export distinct observations to daily CSV files in arrival order; return the manifest."""
    write_offer_csv(offers, folder, mode="overwrite", order=["seq"], distinct=True)
    return build_manifest(offers.sparkSession, folder)


def store_market_rollup(cleaned_offers: DataFrame, folder: str) -> DataFrame:
    """Write the market rollup. Its subtotals span all days, so pass the full history."""
    return _write_table(
        daily_market_rollup(cleaned_offers), folder, ROLLUP_SCHEMA, "side"
    )


def store_price_sketches(cleaned_offers: DataFrame, folder: str) -> DataFrame:
    """Write price sketches for the days in ``cleaned_offers`` and return the full sketch table."""
    return _write_table(
        sketches.daily_price_sketches(cleaned_offers),
        folder,
        sketches.PRICE_SKETCHES_SCHEMA,
        "day",
    )


def store_entity_sketches(offers: DataFrame, folder: str) -> DataFrame:
    """Write entity sketches for the days in ``offers`` and return the full sketch table."""
    return _write_table(
        sketches.daily_entity_sketches(offers),
        folder,
        sketches.ENTITY_SKETCHES_SCHEMA,
        "day",
    )
