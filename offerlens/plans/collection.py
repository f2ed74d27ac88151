"""Named queries for offer ingestion: searches, API responses and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.functions import decimals
from offerlens.jobs import publish
from offerlens.operators import cleaning, feed, search
from offerlens.plans import inputs
from offerlens.plans.inputs import (
    STORED_FIELDS_SQL,
    HISTORY_CTE,
    MARKET_CTE,
    fixed_point_sql,
)
from offerlens.schema import OFFER_FIELDS, SEARCH_FIELDS, Field
from offerlens.session import new_scratch_path
from offerlens.sources import csv_sink, responses
from offerlens.sources.tables import read_raw_table, read_table, replace_nan_with_null

RANKED_COLUMNS = (
    "side",
    "timestamp",
    "rank",
    "id",
    "machine_id",
    "num_gpus",
    "dph_total",
)

ISO_TEXT = "strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ')"
CHEAPEST_FIRST = "ORDER BY dph_total, total_flops, id, machine_id, num_gpus"
STANDING_TESTS = """gpu_name = 'RTX 5090' AND disk_space >= 8 AND duration >= 21600
    AND rentable AND verified AND reliability2 >= 0.9 AND resource_type = 'gpu'"""

WITH_RESPONSES = """
WITH bodies AS (
    SELECT DISTINCT response_id, side, make_timestamp(epoch_us(timestamp)) AS timestamp,
        CASE WHEN error IS NULL AND json_valid(body) THEN body END AS body
    FROM api_responses
), outcomes AS (
    SELECT *, (json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.offers'), 'NULL') IN ('ARRAY', 'NULL')) IS TRUE AS ok
    FROM bodies
), elements AS (
    SELECT response_id, side, timestamp, unnest(json_extract(body, '$.offers[*]')) AS offer,
        generate_subscripts(json_extract(body, '$.offers[*]'), 1)::INT AS position
    FROM outcomes WHERE ok
)"""


def _json_field_sql(field: Field) -> str:
    json_type = f"json_type(offer, '$.{field.name}')"
    raw_value = f"(offer ->> '$.{field.name}')"
    is_number = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    type_checks = {
        "string": f"{json_type} = 'VARCHAR'",
        "boolean": f"{json_type} = 'BOOLEAN'",
        "double": is_number,
    }
    is_valid = type_checks.get(
        field.type, f"{is_number} AND try_cast({raw_value} AS DOUBLE) % 1 = 0"
    )
    return f"CASE WHEN {is_valid} THEN try_cast({raw_value} AS {field.type}) END AS {field.name}"


def number_text_sql(number: str, decimals: int | None) -> str:
    """Build a SQL expression that formats a number for the daily CSV files."""
    if decimals:
        return fixed_point_sql(number, decimals)
    return rf"regexp_replace({number}::VARCHAR, '\.0$', '')"


def csv_line_sql(texts: list[str]) -> str:
    """Build SQL that serialises ``timestamp`` and the given string expressions as a CSV line."""
    quoted_expr = """'"' || replace(t, '"', '""') || '"'"""
    field_expr = (
        rf"""coalesce(if(regexp_matches(t, '[,"\r\n]'), {quoted_expr}, t), '')"""
    )
    return f"array_to_string([{field_expr} FOR t IN [{', '.join([ISO_TEXT, *texts])}]], ',')"


OFFER_LINE = csv_line_sql(
    [
        f.name if f.type == "string" else number_text_sql(f.name, f.decimals)
        for f in OFFER_FIELDS
    ]
)

PARSE_RESPONSES_SQL = f"""{WITH_RESPONSES}
SELECT response_id, position, side, timestamp,
    {", ".join(map(_json_field_sql, OFFER_FIELDS + SEARCH_FIELDS))}
FROM elements
"""


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse API responses into raw, unrounded offers, including search fields."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return responses.parse_responses(responses.dedupe_responses(responses_df))


FEED_HEALTH_SQL = f"""{WITH_RESPONSES}, sized AS (
    SELECT *, if(ok, coalesce(json_array_length(body, '$.offers'), 0), 0) AS n FROM outcomes
)
SELECT date_trunc('minute', timestamp) AS ts, sum(if(side = 'ask', n, 0))::BIGINT AS n_ask_offers,
    sum(if(side = 'bid', n, 0))::BIGINT AS n_bid_offers, count(*) FILTER (NOT ok) AS n_failed,
    count(DISTINCT side) = 2 AND bool_and(ok) AS all_ok
FROM sized GROUP BY 1
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer and failure counts per collection cycle, and whether both sides succeeded."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return feed.feed_health(responses.get_response_outcomes(responses_df))


SEARCH_OFFERS_SQL = f"{MARKET_CTE} SELECT * FROM market WHERE {STANDING_TESTS}"


def search_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all market offers that match the default search filters."""
    return replace_nan_with_null(
        search.search_offers(read_raw_table(spark, data_dir, "market_offers"))
    )


CHEAPEST_OFFERS_SQL = f"""{MARKET_CTE}
SELECT side, timestamp,
    row_number() OVER (PARTITION BY side, timestamp {CHEAPEST_FIRST})::INT AS rank,
    id, machine_id, num_gpus, dph_total
FROM market QUALIFY rank <= 512
"""


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 512 cheapest offers per poll across all GPU models."""
    market_df = read_table(spark, data_dir, "market_offers")
    return search.cheapest_offers(market_df).select(*RANKED_COLUMNS)


SEARCH_AND_COLLECT_SQL = f"""{MARKET_CTE}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY side, timestamp {CHEAPEST_FIRST})::INT AS rank
    FROM market WHERE {STANDING_TESTS}
)
SELECT side, timestamp, rank, id, machine_id, num_gpus,
    {fixed_point_sql("dph_total", 4)}::DOUBLE AS dph_total
FROM ranked WHERE rank <= 512
"""


def search_and_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default search and store the 512 cheapest matches per poll."""
    market_df = read_raw_table(spark, data_dir, "market_offers")
    stored_df = publish.search_and_collect(market_df, new_scratch_path(spark, "found"))
    return stored_df.select(*RANKED_COLUMNS)


SEARCH_LIMIT_BIAS_SQL = f"""{MARKET_CTE}, ordered AS (
    SELECT *, unnest(['cheapest', 'most_reliable', 'most_powerful']) AS sort_order,
        unnest([dph_total, -reliability2, -total_flops]) AS first_key,
        unnest([total_flops, 0, 0]) AS second_key
    FROM market WHERE {STANDING_TESTS}
), marked AS (
    SELECT *, 512 >= row_number() OVER (PARTITION BY sort_order, side, timestamp
        ORDER BY first_key, second_key, dph_total, id, machine_id, num_gpus) AS collected
    FROM ordered
)
SELECT sort_order, side, timestamp, count(*) AS n_matching,
    count(*) FILTER (collected) AS n_collected, count(*) FILTER (num_gpus = 1) AS supply_matching,
    count(*) FILTER (collected AND num_gpus = 1) AS supply_collected,
    median(dph_total) FILTER (num_gpus = 1) AS median_matching,
    median(dph_total) FILTER (collected AND num_gpus = 1) AS median_collected
FROM marked GROUP BY ALL
"""


def search_limit_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collected supply and prices with all matches to measure sort order and limit bias."""
    return search.search_limit_bias(read_raw_table(spark, data_dir, "market_offers"))


RUN_SAVED_SEARCHES_SQL = f"""{MARKET_CTE}
SELECT search_id, m.side, timestamp,
    row_number() OVER (PARTITION BY search_id, m.side, timestamp {CHEAPEST_FIRST})::INT AS rank,
    id, machine_id, dph_total
FROM market m JOIN saved_searches s ON (s.side IS NULL OR s.side = m.side)
    AND (gpu_names IS NULL OR list_contains(gpu_names, gpu_name))
    AND (isnan(min_disk_space) IS NOT FALSE OR disk_space >= min_disk_space)
    AND (isnan(min_duration) IS NOT FALSE OR duration >= min_duration)
    AND (isnan(min_reliability) IS NOT FALSE OR reliability2 >= min_reliability)
    AND (s.rentable IS NULL OR s.rentable = m.rentable)
    AND (s.verified IS NULL OR s.verified = m.verified)
    AND (s.resource_type IS NULL OR s.resource_type = m.resource_type)
QUALIFY rank <= max_offers
"""


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest matching offers for each saved search and poll."""
    market_df = read_raw_table(spark, data_dir, "market_offers")
    return search.run_saved_searches(
        market_df, read_table(spark, data_dir, "saved_searches")
    )


CONFORM_OFFERS_SQL = (
    f"{MARKET_CTE} SELECT side, timestamp, {STORED_FIELDS_SQL} FROM market"
)


def conform_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all market offers to the storage schema and its decimal precision."""
    return cleaning.conform_offers(read_raw_table(spark, data_dir, "market_offers"))


FORMAT_FIXED_SQL = f"""{MARKET_CTE}
SELECT side, timestamp, id,
    {", ".join(f"{fixed_point_sql(f.name, f.decimals)} AS {f.name}" for f in OFFER_FIELDS if f.decimals)}
FROM market
"""


def format_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each offer's decimal fields as the fixed-point strings used in the daily files."""
    formatted_cols = [
        decimals.format_fixed(col(field.name), field.decimals).alias(field.name)
        for field in OFFER_FIELDS
        if field.decimals
    ]
    market_df = read_raw_table(spark, data_dir, "market_offers")
    return market_df.select("side", "timestamp", "id", *formatted_cols)


WRITE_OFFER_CSV_SQL = f"""{MARKET_CTE}
SELECT side, timestamp::DATE AS day, {OFFER_LINE} AS line_text FROM market
"""


def write_offer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all market offers to daily CSV files and read back the written lines."""
    output_dir = new_scratch_path(spark, "market-csv")
    csv_sink.write_offer_csv(
        read_raw_table(spark, data_dir, "market_offers"), output_dir
    )
    return csv_sink.read_written_lines(spark, output_dir)


EXPORT_HISTORY_CSV_SQL = f"""{HISTORY_CTE}
SELECT side, day, count(*) AS n_lines, sum(strlen({OFFER_LINE}) + 1)::BIGINT AS n_bytes
FROM (SELECT DISTINCT ON (seq) * FROM history) GROUP BY ALL
"""


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history in the collector's CSV format, and return the manifest."""
    output_dir = new_scratch_path(spark, "export")
    return publish.export_history_csv(inputs.offers(spark, data_dir), output_dir)
