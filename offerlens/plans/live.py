"""Named streaming queries that process all available input and return the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans.collection import FEED_HEALTH_SQL, PARSE_RESPONSES_SQL
from offerlens.plans.inputs import STORED_FIELDS_SQL, HISTORY_CTE, percentiles_sql
from offerlens.plans.preparation import OBSERVATION
from offerlens.schema import DEDUPE_KEY
from offerlens.session import new_scratch_path
from offerlens.sources.tables import stream_table
from offerlens.streaming import closed_minutes, listings, series
from offerlens.streaming.collector import TableCollector
from offerlens.streaming.live_table import LiveTable
from offerlens.streaming.liveness import LivenessAlerts


def _run_stream(
    kind: type[LiveTable], spark: SparkSession, data_dir: str, table: str = "offers"
) -> DataFrame:
    return kind(spark, new_scratch_path(spark, "live")).catch_up(
        stream_table(spark, data_dir, table)
    )


STREAM_COLLECT_OFFERS_SQL = f"""
SELECT side, timestamp::DATE AS day, timestamp, {STORED_FIELDS_SQL} FROM ({PARSE_RESPONSES_SQL})
"""


def stream_collect_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses into the daily offer table as they arrive."""
    return _run_stream(TableCollector, spark, data_dir, "api_responses")


STREAM_LIVENESS_ALERTS_SQL = f"""
WITH health AS ({FEED_HEALTH_SQL}), healthy AS (
    SELECT ts AS last_ok_ts, lead(ts) OVER (ORDER BY ts) AS recovered_ts FROM health WHERE all_ok
)
SELECT *, date_diff('minute', last_ok_ts, coalesce(recovered_ts, (SELECT max(ts) FROM health)))
    AS silent_minutes
FROM healthy WHERE silent_minutes > 10
"""


def stream_liveness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each gap of over ten minutes without a fully successful cycle."""
    return _run_stream(LivenessAlerts, spark, data_dir, "api_responses")


STREAM_CLEAN_OFFERS_SQL = f"""{HISTORY_CTE}
SELECT side, ts, machine_id, num_gpus, seq, id, dph_total, price_per_gpu FROM clean
"""


def stream_clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the clean offer table as observations arrive."""
    clean_df = _run_stream(listings.LiveCleanOffers, spark, data_dir)
    return clean_df.select(*DEDUPE_KEY, "seq", "id", "dph_total", "price_per_gpu")


STREAM_PRICE_PERCENTILES_SQL = f"""{HISTORY_CTE}
SELECT side, ts, count(*) AS n_offers, {percentiles_sql("dph_total", (1, 5, 10, 25, 50, 75, 95))}
FROM single GROUP BY ALL
"""


def stream_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute 1-GPU offer counts and price percentiles from the stream."""
    return _run_stream(series.LivePriceBands, spark, data_dir)


STREAM_SPREAD_PERCENTILES_SQL = f"""{HISTORY_CTE}
SELECT ts, count(*) AS n_pairs, {percentiles_sql("spread", (10, 25, 50, 75, 90))}
FROM pairs WHERE num_gpus = 1 GROUP BY ts
"""


def stream_spread_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute spread percentiles as asks and bids arrive."""
    return _run_stream(series.LiveSpreadBands, spark, data_dir)


STREAM_SLIDING_SUPPLY_SQL = f"""{HISTORY_CTE}, periods AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
        AS period_start
    FROM history WHERE num_gpus = 1 AND machine_id IS NOT NULL
)
SELECT side, country, period_start, count(DISTINCT machine_id) AS n_machines,
    min(dph_total) FILTER (dph_total > 0) AS min_price
FROM periods GROUP BY ALL
"""


def stream_sliding_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-GPU machine counts and minimum prices by country over one-hour sliding windows."""
    return _run_stream(series.LiveSlidingSupply, spark, data_dir)


STREAM_LISTING_STATE_SQL = f"""{HISTORY_CTE}
SELECT side, machine_id, num_gpus, min(ts) OVER listing AS first_ts, ts AS last_ts,
    id, host_id, dph_total, ts = max(ts) OVER (PARTITION BY side) AS is_listed
FROM tracked WINDOW listing AS (PARTITION BY side, machine_id, num_gpus)
QUALIFY ts = max(ts) OVER listing
"""


def stream_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each listing's latest offer and availability status from the stream."""
    return _run_stream(listings.LiveListingState, spark, data_dir)


STREAM_PRICE_MOVES_SQL = f"""{HISTORY_CTE}, steps AS (
    SELECT side, machine_id, num_gpus, ts,
        lag(dph_total) OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts) AS prev_price,
        dph_total
    FROM tracked WHERE dph_total > 0
)
SELECT *, (dph_total / prev_price - 1) * 100 AS change_pct
FROM steps WHERE abs(dph_total - prev_price) > 0.1 * prev_price + 1e-9
"""


def stream_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect listing price changes of more than ten percent in the stream."""
    return _run_stream(listings.LivePriceMoves, spark, data_dir)


STREAM_MACHINE_SESSIONS_SQL = f"""{HISTORY_CTE}, marked AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp)
        <= INTERVAL 15 MINUTE AS continues
    FROM (SELECT DISTINCT seq, machine_id, timestamp, num_gpus FROM history)
    WHERE machine_id IS NOT NULL
), started AS (
    SELECT *, max(if(continues, NULL, timestamp)) OVER (PARTITION BY machine_id ORDER BY timestamp)
        AS session_start
    FROM marked
)
SELECT machine_id, session_start, max(timestamp) AS session_end, count(*) AS n_rows,
    max(num_gpus) AS max_gpus
FROM started GROUP BY ALL
"""


def stream_machine_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the offer stream by machine, across both sides and all GPU counts."""
    return _run_stream(listings.LiveMachineSessions, spark, data_dir)


def _run_windowed_stream(
    kind: type[series.LiveSeries], spark: SparkSession, data_dir: str
) -> DataFrame:
    table = kind(spark, new_scratch_path(spark, "live"))
    table.catch_up(stream_table(spark, data_dir, "offers").select(*OBSERVATION))
    return closed_minutes.flag_open_minutes(table)


STREAM_DEDUPE_SQL = f"""{HISTORY_CTE}
SELECT side, ts, machine_id, num_gpus, seq, id, dph_total,
    ts + INTERVAL 10 MINUTE >= max(ts) OVER () AS is_open
FROM clean
"""


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream to the first arrival per listing and minute, flagging open windows."""
    return _run_windowed_stream(closed_minutes.LiveFirstArrivals, spark, data_dir)


STREAM_SPREAD_SQL = f"""{HISTORY_CTE}
SELECT ts, {percentiles_sql("spread", (10, 25, 50, 75, 90))},
    ts + INTERVAL 10 MINUTE >= (SELECT max(ts) FROM single) AS is_open
FROM pairs WHERE num_gpus = 1 GROUP BY ts
"""


def stream_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute spread percentiles from the stream, flagging open windows."""
    return _run_windowed_stream(series.LiveSpreadBands, spark, data_dir).drop("n_pairs")
