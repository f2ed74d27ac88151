"""Named queries that track each listing's id, specification and price over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs.timelines import PriceHistory
from offerlens.operators import backtest, changes, spot
from offerlens.operators.cleaning import filter_by_side
from offerlens.plans import inputs
from offerlens.plans.inputs import HISTORY_CTE
from offerlens.schema import ASK, BID
from offerlens.session import new_scratch_path

BY_LISTING = "(PARTITION BY side, machine_id, num_gpus ORDER BY ts)"

ID_STABILITY_SQL = f"""{HISTORY_CTE}
SELECT side, count(*) AS n_listings, count(*) FILTER (ids = 1) AS n_stable,
    count(*) FILTER (ids > 1) AS n_unstable
FROM (SELECT side, count(DISTINCT id) AS ids FROM clean GROUP BY side, machine_id, num_gpus)
GROUP BY side
"""


def id_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with a single offer id and listings with multiple ids, per side."""
    return changes.id_stability(inputs.load_clean_offers(spark, data_dir))


ID_CHANGES_SQL = f"""{HISTORY_CTE}
SELECT side, machine_id, num_gpus, ts, lag(id) OVER {BY_LISTING} AS prev_id, id,
    row_number() OVER (PARTITION BY side, machine_id, num_gpus, id ORDER BY ts) > 1
        AS is_reappearance
FROM clean WHERE id IS NOT NULL QUALIFY prev_id <> id
"""


def id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's offer id changes, flagging ids it has used before."""
    return changes.id_changes(inputs.load_clean_offers(spark, data_dir))


PRICE_MOVERS_SQL = f"""{HISTORY_CTE}, steps AS (
    SELECT *, dph_total - lag(dph_total) OVER {BY_LISTING} AS step
    FROM clean WHERE dph_total IS NOT NULL
)
SELECT side, machine_id, num_gpus, count(*) FILTER (step <> 0) AS n_changes,
    first(dph_total ORDER BY ts) AS first_price, last(dph_total ORDER BY ts) AS last_price,
    max(abs(step)) AS max_abs_change
FROM steps GROUP BY ALL HAVING n_changes > 0
"""


def price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose price changed, with the change count and largest absolute change."""
    return changes.price_movers(inputs.load_clean_offers(spark, data_dir))


LISTING_PRICE_HISTORY_SQL = f"""{HISTORY_CTE}, starts AS (
    SELECT *, row_number() OVER {BY_LISTING} AS sighting,
        count(*) OVER (PARTITION BY side, machine_id, num_gpus) AS total
    FROM tracked WHERE dph_total IS NOT NULL
    QUALIFY dph_total IS DISTINCT FROM lag(dph_total) OVER {BY_LISTING}
)
SELECT side, machine_id, num_gpus, ts AS valid_from, lead(ts) OVER {BY_LISTING} AS valid_to,
    dph_total, coalesce(lead(sighting) OVER {BY_LISTING}, total + 1) - sighting AS n_sightings
FROM starts
"""


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 table of listing prices in two loads and read it back."""
    history = PriceHistory(spark, new_scratch_path(spark, "price-history"))
    history.backfill(inputs.offers(spark, data_dir), n_loads=2)
    return history.read()


MACHINE_SPEC_CHANGES_SQL = f"""{HISTORY_CTE}, readings AS (
    SELECT machine_id, num_gpus, ts, unnest(['host_id', 'geolocation', 'cpu_ram']) AS attribute,
        unnest([host_id::VARCHAR, geolocation, cpu_ram::VARCHAR]) AS new_value
    FROM tracked WHERE side = 'ask'
)
SELECT machine_id, num_gpus, ts, attribute,
    lag(new_value) OVER (PARTITION BY machine_id, num_gpus, attribute ORDER BY ts) AS old_value,
    new_value
FROM readings WHERE new_value IS NOT NULL QUALIFY old_value <> new_value
"""


def machine_spec_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to a listing's host, location or RAM, which break like-for-like tracking."""
    return changes.machine_spec_changes(
        inputs.load_tracked_offers(spark, data_dir, ASK)
    )


HOURLY_PRICE_CANDLES_SQL = f"""{HISTORY_CTE}
SELECT side, machine_id, num_gpus, hour_start, first(dph_total ORDER BY ts) AS open_price,
    max(dph_total) AS high_price, min(dph_total) AS low_price,
    last(dph_total ORDER BY ts) AS close_price, count(*) AS n_sightings
FROM tracked WHERE dph_total IS NOT NULL GROUP BY ALL
"""


def hourly_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's hourly open, high, low and close (OHLC) for long-range charts."""
    return changes.hourly_price_candles(inputs.load_tracked_offers(spark, data_dir))


CHAINED_PRICE_INDEX_SQL = f"""{HISTORY_CTE}, links AS (
    SELECT n.side, n.ts, count(o.ts) AS n_matched,
        coalesce(geomean(n.dph_total / o.dph_total), 1) AS link
    FROM tracked n LEFT JOIN tracked o
        ON o.side = n.side AND o.machine_id = n.machine_id AND o.num_gpus = n.num_gpus
        AND o.snapshot_no = n.snapshot_no - 1 AND o.dph_total > 0 AND n.dph_total > 0
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY side ORDER BY ts) AS price_index FROM links
"""


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained like-for-like price index from listings in consecutive snapshots."""
    return changes.chained_price_index(inputs.load_tracked_offers(spark, data_dir))


SPOT_FLOOR_GAP_SQL = f"""{HISTORY_CTE}
SELECT hour_start, num_gpus, count(*) AS n_rows,
    count(*) FILTER (dph_total <= min_bid) AS n_at_floor,
    median((dph_total - min_bid) / num_gpus) AS median_gap,
    quantile_cont((dph_total - min_bid) / num_gpus, 0.9) AS p90_gap
FROM clean WHERE side = 'bid' AND dph_total IS NOT NULL AND min_bid IS NOT NULL GROUP BY ALL
"""


def spot_floor_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gap between spot prices and minimum bids, and count offers at the floor."""
    return spot.spot_floor_gap(
        filter_by_side(inputs.load_clean_offers(spark, data_dir), BID)
    )


SPOT_PRICE_SPIKES_SQL = f"""{HISTORY_CTE}
SELECT machine_id, num_gpus, ts, dph_total, median(dph_total) OVER recent AS baseline,
    count(*) OVER recent AS n_history
FROM tracked WHERE side = 'bid' AND dph_total > 0
WINDOW recent AS (PARTITION BY machine_id, num_gpus ORDER BY ts
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY n_history >= 6 AND dph_total > 1.5 * baseline + 1e-9
"""


def spot_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spot price spikes relative to each listing's rolling median over the past hour."""
    return spot.spot_price_spikes(inputs.load_tracked_offers(spark, data_dir, BID))


SPOT_TIME_TO_OUTBID_SQL = f"""{HISTORY_CTE}, bids AS (
    FROM tracked WHERE side = 'bid' AND dph_total IS NOT NULL
)
SELECT b.machine_id, b.num_gpus, b.ts, b.dph_total, min(l.ts) AS outbid_ts,
    date_diff('minute', b.ts, min(l.ts)) AS minutes_held
FROM bids b LEFT JOIN bids l ON l.machine_id = b.machine_id AND l.num_gpus = b.num_gpus
    AND l.ts > b.ts AND l.dph_total > b.dph_total
GROUP BY b.machine_id, b.num_gpus, b.ts, b.dph_total
"""


def spot_time_to_outbid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure interruption risk as the time until each spot price is first exceeded."""
    return spot.spot_time_to_outbid(inputs.load_tracked_offers(spark, data_dir, BID))


def spot_bid_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest keeping one spot rental running under a maximum bid, and return daily results."""
    return backtest.spot_bid_backtest(inputs.load_tracked_offers(spark, data_dir))
