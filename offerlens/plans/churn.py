"""Named queries for listing availability and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import availability, presence
from offerlens.operators.cleaning import filter_by_gpu_count
from offerlens.plans import inputs
from offerlens.plans.inputs import HISTORY_CTE
from offerlens.schema import ASK, DEDUPE_KEY

LISTING_PRESENCE_SQL = f"""{HISTORY_CTE}
SELECT side, machine_id, num_gpus, count(*) AS n_present, count(*) / max(total) AS presence_share
FROM (SELECT *, count(DISTINCT ts) OVER (PARTITION BY side) AS total FROM clean) GROUP BY ALL
"""


def listing_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of snapshots in which each listing appears."""
    return presence.listing_presence(inputs.load_clean_offers(spark, data_dir))


CHURN_SUMMARY_SQL = f"""
SELECT side, count(*) AS n_listings, median(n_present::DOUBLE) AS median_present,
    median(presence_share) AS median_share, count(*) FILTER (n_present >= 70) AS n_persistent,
    count(*) FILTER (n_present < 10) AS n_transient
FROM ({LISTING_PRESENCE_SQL}) GROUP BY side
"""


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median presence and counts of persistent and transient listings per side."""
    return presence.churn_summary(inputs.load_clean_offers(spark, data_dir))


HIGH_AVAILABILITY_OFFERS_SQL = f"""{HISTORY_CTE}
SELECT side, ts, machine_id, num_gpus, id, dph_total, price_per_gpu FROM clean
QUALIFY 2 * count(*) OVER (PARTITION BY side, machine_id, num_gpus)
    >= count(DISTINCT ts) OVER (PARTITION BY side)
"""


def high_availability_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers for listings that appear in at least half of the snapshots."""
    available_df = presence.high_availability_offers(
        inputs.load_clean_offers(spark, data_dir)
    )
    return available_df.select(*DEDUPE_KEY, "id", "dph_total", "price_per_gpu")


HIGH_AVAILABILITY_TREND_SQL = f"""{HISTORY_CTE}, marked AS (
    SELECT *, 2 * count(*) OVER (PARTITION BY side, machine_id)
        >= count(DISTINCT ts) OVER (PARTITION BY side) AS in_panel
    FROM tracked WHERE num_gpus = 1
)
SELECT side, hour_start, count(*) AS n_rows, median(dph_total) AS median_price,
    count(*) FILTER (in_panel) AS n_panel_rows,
    median(dph_total) FILTER (in_panel) AS panel_median_price
FROM marked GROUP BY ALL
"""


def high_availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly median 1-GPU prices for high-availability machines and the whole market."""
    return presence.high_availability_trend(
        filter_by_gpu_count(inputs.load_tracked_offers(spark, data_dir))
    )


AVAILABILITY_SPELLS_SQL = f"""{HISTORY_CTE}, marked AS (
    SELECT *, max(ts) OVER (PARTITION BY side) AS last_ts,
        snapshot_no - row_number() OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts) AS run
    FROM tracked
)
SELECT side, machine_id, num_gpus, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS n_snapshots, max(ts) = max(last_ts) AS is_open
FROM marked GROUP BY side, machine_id, num_gpus, run
"""


def availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each listing's consecutive snapshots into availability intervals."""
    return availability.availability_spells(inputs.load_tracked_offers(spark, data_dir))


INFERRED_RENTALS_SQL = f"""{HISTORY_CTE}, steps AS (
    SELECT *, lead(ts) OVER w AS returned_ts, lead(id) OVER w <> id AS id_changed
    FROM tracked WHERE side = 'ask' WINDOW w AS (PARTITION BY machine_id, num_gpus ORDER BY ts)
)
SELECT machine_id, num_gpus, min(missed.ts) AS left_ts, returned_ts, count(*) AS n_absent,
    dph_total AS last_price, dph_total * epoch(returned_ts - left_ts) / 3600 AS rental_value,
    id_changed
FROM steps JOIN (SELECT DISTINCT ts FROM steps) missed
    ON missed.ts > steps.ts AND missed.ts < returned_ts
GROUP BY machine_id, num_gpus, returned_ts, dph_total, id_changed
"""


def inferred_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer likely rentals, with duration and value, from gaps between a listing's observations."""
    return availability.inferred_rentals(
        inputs.load_tracked_offers(spark, data_dir, ASK)
    )


SUPPLY_FLOWS_SQL = f"""{HISTORY_CTE}, steps AS (
    SELECT side, ts, snapshot_no - lag(snapshot_no) OVER w AS since,
        lead(snapshot_no) OVER w - snapshot_no AS until
    FROM tracked WINDOW w AS (PARTITION BY side, machine_id, num_gpus ORDER BY ts)
)
SELECT side, ts, count(*) AS n_listings, count(*) FILTER (since IS NULL) AS n_new,
    count(*) FILTER (since > 1) AS n_returned,
    lag(count(*) FILTER (until IS DISTINCT FROM 1), 1, 0) OVER (PARTITION BY side ORDER BY ts)
        AS n_left
FROM steps GROUP BY side, ts
"""


def supply_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each snapshot's supply change into new, returning and removed listings."""
    return availability.supply_flows(inputs.load_tracked_offers(spark, data_dir))


TIME_ON_MARKET_SURVIVAL_SQL = f"""{HISTORY_CTE}, marked AS (
    SELECT *, max(ts) OVER () AS last_ts, dense_rank() OVER (ORDER BY ts)
        - row_number() OVER (PARTITION BY machine_id ORDER BY ts) AS run
    FROM tracked WHERE side = 'ask' AND num_gpus = 1
), spells AS (
    SELECT first(price_band ORDER BY ts) AS price_band, count(*) AS n_snapshots,
        max(ts) < max(last_ts) AS ended
    FROM marked GROUP BY machine_id, run
), lengths AS (
    SELECT l.price_band, l.n_snapshots, count(*) AS n_at_risk,
        count(*) FILTER (ended AND s.n_snapshots = l.n_snapshots) AS n_ended
    FROM (SELECT DISTINCT price_band, n_snapshots FROM spells) l
    JOIN spells s ON s.price_band = l.price_band AND s.n_snapshots >= l.n_snapshots GROUP BY ALL
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY price_band ORDER BY n_snapshots)
    AS survival
FROM lengths
"""


def time_on_market_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier time-on-market curves for 1-GPU on-demand offers by price band."""
    return availability.time_on_market_survival(
        filter_by_gpu_count(inputs.load_tracked_offers(spark, data_dir, ASK))
    )
