"""Named queries that compare a listing's on-demand price with its spot price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import matching, spreads
from offerlens.operators.cleaning import filter_known_machines
from offerlens.plans import inputs
from offerlens.plans.inputs import HISTORY_CTE, percentiles_sql
from offerlens.schema import PAIR_KEY

PAIR_VALUES = ("id_ask", "id_bid", "dph_total_ask", "dph_total_bid")

SPREAD_PERCENTILES_SQL = f"""{HISTORY_CTE}
SELECT ts, {percentiles_sql("spread", (10, 25, 50, 75, 90))}
FROM pairs WHERE num_gpus = 1 GROUP BY ts
"""


def spread_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute percentiles of the spread between 1-GPU on-demand and spot prices."""
    return spreads.spread_percentiles(inputs.load_single_gpu_pairs(spark, data_dir))


MATCHED_PAIRS_SQL = f"""{HISTORY_CTE}
SELECT ts, machine_id, id_ask, id_bid, dph_total_ask, dph_total_bid, spread
FROM pairs WHERE num_gpus = 1
"""


def matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join 1-GPU asks to bids on machine and minute, and return each pair with its spread."""
    return inputs.load_single_gpu_pairs(spark, data_dir).select(
        "ts", "machine_id", *PAIR_VALUES, "spread"
    )


MATCH_BY_LISTING_SQL = f"""{HISTORY_CTE}
SELECT ts, machine_id, num_gpus, id_ask, id_bid, dph_total_ask, dph_total_bid FROM pairs
"""


def match_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join asks to bids on machine, GPU count and minute."""
    return inputs.load_matched_pairs(spark, data_dir).select(*PAIR_KEY, *PAIR_VALUES)


MATCH_BY_OFFER_ID_SQL = f"""{HISTORY_CTE}
SELECT a.ts, a.id, a.machine_id AS machine_id_ondemand, a.num_gpus AS num_gpus_ondemand,
    a.dph_total AS dph_total_ondemand, b.machine_id AS machine_id_spot,
    b.num_gpus AS num_gpus_spot, b.dph_total AS dph_total_spot
FROM clean a JOIN clean b ON a.ts = b.ts AND a.id IS NOT DISTINCT FROM b.id
WHERE a.side = 'ask' AND b.side = 'bid'
"""


def match_by_offer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join asks to bids on offer id and minute."""
    columns = ("side", "ts", "id", "machine_id", "num_gpus", "dph_total")
    return matching.match_by_offer_id(
        inputs.load_clean_offers(spark, data_dir).select(*columns)
    )


MATCH_NEAREST_BID_SQL = f"""{HISTORY_CTE}
SELECT a.ts, a.machine_id, a.num_gpus, b.timestamp AS bid_timestamp,
    a.dph_total - b.dph_total AS spread
FROM tracked a LEFT JOIN (FROM tracked WHERE side = 'bid') b
    ON a.machine_id = b.machine_id AND a.num_gpus = b.num_gpus
    AND b.timestamp BETWEEN a.timestamp - INTERVAL 60 SECOND AND a.timestamp + INTERVAL 60 SECOND
WHERE a.side = 'ask'
QUALIFY row_number() OVER (
    PARTITION BY a.seq ORDER BY abs(epoch_ms(b.timestamp) - epoch_ms(a.timestamp)), b.timestamp
) = 1
"""


def match_nearest_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ask to the nearest bid in time, recovering pairs split by a minute boundary."""
    return matching.match_nearest_bid(
        filter_known_machines(inputs.load_aligned_offers(spark, data_dir))
    )


MATCH_COVERAGE_SQL = f"""{HISTORY_CTE}
SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS n_snapshots,
    count(*) AS n_pairs
FROM pairs WHERE num_gpus = 1
"""


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, snapshot count and pair count of the matched 1-GPU data."""
    return spreads.match_coverage(inputs.load_single_gpu_pairs(spark, data_dir))


MATCH_COVERAGE_SERIES_SQL = f"""{HISTORY_CTE}
SELECT coalesce(a.ts, b.ts) AS ts, count(*) FILTER (a.ts = b.ts) AS n_matched,
    count(*) FILTER (b.ts IS NULL) AS n_ask_only, count(*) FILTER (a.ts IS NULL) AS n_bid_only,
    count(*) FILTER (a.ts = b.ts AND a.id IS DISTINCT FROM b.id) AS n_id_differs
FROM (FROM clean WHERE side = 'ask') a FULL JOIN (FROM clean WHERE side = 'bid') b
    ON a.ts = b.ts AND a.num_gpus = b.num_gpus AND a.machine_id IS NOT DISTINCT FROM b.machine_id
GROUP BY 1
"""


def match_coverage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, ask-only and bid-only listings, and offer id mismatches, per minute."""
    return matching.match_coverage_series(inputs.load_aligned_offers(spark, data_dir))


SPREAD_STATS_SQL = f"""{HISTORY_CTE}
SELECT median(spread) AS median_spread, avg(spread) AS mean_spread FROM pairs WHERE num_gpus = 1
"""


def spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and mean 1-GPU spread over the full history."""
    return spreads.spread_stats(inputs.load_single_gpu_pairs(spark, data_dir))


SPREAD_SUMMARY_SQL = f"""{HISTORY_CTE}
SELECT num_gpus, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS n_snapshots,
    count(*) AS n_pairs, median(spread) AS median_spread, avg(spread) AS mean_spread
FROM pairs GROUP BY num_gpus
"""


def spread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match coverage and the median and mean spread by GPU count."""
    return spreads.spread_summary(inputs.load_matched_pairs(spark, data_dir))


SPREAD_SQL = f"{HISTORY_CTE} SELECT ts, machine_id, num_gpus, spread FROM pairs"


def spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread (ask minus bid) for matched listings of every GPU count."""
    return inputs.load_matched_pairs(spark, data_dir).select(*PAIR_KEY, "spread")


PREMIUM_PCT_SQL = (
    f"{HISTORY_CTE} SELECT ts, machine_id, premium_pct FROM pairs WHERE num_gpus = 1"
)


def premium_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-demand premium as a percentage of the spot price for each 1-GPU pair."""
    pairs = spreads.with_premium_pct(inputs.load_single_gpu_pairs(spark, data_dir))
    return pairs.select("ts", "machine_id", "premium_pct")


SPREAD_REGIME_SQL = (
    f"{HISTORY_CTE} SELECT ts, machine_id, regime FROM pairs WHERE num_gpus = 1"
)


def spread_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the spread of each 1-GPU pair as positive, zero or negative."""
    pairs = spreads.with_spread_regime(inputs.load_single_gpu_pairs(spark, data_dir))
    return pairs.select("ts", "machine_id", "regime")


LISTING_PREMIUMS_SQL = f"""{HISTORY_CTE}
SELECT ts, machine_id, num_gpus, dph_total_ask AS ask_price, dph_total_bid AS bid_price,
    spread AS premium, premium_pct, regime
FROM pairs
"""


def listing_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched listing's premium in dollars and percent, with its spread regime."""
    return spreads.listing_premiums(inputs.load_matched_pairs(spark, data_dir))


HOT_MACHINES_SQL = f"""{HISTORY_CTE}
SELECT machine_id, count(*) AS n_pairs, count(*) FILTER (spread < 0) AS n_negative,
    n_negative / n_pairs AS negative_share, min(spread) AS min_spread,
    max(ts) FILTER (spread < 0) AS last_negative_ts
FROM pairs WHERE num_gpus = 1 AND machine_id IS NOT NULL AND spread IS NOT NULL
GROUP BY machine_id HAVING min_spread < 0
"""


def hot_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines whose spot price exceeded on-demand, with the frequency and minimum spread."""
    return spreads.negative_spread_machines(
        filter_known_machines(inputs.load_single_gpu_pairs(spark, data_dir))
    )


NEGATIVE_SPREAD_EPISODES_SQL = f"""{HISTORY_CTE}, marked AS (
    SELECT machine_id, ts, spread,
        lag(spread) OVER w < 0 AND ts - lag(ts) OVER w <= INTERVAL 10 MINUTE AS continues
    FROM pairs WHERE num_gpus = 1 AND machine_id IS NOT NULL AND spread IS NOT NULL
    WINDOW w AS (PARTITION BY machine_id ORDER BY ts)
), started AS (
    SELECT *, max(if(continues, NULL, ts)) OVER (PARTITION BY machine_id ORDER BY ts) AS start_ts
    FROM marked WHERE spread < 0
)
SELECT machine_id, start_ts, max(ts) AS end_ts, count(*) AS n_pairs, min(spread) AS min_spread
FROM started GROUP BY ALL
"""


def negative_spread_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demand spikes: periods in which a machine's spot price stayed above on-demand."""
    return spreads.negative_spread_episodes(
        filter_known_machines(inputs.load_single_gpu_pairs(spark, data_dir))
    )


SPREAD_REGIME_PROFILE_SQL = f"""{HISTORY_CTE}
SELECT country, regime, count(*) AS n_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
    median(cpu_cores) AS median_cpu_cores, median(cpu_ram::DOUBLE) AS median_cpu_ram,
    median(inet_down) AS median_inet_down
FROM pairs WHERE num_gpus = 1 AND spread IS NOT NULL GROUP BY country, regime
"""


def spread_regime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-GPU pair counts, shares and median hardware specs by country and spread regime."""
    return spreads.spread_regime_profile(inputs.load_single_gpu_pairs(spark, data_dir))
