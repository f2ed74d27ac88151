"""Named queries on price levels, supply and market segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.functions import labels
from offerlens.jobs import publish
from offerlens.operators import cleaning, pricing, segments, shortlist, sketches
from offerlens.plans import inputs
from offerlens.plans.inputs import HISTORY_CTE, percentiles_sql
from offerlens.schema import ASK
from offerlens.session import new_scratch_path

PRICE_PERCENTILES_SQL = f"""{HISTORY_CTE}
SELECT side, ts, {percentiles_sql("dph_total", (1, 5, 10, 25, 50, 75, 95))}
FROM single GROUP BY ALL
"""


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-GPU price percentiles per side and minute."""
    return pricing.price_percentiles(inputs.load_single_gpu_offers(spark, data_dir))


SUPPLY_SERIES_SQL = f"""{HISTORY_CTE}
SELECT ts, count(*) AS n_offers FROM single WHERE side = 'ask' GROUP BY ts
"""


def supply_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-demand 1-GPU listings per minute."""
    return pricing.supply_for_side(inputs.load_single_gpu_offers(spark, data_dir))


SUPPLY_SQL = (
    f"{HISTORY_CTE} SELECT side, ts, count(*) AS n_offers FROM single GROUP BY ALL"
)


def supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 1-GPU listings per side and minute."""
    return pricing.supply_by_side(inputs.load_single_gpu_offers(spark, data_dir))


CONFIG_DOMAIN_SQL = f"""{HISTORY_CTE}
SELECT DISTINCT num_gpus FROM clean WHERE side = 'ask' ORDER BY num_gpus
"""


def config_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct standard GPU counts that have been offered on demand."""
    return pricing.distinct_gpu_counts(inputs.load_clean_offers(spark, data_dir))


UNIT_PRICE_SERIES_SQL = f"""{HISTORY_CTE}
SELECT side, num_gpus, ts, median(price_per_gpu) AS median_price_per_gpu
FROM clean WHERE num_gpus IN (SELECT num_gpus FROM clean WHERE side = 'ask') GROUP BY ALL
"""


def unit_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per GPU by side, GPU count and minute."""
    return pricing.unit_price_series(inputs.load_clean_offers(spark, data_dir))


PERCENTILE_LADDER_SQL = f"""{HISTORY_CTE}, ladders AS (
    SELECT side, quantile_cont(dph_total, [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.95]) AS prices
    FROM single GROUP BY side
), rungs AS (
    SELECT unnest([1, 5, 10, 25, 50, 75, 95]) AS pct,
        unnest((SELECT prices FROM ladders WHERE side = 'ask')) AS ask_price,
        unnest((SELECT prices FROM ladders WHERE side = 'bid')) AS bid_price
)
SELECT *, ask_price - bid_price AS spread FROM rungs
"""


def percentile_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 1-GPU on-demand and spot price percentiles over the full history."""
    return pricing.percentile_ladder(inputs.load_single_gpu_offers(spark, data_dir))


PRICE_RANGE_SQL = f"""{HISTORY_CTE}, sides AS (
    SELECT if(side = 'ask', dph_total, NULL) AS ask, if(side = 'bid', dph_total, NULL) AS bid
    FROM single
)
SELECT min(ask) AS ask_min, median(ask) AS ask_median, max(ask) AS ask_max,
    min(bid) AS bid_min, median(bid) AS bid_median, max(bid) AS bid_max,
    (ask_median / nullif(bid_median, 0) - 1) * 100 AS median_premium_pct
FROM sides
"""


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, median and max 1-GPU price per side, and the on-demand premium."""
    return pricing.price_range(inputs.load_single_gpu_offers(spark, data_dir))


CONFIG_COMPARISON_SQL = f"""{HISTORY_CTE}, sizes AS (
    SELECT num_gpus, count(DISTINCT [id]) FILTER (side = 'ask') AS n_offers,
        median(price_per_gpu) FILTER (side = 'ask') AS ask_median,
        median(price_per_gpu) FILTER (side = 'bid') AS bid_median
    FROM clean GROUP BY num_gpus
)
SELECT s.*, (s.ask_median - b.ask_median) / nullif(b.ask_median, 0) * 100 AS ask_delta_pct,
    (s.bid_median - b.bid_median) / nullif(b.bid_median, 0) * 100 AS bid_delta_pct
FROM sizes s LEFT JOIN sizes b ON b.num_gpus = 1 WHERE s.n_offers > 0
"""


def config_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median price per GPU across GPU counts to show bulk discounts and premiums."""
    return pricing.config_comparison(inputs.load_clean_offers(spark, data_dir))


CONFIG_BOX_STATS_SQL = f"""{HISTORY_CTE}, boxes AS (
    SELECT side, num_gpus, quantile_cont(price_per_gpu, 0.25) AS q1,
        median(price_per_gpu) AS median, quantile_cont(price_per_gpu, 0.75) AS q3
    FROM clean GROUP BY ALL
), judged AS (
    SELECT *, greatest(q1 - price_per_gpu, price_per_gpu - q3) > 1.5 * (q3 - q1) + 1e-9 AS outlier
    FROM clean JOIN boxes USING (side, num_gpus) WHERE price_per_gpu IS NOT NULL
)
SELECT side, num_gpus, q1, median, q3, min(price_per_gpu) FILTER (NOT outlier) AS whisker_low,
    max(price_per_gpu) FILTER (NOT outlier) AS whisker_high, count(*) FILTER (outlier) AS n_outliers
FROM judged GROUP BY ALL
"""


def config_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the price per GPU by side and GPU count."""
    return pricing.config_box_stats(inputs.load_clean_offers(spark, data_dir))


BULK_DISCOUNT_WITHIN_MACHINE_SQL = f"""{HISTORY_CTE}, compared AS (
    SELECT side, b.num_gpus, machine_id,
        (b.price_per_gpu - s.dph_total) / s.dph_total * 100 AS delta
    FROM clean b JOIN single s USING (side, ts, machine_id)
    WHERE b.num_gpus > 1 AND b.dph_total IS NOT NULL AND s.dph_total > 0
)
SELECT side, num_gpus, count(*) AS n_comparisons, count(DISTINCT machine_id) AS n_machines,
    count(*) FILTER (delta < 0) AS n_discounted, median(delta) AS median_delta_pct
FROM compared GROUP BY ALL
"""


def bulk_discount_within_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bulk discounts against the same machine's 1-GPU price in the same snapshot."""
    offers = cleaning.filter_known_machines(inputs.load_aligned_offers(spark, data_dir))
    return pricing.bulk_discount_within_machine(offers)


PRICE_BAND_SQL = (
    f"{HISTORY_CTE} SELECT side, ts, machine_id, dph_total, price_band FROM single"
)


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean 1-GPU offer as cheap, mid or expensive."""
    band = labels.price_band(col("dph_total")).alias("price_band")
    return inputs.load_single_gpu_offers(spark, data_dir).select(
        "side", "ts", "machine_id", "dph_total", band
    )


PRICE_BAND_SUPPLY_SQL = f"""{HISTORY_CTE}
SELECT side, ts, price_band, count(*) AS n_offers,
    count(*) / sum(count(*)) OVER (PARTITION BY side, ts) AS share
FROM single WHERE price_band IS NOT NULL GROUP BY side, ts, price_band
"""


def price_band_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price band's count and share of 1-GPU offers per side and minute."""
    return pricing.price_band_supply(inputs.load_single_gpu_offers(spark, data_dir))


MARKET_DEPTH_SQL = f"""{HISTORY_CTE}
SELECT side, ts, row_number() OVER ladder::INT AS price_level, price_per_gpu, count(*) AS n_offers,
    sum(count(*)) OVER ladder::BIGINT AS cum_offers
FROM clean WHERE price_per_gpu IS NOT NULL GROUP BY side, ts, price_per_gpu
WINDOW ladder AS (PARTITION BY side, ts ORDER BY price_per_gpu)
"""


def market_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers at each price per GPU, with a cumulative count per side and snapshot."""
    return pricing.market_depth(inputs.load_clean_offers(spark, data_dir))


BEST_VALUE_OFFERS_SQL = f"""{HISTORY_CTE}, candidates AS (
    SELECT ts, machine_id, dph_total, reliability2, inet_down FROM tracked
    WHERE side = 'ask' AND num_gpus = 1 AND dph_total > 0 AND reliability2 + inet_down IS NOT NULL
)
SELECT * FROM candidates c WHERE NOT EXISTS (
    FROM candidates o WHERE o.ts = c.ts AND o.dph_total <= c.dph_total
        AND o.reliability2 >= c.reliability2 AND o.inet_down >= c.inet_down
        AND (o.dph_total < c.dph_total OR o.reliability2 > c.reliability2
            OR o.inet_down > c.inet_down)
)
"""


def best_value_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's Pareto-optimal 1-GPU asks by price, reliability and download speed."""
    return shortlist.best_value_offers(
        cleaning.filter_by_gpu_count(inputs.load_tracked_offers(spark, data_dir, ASK))
    )


SEGMENT_BY_LOCATION_SQL = f"""{HISTORY_CTE}
SELECT side, country, count(*) AS n_rows, count(DISTINCT machine_id) AS n_machines,
    median(dph_total) AS median_price
FROM single GROUP BY ALL
"""


def segment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-GPU supply and median price by side and country."""
    return segments.segment_by_location(inputs.load_single_gpu_offers(spark, data_dir))


SEGMENT_BY_RELIABILITY_SQL = f"""{HISTORY_CTE}
SELECT side, CASE WHEN reliability2 IS NULL THEN 'unknown' WHEN reliability2 < 0.9 THEN 'low'
        WHEN reliability2 < 0.95 THEN 'fair' WHEN reliability2 < 0.99 THEN 'good'
        ELSE 'top' END AS tier,
    count(*) AS n_rows, count(DISTINCT machine_id) AS n_machines, median(dph_total) AS median_price
FROM single GROUP BY ALL
"""


def segment_by_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-GPU supply and median price by side and reliability tier."""
    return segments.segment_by_reliability(
        inputs.load_single_gpu_offers(spark, data_dir)
    )


HOUR_OF_DAY_PROFILE_SQL = f"""{HISTORY_CTE}
SELECT side, hour(ts)::INT AS hour_of_day, count(DISTINCT ts) AS n_snapshots,
    count(*) / count(DISTINCT ts) AS mean_supply, quantile_cont(dph_total, 0.1) AS p10_price,
    median(dph_total) AS median_price
FROM single GROUP BY ALL
"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-GPU supply and prices by side and hour of day."""
    return segments.hour_of_day_profile(inputs.load_single_gpu_offers(spark, data_dir))


DAILY_MARKET_ROLLUP_SQL = f"""{HISTORY_CTE}
SELECT side, day, country, num_gpus, count(*) AS n_rows, count(DISTINCT machine_id) AS n_machines,
    median(price_per_gpu) AS median_price_per_gpu
FROM clean GROUP BY side, CUBE (day, country, num_gpus)
"""


def daily_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reporting cube by day, country and GPU count, with all subtotals."""
    output_path = new_scratch_path(spark, "rollup")
    return publish.store_market_rollup(
        inputs.load_clean_offers(spark, data_dir), output_path
    )


def approx_price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall price percentiles from stored daily sketches."""
    output_path = new_scratch_path(spark, "price-sketches")
    price_sketches = publish.store_price_sketches(
        inputs.load_clean_offers(spark, data_dir), output_path
    )
    return sketches.approx_price_ladder(price_sketches)
