"""Named queries that profile the volume, hosts and data quality of the collected offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs import publish
from offerlens.operators import feed, hosts, profiling, sketches
from offerlens.plans import inputs
from offerlens.plans.inputs import HISTORY_CTE
from offerlens.schema import ASK
from offerlens.session import new_scratch_path

SNAPSHOT_SIZES_SQL = f"""{HISTORY_CTE}
SELECT side, timestamp, count(*) AS n_offers FROM history GROUP BY ALL
"""


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per poll and side to reveal incomplete or duplicated snapshots."""
    return profiling.snapshot_sizes(inputs.offers(spark, data_dir))


VOLUME_PROFILE_SQL = f"""
SELECT side, count(*) AS n_snapshots, sum(n_offers)::BIGINT AS n_rows, avg(n_offers) AS mean_offers,
    min(n_offers) AS min_offers, max(n_offers) AS max_offers,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ({SNAPSHOT_SIZES_SQL}) GROUP BY side
"""


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data volume and time range of each side's history."""
    return profiling.volume_profile(inputs.offers(spark, data_dir))


FEED_GAPS_SQL = f"""{HISTORY_CTE}, steps AS (
    SELECT side, lag(ts) OVER (PARTITION BY side ORDER BY ts) AS prev_ts, ts
    FROM (SELECT DISTINCT side, ts FROM history)
)
SELECT *, (date_diff('minute', prev_ts, ts) - 1) // 5 AS n_missed
FROM steps WHERE ts - prev_ts > INTERVAL 5 MINUTE
"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the feed and count the missed polls in each."""
    return feed.feed_gaps(inputs.offers(spark, data_dir))


LATE_ARRIVALS_SQL = f"""{HISTORY_CTE}, delays AS (
    SELECT side, timestamp,
        epoch_ms(max(timestamp) OVER (PARTITION BY side ORDER BY seq)) - epoch_ms(timestamp)
            AS delay
    FROM (SELECT DISTINCT side, seq, timestamp FROM history)
)
SELECT side, timestamp, count(*) AS n_late, max(delay) AS max_delay_ms
FROM delays WHERE delay > 0 GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late polls arrive, which indicates the watermark delay needed."""
    return feed.late_arrivals(inputs.offers(spark, data_dir))


CLEANING_AUDIT_SQL = f"""{HISTORY_CTE}, marked AS (
    SELECT *, (num_gpus IN (1, 2, 4, 8)) IS TRUE AS standard, standard
        AND row_number() OVER (PARTITION BY side, ts, machine_id, num_gpus ORDER BY seq) = 1 AS kept
    FROM history
)
SELECT side, day, count(*) AS n_rows, count(*) FILTER (NOT standard) AS n_odd_config,
    count(*) FILTER (standard AND NOT kept) AS n_duplicates, count(*) FILTER (kept) AS n_clean,
    count(*) FILTER (kept AND dph_total IS NULL) AS n_no_price,
    count(*) FILTER (kept AND machine_id IS NULL) AS n_no_machine,
    count(*) FILTER (kept AND host_id IS NULL) AS n_no_host,
    count(*) FILTER (kept AND id IS NULL) AS n_no_id
FROM marked GROUP BY ALL
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped rows by reason, and retained rows and their nulls, per side and day."""
    return profiling.cleaning_audit(inputs.offers(spark, data_dir))


ENTITY_CARDINALITY_SQL = """
SELECT side, count(DISTINCT id) AS n_offers, count(DISTINCT machine_id) AS n_machines,
    count(DISTINCT host_id) AS n_hosts
FROM offers GROUP BY side
"""


def entity_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct offers, machines and hosts per side."""
    return profiling.entity_cardinality(inputs.offers(spark, data_dir))


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct offers, machines and hosts per day and trailing week from sketches."""
    output_path = new_scratch_path(spark, "entity-sketches")
    entity_sketches = publish.store_entity_sketches(
        inputs.offers(spark, data_dir), output_path
    )
    return sketches.approx_entity_counts(entity_sketches)


CONFIG_DISTRIBUTION_SQL = """
SELECT side, num_gpus, count(DISTINCT id) AS n_offers
FROM offers WHERE num_gpus IN (1, 2, 4, 8) GROUP BY ALL
"""


def config_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct offers per side and standard GPU count."""
    return profiling.config_distribution(inputs.offers(spark, data_dir))


HARDWARE_RANGES_SQL = f"""{HISTORY_CTE}, readings AS (
    SELECT side,
        unnest(['cpu_cores', 'cpu_ram', 'inet_up', 'inet_down', 'reliability2']) AS attribute,
        unnest([cpu_cores, cpu_ram, inet_up, inet_down, reliability2]) AS reading
    FROM clean
)
SELECT side, attribute, min(reading) AS min_value, max(reading) AS max_value
FROM readings GROUP BY ALL
"""


def hardware_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max CPU cores, memory, network speed and reliability per side."""
    return profiling.hardware_ranges(inputs.load_clean_offers(spark, data_dir))


HOST_HIERARCHY_SQL = """
SELECT side, host_id, count(DISTINCT machine_id) AS n_machines,
    count(DISTINCT machine_id || '/' || num_gpus) AS n_listings, count(DISTINCT id) AS n_offers
FROM offers GROUP BY ALL
"""


def host_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct machines, listings and offer ids per side and host."""
    return hosts.host_hierarchy(inputs.offers(spark, data_dir))


HOST_CONCENTRATION_SQL = f"""{HISTORY_CTE}, machines AS (
    SELECT hour_start, ts, host_id, machine_id, max(num_gpus) AS gpus
    FROM tracked WHERE side = 'ask' AND host_id IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT hour_start, host_id, sum(gpus) / sum(sum(gpus)) OVER (PARTITION BY hour_start) AS share
    FROM machines GROUP BY hour_start, host_id
)
SELECT hour_start, count(*) AS n_hosts, first(host_id ORDER BY share DESC, host_id) AS top_host_id,
    max(share) AS top_share, sum(share * share) AS concentration
FROM shares GROUP BY hour_start
"""


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly host concentration (Herfindahl-Hirschman index) of on-demand supply."""
    return hosts.host_concentration(inputs.load_tracked_offers(spark, data_dir, ASK))


LINKED_HOST_GROUPS_SQL = """
WITH RECURSIVE owned AS (
    SELECT DISTINCT host_id, machine_id FROM offers WHERE host_id IS NOT NULL
), reach(host_id, other) AS (
    SELECT host_id, host_id FROM owned
    UNION
    SELECT r.host_id, b.host_id
    FROM reach r JOIN owned a ON a.host_id = r.other JOIN owned b USING (machine_id)
), members AS (
    SELECT host_id, min(other) AS group_id FROM reach GROUP BY host_id
), sizes AS (
    SELECT group_id, count(DISTINCT host_id) AS n_hosts, count(DISTINCT machine_id) AS n_machines
    FROM members JOIN owned USING (host_id) GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
"""


def linked_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify operators as connected components of host accounts linked by shared machines."""
    return hosts.linked_host_groups(inputs.offers(spark, data_dir))
