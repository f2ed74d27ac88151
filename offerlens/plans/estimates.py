"""Named queries that fit models to the offer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.models import (
    absences,
    delisting,
    fair_price,
    forecast,
    hardware,
    negative_spread,
    price_index,
    shifts,
)
from offerlens.operators import host_logs
from offerlens.operators.cleaning import (
    clean_offers,
    filter_known_machines,
    filter_by_gpu_count,
)
from offerlens.plans import inputs
from offerlens.schema import ASK, BID
from offerlens.sources.tables import read_table


def comparable_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's five nearest neighbours by hardware for price comparison."""
    return hardware.comparable_machines(inputs.offers(spark, data_dir))


def hardware_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into six hardware clusters for within-cluster price comparison."""
    return hardware.hardware_clusters(inputs.offers(spark, data_dir))


def hardware_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the 1-GPU price on cores, memory, network, PCIe version and reliability."""
    return hardware.hardware_price_regression(inputs.offers(spark, data_dir))


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fair prices from hardware and location to identify underpriced machines."""
    return fair_price.fair_prices(inputs.offers(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly price index that controls for changes in the listing mix."""
    return price_index.mix_adjusted_price_index(
        inputs.load_tracked_offers(spark, data_dir)
    )


def delisting_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-poll delisting risk and the actual outcome for each 1-GPU on-demand offer."""
    return delisting.delisting_risk(
        filter_by_gpu_count(inputs.load_tracked_offers(spark, data_dir, ASK))
    )


def spot_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-ahead forecasts and actuals for each machine's mean 1-GPU spot price."""
    return forecast.spot_price_forecast(
        filter_by_gpu_count(inputs.load_tracked_offers(spark, data_dir, BID))
    )


def negative_spread_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from each machine's hardware the probability that spot costs more than on-demand."""
    pairs_df = filter_known_machines(inputs.load_single_gpu_pairs(spark, data_dir))
    return negative_spread.predict_negative_spread_probability(pairs_df)


def market_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly price level and supply, flagging change points in either series."""
    return shifts.detect_shifts(
        shifts.market_levels(inputs.load_tracked_offers(spark, data_dir))
    )


def archive_market_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly price level and supply for the multi-week archive, flagging change points."""
    clean_df = filter_known_machines(
        clean_offers(read_table(spark, data_dir, "offer_archive"))
    )
    return shifts.detect_shifts(shifts.market_levels(clean_df))


def absence_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing absence as a rental, an outage or a missed observation."""
    return absences.absence_causes(inputs.load_tracked_offers(spark, data_dir))


def absence_cause_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate utilisation per listing, separating rentals from outages and missed observations."""
    return absences.listing_utilisation(inputs.load_tracked_offers(spark, data_dir))


def absence_cause_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often inferred absence causes agree with the host logs."""
    logs_df = read_table(spark, data_dir, "host_logs")
    return absences.audit_causes(absence_causes(spark, data_dir), logs_df)


LOGGED_UTILISATION_SQL = """
WITH lines AS (
    SELECT *, (epoch_ms(timestamp) + 59999) // 60000 AS minute FROM host_logs
), periods AS (
    SELECT *, lead(minute, 1, minute) OVER (
        PARTITION BY machine_id, num_gpus ORDER BY timestamp, log_id) - minute AS held
    FROM lines
)
SELECT machine_id, num_gpus,
    sum(if(state = 'listed', held, 0))::BIGINT AS listed_minutes,
    sum(if(state = 'rented', held, 0))::BIGINT AS rented_minutes,
    sum(if(state = 'offline', held, 0))::BIGINT AS offline_minutes,
    rented_minutes / nullif(rented_minutes + listed_minutes, 0) AS utilisation
FROM periods GROUP BY machine_id, num_gpus
"""


def logged_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's utilisation and listed, rented and offline minutes from host logs."""
    return host_logs.logged_utilisation(read_table(spark, data_dir, "host_logs"))
