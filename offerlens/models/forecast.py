"""Forecast each machine's mean spot price for the next hour.

The forecast adjusts the previous hour's mean towards three baselines: the latest price, the hour's
minimum price, and the machine's rolling 24-hour geometric mean. The coefficient of each adjustment
is fitted by least absolute deviations, which is robust to price spikes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    max_by,
    timestamp_seconds,
    unix_seconds,
    when,
)

from offerlens.functions.times import HOUR
from offerlens.models.least_squares import (
    linear_predictor,
    normal_equation_sums,
    solve_ridge,
)
from offerlens.session import checkpoint

TRAINING_PERCENT = 80
BASELINE_FEATURES = ("latest", "lowest", "level")
IRLS_ITERATIONS = 4
# Lower bound on the absolute residual, in dollars, which caps each row's IRLS weight.
ERROR_FLOOR = 1e-3
RIDGE_PENALTY = 0.1


def hourly_prices(single_gpu_bids: DataFrame) -> DataFrame:
    """Compute the ``mean``, baselines and next clock hour's mean per machine and epoch ``hour``."""
    machine_window = Window.partitionBy("machine_id").orderBy("hour")
    has_next_hour = lead("hour").over(machine_window) == col("hour") + 1
    return (
        single_gpu_bids.filter(col("dph_total") > 0)
        .groupBy("machine_id", floor(unix_seconds("ts") / HOUR).alias("hour"))
        .agg(
            avg("dph_total").alias("mean"),
            max_by("dph_total", "ts").alias("latest"),
            F.min("dph_total").alias("lowest"),
        )
        .withColumns(
            {
                "level": exp(
                    avg(log("mean")).over(machine_window.rangeBetween(-23, 0))
                ),
                "next_mean": when(has_next_hour, lead("mean").over(machine_window)),
            }
        )
    )


def spot_price_forecast(single_gpu_bids: DataFrame) -> DataFrame:
    """Fit on the earliest 80% of hours and return one-step-ahead forecasts for the rest."""
    hourly_df = checkpoint(hourly_prices(single_gpu_bids))
    # Safe to collect: one value per clock hour, or 8,760 per year.
    hours = sorted(row.hour for row in hourly_df.select("hour").distinct().collect())
    first_test_hour = hours[len(hours) * TRAINING_PERCENT // 100] if hours else 0

    mean = col("mean")
    target_hour = col("hour") + 1
    deltas = {f"to_{baseline}": col(baseline) - mean for baseline in BASELINE_FEATURES}
    price_change = col("next_mean") - mean
    features_df = hourly_df.dropna(subset="next_mean").withColumns(
        {**deltas, "move": price_change}
    )
    train_df = features_df.filter(target_hour < first_test_hour)

    predicted_change = col("to_latest") / 2
    for _ in range(IRLS_ITERATIONS):
        weight = 1 / greatest(F.abs(col("move") - predicted_change), lit(ERROR_FLOOR))
        sums = train_df.withColumn("weight", weight).agg(
            normal_equation_sums([*deltas], "move", "weight")
        )
        predicted_change = linear_predictor(
            [*deltas], solve_ridge(sums.first()[0], [RIDGE_PENALTY] * len(deltas))
        )

    # Clip the forecast to the range of observed prices so that it stays positive.
    forecast = greatest(
        least(mean + predicted_change, greatest("mean", *BASELINE_FEATURES)),
        least("mean", *BASELINE_FEATURES),
    )
    return features_df.filter(target_hour >= first_test_hour).select(
        "machine_id",
        timestamp_seconds(target_hour * HOUR).alias("hour_start"),
        mean.alias("previous"),
        col("next_mean").alias("actual"),
        forecast.alias("forecast"),
    )
