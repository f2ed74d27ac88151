"""Predict the probability that a 1-GPU on-demand offer is delisted by the next poll."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    lag,
    lead,
    lit,
    log,
    log1p,
    row_number,
    sin,
    tanh,
    unix_seconds,
    when,
)

from offerlens.functions.times import DAY
from offerlens.operators.snapshots import listing_history_window, side_calendar_window
from offerlens.primitives.joins import broadcast_if_small
from offerlens.schema import SNAPSHOT_KEY
from offerlens.session import checkpoint

TRAINING_PERCENT = 80
# Per-machine absence rates are smoothed with a prior of one absence in this many observations.
PRIOR_OBSERVATIONS = 50
TYPICAL_RELIABILITY = 0.97


def delisting_features(single_gpu_asks: DataFrame) -> DataFrame:
    """Build point-in-time ``features`` and the next-snapshot ``gone`` label for each observation."""
    log_price = log("dph_total")
    snapshots = (
        single_gpu_asks.groupBy(*SNAPSHOT_KEY)
        .agg(avg(log_price).alias("market_level"))
        .withColumn("snapshot_no", row_number().over(side_calendar_window()))
    )
    listing_window = listing_history_window()
    running_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    snapshot_no = col("snapshot_no")
    n_missed = col("missed")
    n_observations = count("*").over(running_window)
    spell_start = F.max(when(~n_missed.eqNullSafe(0), snapshot_no)).over(running_window)
    day_angle = unix_seconds("ts") % DAY * (2 * math.pi / DAY)

    def smoothed_log_rate(condition):
        return log(
            (count_if(condition).over(running_window) + 1)
            / (n_observations + PRIOR_OBSERVATIONS)
        )

    def bounded_markup(baseline):
        return tanh(coalesce(log_price - baseline, lit(0.0)))

    features = {
        "rate of one-poll absences": smoothed_log_rate(n_missed == 1),
        "rate of longer absences": smoothed_log_rate(n_missed > 1),
        "age of the spell": log1p(snapshot_no - spell_start),
        "share of time listed": n_observations
        / (snapshot_no - F.min(snapshot_no).over(running_window) + 1),
        "sightings so far": log(n_observations),
        "price against the market": bounded_markup(col("market_level")),
        "price against its own past": bounded_markup(
            avg(log_price).over(running_window)
        ),
        "reliability": coalesce("reliability2", lit(TYPICAL_RELIABILITY)),
        "time of day, sine": sin(day_angle),
        "time of day, cosine": cos(day_angle),
    }
    return (
        single_gpu_asks.join(broadcast_if_small(snapshots), list(SNAPSHOT_KEY))
        .withColumn("missed", snapshot_no - lag(snapshot_no).over(listing_window) - 1)
        .select(
            "ts",
            "machine_id",
            snapshot_no,
            (~lead(snapshot_no).over(listing_window).eqNullSafe(snapshot_no + 1)).alias(
                "gone"
            ),
            array(*features.values()).alias("features"),
        )
    )


def delisting_risk(single_gpu_asks: DataFrame) -> DataFrame:
    """Fit a logistic regression on the earliest 80% of snapshots and score the rest.

    The last snapshot is excluded because its label is not yet known. The last training snapshot
    is excluded to prevent leakage, since its label comes from the test period.
    """
    features_df = checkpoint(delisting_features(single_gpu_asks))
    features_df = features_df.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("gone").cast("double"),
        }
    )
    snapshot_no = col("snapshot_no")
    n_snapshots = features_df.agg(F.max(snapshot_no)).first()[0] or 0
    train_cutoff = n_snapshots * TRAINING_PERCENT // 100
    train_df = features_df.filter(snapshot_no < train_cutoff)
    test_df = features_df.filter(
        (snapshot_no > train_cutoff) & (snapshot_no < n_snapshots)
    )

    n_rows, n_delisted = train_df.agg(count("*"), count_if("gone")).first()
    if 0 < n_delisted < n_rows:
        test_df = (
            LogisticRegression(regParam=10 / n_rows, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        risk = vector_to_array(col("probability"))[1]
    else:
        risk = lit((n_delisted + 1) / (n_rows + 2))
    return test_df.select("ts", "machine_id", "gone", risk.alias("risk"))
