"""Classify listing absences as rentals, machine or host outages, or missed observations.

Absences are unlabelled, so the causes are learned as the latent classes of a naive Bayes mixture.
Spark computes five categorical features per absence and counts their combinations; expectation
maximisation (EM) runs on those counts, of which there are at most 384. Priors on the features
initialise the fit and keep each class aligned with its intended cause.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    try_divide,
    when,
)

from offerlens.operators.cleaning import filter_by_side
from offerlens.operators.host_logs import with_logged_state
from offerlens.operators.snapshots import with_calendar
from offerlens.schema import ASK, BID
from offerlens.session import checkpoint

CAUSES = ("rental", "outage", "missed")
# Maps the state a host logs during an absence to the cause it implies.
LOGGED_CAUSES = {"rented": "rental", "offline": "outage", "listed": "missed"}
PRIOR_SHARES = (0.6, 0.05, 0.35)
# Prior P(feature value | cause), in the order rental, outage, missed observation.
PRIOR_LIKELIHOODS = {
    "length": {
        "one poll": (0.05, 0.10, 0.94),
        "a few polls": (0.10, 0.20, 0.05),
        "hours": (0.45, 0.50, 0.009),
        "longer": (0.40, 0.20, 0.001),
    },
    "spot_side": {"still listed": (0.05, 0.02, 0.85), "gone too": (0.95, 0.98, 0.15)},
    "offer_id": {"changed": (0.50, 0.10, 0.01), "kept": (0.50, 0.90, 0.99)},
    "rest_of_machine": {
        "stayed": (0.70, 0.01, 0.90),
        "came back apart": (0.25, 0.14, 0.07),
        "came back together": (0.05, 0.85, 0.03),
    },
    "rest_of_host": {
        "stayed": (0.90, 0.02, 0.90),
        "partly left": (0.08, 0.08, 0.08),
        "left too": (0.02, 0.90, 0.02),
    },
}
UNKNOWN_FEATURE_VALUE = "unknown"
# Prior pseudo-count: a fixed number of absences plus a fraction of each cause's absences.
PRIOR_ABSENCES = 20
PRIOR_STRENGTH = 0.1
EM_STEPS = 200


def _get_observations(clean_offers: DataFrame) -> DataFrame:
    """Return each on-demand observation with details of the gap until the listing's next one."""
    listing_window = Window.partitionBy("machine_id", "num_gpus").orderBy("ts", "side")
    running_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_bid_ts = F.max(when(col("side") == BID, col("ts"))).over(running_window)
    return filter_by_side(
        with_calendar(clean_offers).withColumn("last_bid", last_bid_ts), ASK
    ).select(
        "machine_id",
        "num_gpus",
        "host_id",
        "ts",
        "next_ts",
        lead("ts").over(listing_window).alias("returned_ts"),
        (lead("snapshot_no").over(listing_window) - col("snapshot_no") - 1).alias(
            "n_absent"
        ),
        (lead("id").over(listing_window) != col("id")).alias("id_changed"),
        (lead("last_bid").over(listing_window) >= col("next_ts")).alias("seen_on_spot"),
    )


def _find_absences(asks: DataFrame) -> DataFrame:
    """Return the features of each absence after which the listing reappeared."""
    n_absent = col("n_absent")
    # Per host and snapshot, count all machines and those with no offer left in the next snapshot.
    host_counts = (
        asks.groupBy("host_id", "ts", "machine_id")
        .agg(bool_or(n_absent.eqNullSafe(0)).alias("stayed"))
        .groupBy("host_id", "ts")
        .agg(count("*").alias("n_machines"), count_if(~col("stayed")).alias("n_left"))
    )
    # On a single-machine host, delisting is uninformative, but a remaining bundle rules out an outage.
    n_delisted = col("n_left")
    n_other_machines = col("n_machines") - 1
    delisted_ratio = when(n_delisted == 0, 0).otherwise(
        try_divide(n_delisted - 1, n_other_machines)
    )
    machine_window = Window.partitionBy("machine_id", "ts")
    return_window = Window.partitionBy("machine_id", "ts", "returned_ts")
    rest_of_machine = (
        when(bool_or(n_absent == 0).over(machine_window), "stayed")
        .when(count("*").over(return_window) > 1, "came back together")
        .when(count("*").over(machine_window) > 1, "came back apart")
    )
    features = {
        "length": when(n_absent == 1, "one poll")
        .when(n_absent <= 3, "a few polls")
        .when(n_absent <= 36, "hours")
        .otherwise("longer"),
        "spot_side": when(col("seen_on_spot"), "still listed").otherwise("gone too"),
        "offer_id": when(col("id_changed"), "changed").when(~col("id_changed"), "kept"),
        "rest_of_machine": col("rest_of_machine"),
        "rest_of_host": when(delisted_ratio >= 0.8, "left too")
        # A machine can fail on its own, so other machines staying up is no evidence against an outage.
        .when(col("rest_of_machine") == "came back together", UNKNOWN_FEATURE_VALUE)
        .when(delisted_ratio >= 0.2, "partly left")
        .when(delisted_ratio < 0.2, "stayed"),
    }
    return (
        asks.withColumn("rest_of_machine", rest_of_machine)
        .filter(n_absent > 0)
        .join(host_counts, ["host_id", "ts"], "left")
        .select(
            "machine_id",
            "num_gpus",
            col("next_ts").alias("left_ts"),
            "returned_ts",
            "n_absent",
            *[
                coalesce(feature, lit(UNKNOWN_FEATURE_VALUE)).alias(name)
                for name, feature in features.items()
            ],
        )
    )


def absence_causes(clean_offers: DataFrame) -> DataFrame:
    """Return each on-demand listing absence with its features and the probability of each cause."""
    return _with_causes(checkpoint(_get_observations(clean_offers)))


def _with_causes(asks: DataFrame) -> DataFrame:
    absences = checkpoint(_find_absences(asks))
    pattern_counts = absences.groupBy(*PRIOR_LIKELIHOODS).count().toArrow()
    posteriors = _fit_mixture(pattern_counts)
    cause_lookup = pattern_counts.drop_columns("count")
    for cause, probabilities in zip(CAUSES, posteriors.T):
        cause_lookup = cause_lookup.append_column(f"p_{cause}", pa.array(probabilities))
    predicted_causes = pa.array(np.take(CAUSES, posteriors.argmax(axis=1)), pa.string())
    cause_lookup = asks.sparkSession.createDataFrame(
        cause_lookup.append_column("cause", predicted_causes)
    )
    # The lookup table has one row per feature combination, so it is small enough to broadcast.
    return absences.join(broadcast(cause_lookup), list(PRIOR_LIKELIHOODS)).select(
        *absences.columns, *[f"p_{cause}" for cause in CAUSES], "cause"
    )


def listing_utilisation(clean_offers: DataFrame) -> DataFrame:
    """Return each on-demand listing's snapshot counts by state and its utilisation.

    ``utilisation`` is the fraction of uptime spent rented; ``naive_utilisation`` treats every
    absence as a rental. Time after a listing's last observation is excluded, since it may have
    been permanently delisted.
    """
    listing_key = ["machine_id", "num_gpus"]
    asks = checkpoint(_get_observations(clean_offers))
    expected_counts = [
        expr(f"sum(n_absent * p_{cause}) AS {cause}_snapshots") for cause in CAUSES
    ]
    absence_totals = (
        _with_causes(asks)
        .groupBy(*listing_key)
        .agg(count("*").alias("n_absences"), *expected_counts)
    )
    listed = col("listed_snapshots")
    rented, offline, missed = (col(f"{cause}_snapshots") for cause in CAUSES)
    return (
        asks.groupBy(*listing_key)
        .agg(count("*").alias("listed_snapshots"))
        .join(absence_totals, listing_key, "left")
        .fillna(0)
        .withColumns(
            {
                "utilisation": rented / (rented + missed + listed),
                "naive_utilisation": 1 - listed / (rented + offline + missed + listed),
            }
        )
    )


def audit_causes(absences: DataFrame, logs: DataFrame) -> DataFrame:
    """Build a confusion matrix of ``absence_causes`` against the cause logged at each absence's start.

    ``share`` is normalised within each logged cause. Absences without log coverage are excluded.
    """
    n_logged = F.sum("n_absences").over(Window.partitionBy("logged_cause"))
    return (
        with_logged_state(absences, logs, "left_ts")
        .filter(col("state").isNotNull())
        .groupBy(col("state").alias("logged_cause"), "cause")
        .agg(count("*").alias("n_absences"), F.sum("n_absent").alias("n_snapshots"))
        .replace(LOGGED_CAUSES, subset="logged_cause")
        .withColumn("share", col("n_absences") / n_logged)
    )


def _fit_mixture(pattern_counts: pa.Table) -> np.ndarray:
    """Fit the mixture by EM and return posterior cause probabilities per feature combination."""
    counts = pattern_counts["count"].to_numpy()[:, None]
    priors = [
        np.array(list(categories.values())) for categories in PRIOR_LIKELIHOODS.values()
    ]
    # One-hot encode each feature. Unknown values encode as all zeros and contribute no evidence.
    one_hot = [
        pattern_counts[feature].to_numpy()[:, None] == np.array(list(categories))
        for feature, categories in PRIOR_LIKELIHOODS.items()
    ]

    def smooth_with_prior(prior: np.ndarray, expected_counts: np.ndarray) -> np.ndarray:
        smoothed = expected_counts + prior * (
            PRIOR_ABSENCES + PRIOR_STRENGTH * expected_counts.sum(axis=0)
        )
        return smoothed / smoothed.sum(axis=0)

    mixture_weights, likelihoods = np.array(PRIOR_SHARES), priors
    for _ in range(EM_STEPS):
        joint = mixture_weights * np.exp(
            sum(x @ np.log(table) for x, table in zip(one_hot, likelihoods))
        )
        posteriors = joint / joint.sum(axis=1, keepdims=True)
        mixture_weights = smooth_with_prior(
            np.array(PRIOR_SHARES), (counts * posteriors).sum(axis=0)
        )
        likelihoods = [
            smooth_with_prior(prior, x.T @ (counts * posteriors))
            for prior, x in zip(priors, one_hot)
        ]
    return posteriors
