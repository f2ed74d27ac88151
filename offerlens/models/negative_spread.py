"""Model the probability of a negative spread (spot above on-demand) from hardware features."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from offerlens.models.least_squares import (
    linear_predictor,
    normal_equation_sums,
    solve_ridge,
)
from offerlens.session import checkpoint

FEATURES = ("cpu_cores_ask", "cpu_ram_ask", "inet_down_ask")
TERMS = ("1", *(f"ln({name})" for name in FEATURES))
PENALTIES = (0.0, 1.0, 1.0, 1.0)
# Step size tolerance. Newton's method converges quadratically, so no further step is needed.
FINAL_STEP = 1e-5
MAX_PASSES = 100


def predict_negative_spread_probability(pairs: DataFrame) -> DataFrame:
    """Return each machine's pair count, negative-spread count and predicted probability.

    The logistic regression minimises the total log loss plus half the sum of squared log-feature
    coefficients. A machine's pairs with the same hardware and label are pre-aggregated into one
    weighted row.
    """
    counts_df = checkpoint(
        pairs.filter(
            " AND ".join(["spread IS NOT NULL", *(f"{name} > 0" for name in FEATURES)])
        )
        .groupBy(
            "machine_id", *FEATURES, (col("spread") < 0).cast("int").alias("label")
        )
        .count()
    )
    pair_count = F.sum("count")
    negative_count = F.sum(col("count") * col("label"))
    n_pairs, n_negative = counts_df.agg(pair_count, negative_count).first()

    probability = col("label")
    if n_pairs and 0 < n_negative < n_pairs:
        probability = _logistic(
            _fit_logistic_regression(
                counts_df, math.log(n_negative / (n_pairs - n_negative))
            )
        )
    return counts_df.groupBy("machine_id").agg(
        pair_count.alias("n_pairs"),
        negative_count.alias("n_negative"),
        (F.sum(col("count") * probability) / pair_count).alias("probability"),
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_logistic_regression(counts_df: DataFrame, initial_intercept: float) -> Column:
    """Return log odds fitted by Newton's method, which needs a few passes where MLlib needs dozens."""
    log_odds = col("log_odds")
    label = col("label")
    count = col("count")
    probability = _logistic(log_odds)
    variance = greatest(probability * (1 - probability), lit(1e-12))
    irls_cols = {
        "weight": count * variance,
        "target": log_odds + (label - probability) / variance,
    }
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    log_loss = F.sum(count * (softplus - label * log_odds))

    best_coefs = np.array([initial_intercept, 0, 0, 0])
    best_loss = math.inf
    step = np.zeros_like(best_coefs)
    for _ in range(MAX_PASSES):
        trial_coefs = best_coefs + step
        irls_df = counts_df.withColumn(
            "log_odds", linear_predictor(TERMS, trial_coefs)
        ).withColumns(irls_cols)
        loss, sums = irls_df.agg(
            log_loss, normal_equation_sums(TERMS, "target", "weight")
        ).first()
        loss += trial_coefs**2 @ PENALTIES / 2
        if loss <= best_loss * (1 + 1e-12):
            best_coefs = trial_coefs
            best_loss = loss
            step = solve_ridge(sums, PENALTIES) - trial_coefs
            if np.abs(step).max() <= FINAL_STEP:
                return linear_predictor(TERMS, best_coefs + step)
        elif np.abs(step).max() > FINAL_STEP:
            step /= 2
        else:
            break
    raise ArithmeticError("The model of negative spreads does not converge.")
