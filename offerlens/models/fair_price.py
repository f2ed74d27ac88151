"""Estimate each machine's fair price from other machines' hardware, location and prices.

The log price is fitted by ridge regression with Huber weights for robustness to outliers, and each
country then gets a premium that is shrunk towards zero. Predictions are out-of-fold: machines are
split into folds, and each is priced by the model trained on the other folds. The models for all
folds are fitted in the same passes over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    signum,
    stddev_pop,
    upper,
    when,
)

from offerlens.functions.labels import country, percent_above
from offerlens.models.hardware import get_latest_offers
from offerlens.models.least_squares import (
    linear_predictor,
    normal_equation_sums,
    solve_ridge,
)
from offerlens.session import checkpoint

LOG_FEATURES = (
    "cpu_cores",
    "cpu_ram",
    "cpu_ghz",
    "disk_space",
    "disk_bw",
    "inet_up",
    "inet_down",
    "pcie_bw",
)
LINEAR_FEATURES = ("reliability2", "pci_gen")
TERMS = ("intercept", *LOG_FEATURES, *LINEAR_FEATURES)

RIDGE_PENALTY = 10.0
# The influence of a log-price residual is capped at this magnitude.
HUBER_DELTA = 0.2
IRLS_ITERATIONS = 2
# Features are clipped to this many standard deviations from their mean.
FEATURE_LIMIT = 4
# Shrinkage pseudo-count: the number of zero-premium machines added to each country.
COUNTRY_PRIOR = 5


def fair_prices(offers: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return each machine's latest 1-GPU price, its fair price, and the percentage gap."""
    machines = checkpoint(
        get_latest_offers(
            offers, ["dph_total"], also=(*LOG_FEATURES, *LINEAR_FEATURES, "geolocation")
        ).select(
            "machine_id",
            "dph_total",
            log("dph_total").alias("log_price"),
            upper(country("geolocation")).alias("country"),
            lit(1.0).alias("intercept"),
            *[log(name).alias(name) for name in LOG_FEATURES],
            *LINEAR_FEATURES,
        )
    )
    is_held_out = pmod("machine_id", lit(n_folds)) == col("model")
    folds_df = machines.withColumn("model", explode(lit(list(range(n_folds)))))
    folds_df = checkpoint(
        _standardise_features(folds_df, folds_df.filter(~is_held_out))
    )

    train_df = folds_df.filter(~is_held_out)
    prediction = _fit_predict(train_df)
    residual = col("log_price") - prediction
    clipped_residual = signum(residual) * least(F.abs(residual), lit(HUBER_DELTA))
    premiums = train_df.groupBy("model", "country").agg(
        (F.sum(clipped_residual) / (count("*") + COUNTRY_PRIOR)).alias("premium")
    )
    return (
        folds_df.filter(is_held_out)
        .join(premiums, ["model", "country"], "left")
        .withColumn("fair_price", exp(prediction + coalesce("premium", lit(0.0))))
        .select("machine_id", "dph_total", "fair_price")
        .withColumn("gap_pct", percent_above("dph_total", "fair_price"))
    )


def _standardise_features(folds_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute clipped z-scores from each model's training statistics, imputing nulls with the mean."""
    features = TERMS[1:]
    feature_stats = train_df.groupBy("model").agg(
        *[avg(name).alias(f"{name}_mean") for name in features],
        *[stddev_pop(name).alias(f"{name}_sd") for name in features],
    )
    z_score_template = (
        "greatest(least(coalesce(try_divide({0} - {0}_mean, {0}_sd), 0), {1}), -{1})"
    )
    z_scores = {
        name: expr(z_score_template.format(name, FEATURE_LIMIT)) for name in features
    }
    # The statistics have one row per fold, so they are small enough to broadcast.
    scaled_df = folds_df.join(broadcast(feature_stats), "model", "left").withColumns(
        z_scores
    )
    return scaled_df.select(*folds_df.columns)


def _fit_predict(train_df: DataFrame) -> Column:
    """Fit each fold's model by IRLS and return the log price predicted by each row's model."""
    weight = lit(1.0)
    penalties = [0.0] + [RIDGE_PENALTY] * len(TERMS[1:])
    for _ in range(1 + IRLS_ITERATIONS):
        by_model = train_df.withColumn("weight", weight).groupBy("model")
        fold_predictions = [
            when(
                col("model") == model_id,
                linear_predictor(TERMS, solve_ridge(sums, penalties)),
            )
            for model_id, sums in by_model.agg(
                normal_equation_sums(TERMS, "log_price", "weight")
            ).collect()
        ]
        prediction = coalesce(*fold_predictions, lit(0.0))
        weight = HUBER_DELTA / greatest(
            F.abs(col("log_price") - prediction), lit(HUBER_DELTA)
        )
    return prediction
