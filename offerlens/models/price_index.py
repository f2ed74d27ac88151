"""An hourly price index adjusted for changes in the listing mix.

Each log price is modelled as a listing fixed effect plus an hour effect, with a unit L2 penalty on
the hour effects. Demeaning within each listing leaves one equation per side and hour. The system
is solved by matrix-free conjugate gradients: each iteration is one Spark pass over the
listing-hours, and the driver only holds vectors with one entry per side and hour (17,520 per year).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    log,
    timestamp_seconds,
    unix_seconds,
)

from offerlens.functions.times import HOUR
from offerlens.schema import BID, LISTING_KEY
from offerlens.session import cached, checkpoint

SIDE_HOUR_KEY = ("side", "hour")
# Convergence tolerance on the largest preconditioned residual, in log-price units.
TOLERANCE = 1e-11
# Maximum consecutive iterations without improvement before the solver fails.
MAX_ITERATIONS = 50


def mix_adjusted_price_index(
    clean_offers: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the priced row count and price index (geometric mean 100) per side and hour."""
    listing_hours = checkpoint(
        clean_offers.filter(col("dph_total") > 0)
        .groupBy(*LISTING_KEY, floor(unix_seconds("ts") / HOUR).alias("hour"))
        .agg(count("*").alias("n"), avg(log("price_per_gpu")).alias("log_price"))
    )
    # Partition and sort by listing once to avoid reshuffling these rows in every iteration.
    listing_hours = listing_hours.repartition(
        max(listing_hours.rdd.getNumPartitions(), 1), *LISTING_KEY
    )
    listing_hours = listing_hours.sortWithinPartitions(*LISTING_KEY)
    with cached(listing_hours):
        hourly_totals = _sum_residuals_by_hour(listing_hours, "log_price")

        def create_effects_df(effects: np.ndarray) -> DataFrame:
            table = hourly_totals.select([*SIDE_HOUR_KEY, "n_rows"]).append_column(
                "effect", pa.array(effects)
            )
            return clean_offers.sparkSession.createDataFrame(table)

        def sum_demeaned_effects(effects: np.ndarray) -> np.ndarray:
            joined_df = listing_hours.join(
                create_effects_df(effects), list(SIDE_HOUR_KEY)
            )
            return _sum_residuals_by_hour(joined_df, "effect")["excess"].to_numpy()

        effects = _solve_hour_effects(hourly_totals, sum_demeaned_effects, tolerance)
    return create_effects_df(effects).select(
        "side",
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "n_rows",
        (100 * exp("effect")).alias("price_index"),
    )


def _sum_residuals_by_hour(listing_hours: DataFrame, value_col: str) -> pa.Table:
    """Sum the count-weighted deviations of ``value_col`` from its listing mean per side and hour."""
    listing_window = Window.partitionBy(*LISTING_KEY)
    n, value = col("n"), col(value_col)
    return (
        listing_hours.withColumn(
            "mean",
            F.sum(n * value).over(listing_window) / F.sum(n).over(listing_window),
        )
        .groupBy(*SIDE_HOUR_KEY)
        .agg(F.sum(n).alias("n_rows"), F.sum(n * (value - col("mean"))).alias("excess"))
        .toArrow()
        .sort_by([(name, "ascending") for name in SIDE_HOUR_KEY])
    )


def _solve_hour_effects(
    hourly_totals: pa.Table,
    matvec: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(effects) + effects = hourly_totals["excess"]`` by conjugate gradients."""
    side_index = (hourly_totals["side"].to_numpy() == BID).astype(int)
    scale = hourly_totals["n_rows"].to_numpy() + 1.0

    def precondition(residual: np.ndarray) -> np.ndarray:
        # Each side's effects sum to zero. Enforcing this removes the slowest-converging direction.
        scaled = residual / scale
        return (
            scaled
            - np.bincount(side_index, scaled)[side_index]
            / np.bincount(side_index)[side_index]
        )

    effects = np.zeros(len(hourly_totals))
    residual = hourly_totals["excess"].to_numpy()
    direction = preconditioned = precondition(residual)
    best_norm, n_stalled = np.inf, 0
    while not (norm := np.abs(preconditioned).max(initial=0)) <= tolerance:
        best_norm, n_stalled = (
            (norm, 0) if norm < best_norm else (best_norm, n_stalled + 1)
        )
        if n_stalled > MAX_ITERATIONS or not np.isfinite(norm):
            raise ArithmeticError("The price index does not converge.")
        matrix_product = matvec(direction) + direction
        residual_dot = residual @ preconditioned
        step_size = residual_dot / (direction @ matrix_product)
        effects, residual = (
            effects + step_size * direction,
            residual - step_size * matrix_product,
        )
        preconditioned = precondition(residual)
        direction = (
            preconditioned + (residual @ preconditioned) / residual_dot * direction
        )
    return effects
