"""Listing availability. Duration is measured in snapshots, so collection gaps do not end spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    product,
    row_number,
    when,
)

from offerlens.functions.labels import price_band
from offerlens.functions.times import minutes_between
from offerlens.operators.snapshots import (
    listing_history_window,
    side_calendar_window,
    with_calendar,
)
from offerlens.schema import LISTING_KEY, SNAPSHOT_KEY


def _build_spells(clean_df: DataFrame) -> DataFrame:
    # Gaps and islands: snapshot number minus row number is constant within a consecutive run.
    run_id = col("snapshot_no") - row_number().over(listing_history_window())
    return (
        with_calendar(clean_df)
        .withColumn("run", run_id)
        .groupBy(*LISTING_KEY, "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_snapshots"),
            bool_or(col("next_ts").isNull()).alias("is_open"),
            min_by("dph_total", "ts").alias("first_price"),
        )
        .drop("run")
    )


def availability_spells(clean_df: DataFrame) -> DataFrame:
    """Return each listing's runs of consecutive snapshots. Open spells reach the last snapshot."""
    return _build_spells(clean_df).drop("first_price")


def time_on_market_survival(single_gpu_asks: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves of spell length, by initial price band.

    Open spells are right-censored: they count as at risk while observed, but not as ended.
    """
    length_asc_window = Window.partitionBy("price_band").orderBy("n_snapshots")
    length_desc_window = Window.partitionBy("price_band").orderBy(desc("n_snapshots"))
    conditional_survival = 1 - col("n_ended") / col("n_at_risk")
    return (
        _build_spells(single_gpu_asks)
        .filter(col("first_price").isNotNull())
        .groupBy(price_band(col("first_price")).alias("price_band"), "n_snapshots")
        .agg(count("*").alias("n_spells"), count_if(~col("is_open")).alias("n_ended"))
        .withColumn("n_at_risk", F.sum("n_spells").over(length_desc_window))
        .withColumn("survival", product(conditional_survival).over(length_asc_window))
        .select("price_band", "n_snapshots", "n_at_risk", "n_ended", "survival")
    )


def inferred_rentals(asks: DataFrame) -> DataFrame:
    """Infer rentals from listings that disappear and return, valued at their last ask price."""
    history_window = listing_history_window()
    hours_absent = minutes_between("next_ts", "returned_ts") / 60
    return (
        with_calendar(asks)
        .withColumns(
            {
                "returned_ts": lead("ts").over(history_window),
                "n_absent": lead("snapshot_no").over(history_window)
                - col("snapshot_no")
                - 1,
                "id_changed": lead("id").over(history_window) != col("id"),
            }
        )
        .filter(col("n_absent") > 0)
        .select(
            "machine_id",
            "num_gpus",
            col("next_ts").alias("left_ts"),
            "returned_ts",
            "n_absent",
            col("dph_total").alias("last_price"),
            (col("dph_total") * hours_absent).alias("rental_value"),
            "id_changed",
        )
    )


def supply_flows(clean_df: DataFrame) -> DataFrame:
    """Count the total, new, returning and departed listings for each snapshot."""
    # Count listings by when they were last seen. Retained listings were last seen in the
    # previous snapshot, which can only be the maximum last_seen value.
    snapshots = (
        clean_df.withColumn("last_seen", lag("ts").over(listing_history_window()))
        .groupBy(*SNAPSHOT_KEY, "last_seen")
        .count()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("count").alias("n_listings"),
            F.sum(when(col("last_seen").isNull(), col("count")).otherwise(0)).alias(
                "n_new"
            ),
            F.max("last_seen").alias("latest_seen"),
            max_by("count", "last_seen").alias("n_latest"),
        )
    )
    is_consecutive = col("latest_seen") == lag("ts").over(side_calendar_window())
    n_retained = when(is_consecutive, col("n_latest")).otherwise(0)
    return snapshots.select(
        *SNAPSHOT_KEY,
        "n_listings",
        "n_new",
        (col("n_listings") - col("n_new") - n_retained).alias("n_returned"),
        (lag("n_listings", default=0).over(side_calendar_window()) - n_retained).alias(
            "n_left"
        ),
    )
