"""Track changes to each listing's offer id, price and specification over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    lag,
    last,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
)

from offerlens.functions.times import HOUR, floor_time
from offerlens.operators.cleaning import filter_priced_offers
from offerlens.operators.snapshots import listing_history_window, side_calendar_window
from offerlens.schema import LISTING_KEY, SNAPSHOT_KEY

TRACKED_SPECS = ("host_id", "geolocation", "cpu_ram")


def id_stability(clean_df: DataFrame) -> DataFrame:
    """Count the listings with a single offer id and with multiple offer ids, per side."""
    return (
        clean_df.groupBy(*LISTING_KEY)
        .agg((F.min("id") == F.max("id")).alias("stable"))
        .groupBy("side")
        .agg(
            count("*").alias("n_listings"),
            count_if("stable").alias("n_stable"),
            count_if(~col("stable")).alias("n_unstable"),
        )
    )


def id_changes(clean_df: DataFrame) -> DataFrame:
    """Return each listing's offer id changes, flagging ids that the listing has used before."""
    first_seen = F.min("ts").over(Window.partitionBy(*LISTING_KEY, "id"))
    return (
        clean_df.filter(col("id").isNotNull())
        .withColumn("prev_id", lag("id").over(listing_history_window()))
        .filter(~col("id").eqNullSafe(col("prev_id")))
        .withColumn("is_reappearance", col("ts") > first_seen)
        .filter(col("prev_id").isNotNull())
        .select(*LISTING_KEY, "ts", "prev_id", "id", "is_reappearance")
    )


def price_movers(clean_df: DataFrame) -> DataFrame:
    """Return listings whose price changed between observations, with change count and size."""
    abs_change = F.abs(
        col("dph_total") - lag("dph_total").over(listing_history_window())
    )
    return (
        filter_priced_offers(clean_df)
        .withColumn("step", abs_change)
        .groupBy(*LISTING_KEY)
        .agg(
            count_if(col("step") > 0).alias("n_changes"),
            min_by("dph_total", "ts").alias("first_price"),
            max_by("dph_total", "ts").alias("last_price"),
            F.max("step").alias("max_abs_change"),
        )
        .filter(col("n_changes") > 0)
    )


def machine_spec_changes(
    asks: DataFrame, attributes: Sequence[str] = TRACKED_SPECS
) -> DataFrame:
    """Return each change to a listing's ``attributes`` as strings, ignoring null values."""
    preceding_window = listing_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_values = {
        f"old_{name}": last(name, ignorenulls=True).over(preceding_window)
        for name in attributes
    }
    changes = [
        struct(
            lit(name).alias("attribute"),
            col(f"old_{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    ]
    return (
        asks.withColumns(prev_values)
        .filter(" OR ".join(f"old_{name} != {name}" for name in attributes))
        .select("machine_id", "num_gpus", "ts", inline(array(*changes)))
        .filter(col("old_value") != col("new_value"))
    )


def hourly_price_candles(clean_df: DataFrame) -> DataFrame:
    """Compute hourly open, high, low and close (OHLC) prices for each listing."""
    return (
        filter_priced_offers(clean_df)
        .groupBy(*LISTING_KEY, floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            min_by("dph_total", "ts").alias("open_price"),
            F.max("dph_total").alias("high_price"),
            F.min("dph_total").alias("low_price"),
            max_by("dph_total", "ts").alias("close_price"),
            count("*").alias("n_sightings"),
        )
    )


def chained_price_index(clean_df: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index (base 100) that is unaffected by listing churn.

    Each link is the geometric mean price ratio of the listings priced in two consecutive
    snapshots.
    """
    history_window = listing_history_window()
    log_price = log("dph_total")
    # Aggregate changes by when the listing was last seen. Only the maximum last_seen value can
    # be the previous snapshot, which avoids joining the rows to the snapshot calendar.
    snapshots = (
        clean_df.withColumns(
            {
                "last_seen": lag("ts").over(history_window),
                "change": log_price - lag(log_price).over(history_window),
            }
        )
        .groupBy(*SNAPSHOT_KEY, "last_seen")
        .agg(count("change").alias("n"), avg("change").alias("change"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max("last_seen").alias("latest_seen"),
            max_by("n", "last_seen").alias("n"),
            max_by("change", "last_seen").alias("change"),
        )
    )
    is_linked = (col("latest_seen") == lag("ts").over(side_calendar_window())) & (
        col("n") > 0
    )
    links = snapshots.withColumns(
        {
            "n_matched": when(is_linked, col("n")).otherwise(0),
            "log_link": when(is_linked, col("change")).otherwise(0.0),
        }
    )
    return links.select(
        *SNAPSHOT_KEY,
        "n_matched",
        exp("log_link").alias("link"),
        (100 * exp(F.sum("log_link").over(side_calendar_window()))).alias(
            "price_index"
        ),
    )
