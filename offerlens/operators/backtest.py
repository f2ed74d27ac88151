"""Backtest renters who each maintain one spot rental subject to a maximum bid.

A renter's decisions are sequential, but each one selects the cheapest machine in a snapshot. Spark
therefore precomputes how long that machine stays available for every snapshot and maximum bid. The
simulation then advances from one interruption to the next without reading individual offers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from offerlens.operators.cleaning import filter_by_side, with_day
from offerlens.operators.snapshots import build_snapshot_calendar
from offerlens.primitives.joins import broadcast_if_small
from offerlens.schema import ASK, BID
from offerlens.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_BIDS_CENTS = range(10, 101, 5)
RENTER_KEY = ["num_gpus", "max_bid_cents"]


def spot_bid_backtest(
    offers: DataFrame, max_bids: Sequence[int] = MAX_BIDS_CENTS
) -> DataFrame:
    """Compute daily uptime, interruptions and cost by bundle size and maximum bid (cents per GPU).

    ``offers`` must be clean rows with a known machine id. When a machine has no affordable bid, the
    renter immediately switches to the cheapest affordable one, breaking ties by lowest machine id.
    """
    calendar = broadcast_if_small(
        build_snapshot_calendar(filter_by_side(offers, BID)).select("ts", "snapshot_no")
    )
    bids = filter_by_side(offers, BID).join(calendar, "ts")
    bids = checkpoint(bids.select("num_gpus", "snapshot_no", "machine_id", "dph_total"))
    bundle_sizes = lit(bids.agg(collect_set("num_gpus")).first()[0]).cast("array<int>")
    asks = filter_by_side(offers, ASK).filter("dph_total > 0")
    on_demand_prices = asks.groupBy("num_gpus", "ts").agg(
        F.min("dph_total").alias("on_demand")
    )

    steps = (
        calendar.withColumn("num_gpus", explode(bundle_sizes))
        .join(_choices(bids, max_bids), ["num_gpus", "snapshot_no"], "left")
        .join(on_demand_prices, ["num_gpus", "ts"], "left")
        .select("*", posexplode(lit(list(max_bids))).alias("index", "max_bid_cents"))
        .transform(with_day, "ts")
        .withColumn("end", expr("choice.ends[index]"))
        .select(
            *RENTER_KEY, "snapshot_no", "day", "on_demand", "choice.machine_id", "end"
        )
    )
    output_schema = steps.withColumnRenamed("end", "lost_machine").schema
    simulated_steps = steps.groupBy(*RENTER_KEY).applyInArrow(
        _simulate_renter, output_schema
    )

    lost_machine_prices = bids.toDF(
        "num_gpus", "snapshot_no", "lost_machine", "lost_price"
    )
    is_outbid = col("lost_price") > 0
    return (
        simulated_steps.join(bids, bids.columns[:3], "left")
        .join(lost_machine_prices, lost_machine_prices.columns[:3], "left")
        .groupBy(*RENTER_KEY, "day")
        .agg(
            count("*").alias("n_snapshots"),
            count("machine_id").alias("n_served"),
            count_if(is_outbid).alias("n_outbid"),
            (count("lost_machine") - count_if(is_outbid)).alias("n_vanished"),
            avg("dph_total").alias("mean_paid"),
            avg(when(isnotnull("machine_id"), col("on_demand"))).alias(
                "mean_on_demand"
            ),
        )
    )


def _choices(bids: DataFrame, max_bids: Sequence[int]) -> DataFrame:
    """Return each snapshot's cheapest machine and its first unavailable snapshot per max bid."""
    snapshot_no = col("snapshot_no")
    unit_price = col("dph_total") / col("num_gpus")
    desc_window = Window.partitionBy("machine_id", "num_gpus").orderBy(
        snapshot_no.desc()
    )
    lookahead_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def end_snapshot(max_bid_cents: int) -> Column:
        is_affordable = (unit_price > 0) & (unit_price <= max_bid_cents / 100)
        return F.min(when(is_affordable, col("absent_at")).otherwise(snapshot_no)).over(
            lookahead_window
        )

    in_next_snapshot = lag(snapshot_no).over(desc_window).eqNullSafe(snapshot_no + 1)
    return (
        bids.withColumn("absent_at", when(~in_next_snapshot, snapshot_no + 1))
        .withColumn("ends", array(*map(end_snapshot, max_bids)))
        .filter(unit_price > 0)
        .groupBy("num_gpus", "snapshot_no")
        .agg(F.min(struct("dph_total", "machine_id", "ends")).alias("choice"))
    )


def _simulate_renter(steps: pa.Table) -> pa.Table:
    """Simulate one renter, replacing each snapshot's candidate with the rented and lost machine."""
    steps = steps.sort_by("snapshot_no")
    end_indices = steps["end"].fill_null(0).to_numpy() - 1
    valid_starts = np.flatnonzero(end_indices > np.arange(len(steps)))
    rental_starts, cursor = np.full(len(steps), -1), 0
    while (index := np.searchsorted(valid_starts, cursor)) < len(valid_starts):
        start = valid_starts[index]
        cursor = end_indices[valid_starts[index]]
        rental_starts[start:cursor] = start

    prev_starts = np.append(-1, rental_starts[:-1])
    rented_ids = steps["machine_id"].take(
        pa.array(rental_starts, mask=rental_starts < 0)
    )
    lost_ids = steps["machine_id"].take(
        pa.array(prev_starts, mask=(prev_starts < 0) | (prev_starts == rental_starts))
    )
    base_table = steps.drop_columns(["machine_id", "end"])
    return base_table.append_column("machine_id", rented_ids).append_column(
        "lost_machine", lost_ids
    )
