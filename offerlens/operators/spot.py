"""Risk metrics for spot rentals. ``bids`` holds the cleaned offers of the spot side."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count_if,
    desc,
    get,
    size,
    sort_array,
    timestamp_seconds,
    unix_seconds,
)

from offerlens.functions.times import HOUR, MINUTE, floor_time, minutes_between
from offerlens.operators.cleaning import filter_known_machines, filter_priced_offers
from offerlens.operators.pricing import PRICE_TOLERANCE
from offerlens.primitives.joins import null_safe_join
from offerlens.primitives.quantiles import percentiles
from offerlens.session import register_pickle_by_value

register_pickle_by_value(__name__)


def spot_floor_gap(bids: DataFrame) -> DataFrame:
    """Aggregate the per-GPU gap between spot price and minimum bid by hour and bundle size."""
    keys = ["hour_start", "num_gpus"]
    gap = (col("dph_total") - col("min_bid")) / col("num_gpus")
    bids_with_gap = bids.withColumns(
        {"hour_start": floor_time("ts", HOUR), "gap": gap}
    ).filter(col("gap").isNotNull())
    at_floor_counts = bids_with_gap.groupBy(*keys).agg(
        count_if(col("gap") <= 0).alias("n_at_floor")
    )
    gap_percentiles = percentiles(
        bids_with_gap, keys, "gap", {"median_gap": 50, "p90_gap": 90}
    )
    return null_safe_join(gap_percentiles, at_floor_counts, keys).select(
        *keys, "n_rows", "n_at_floor", "median_gap", "p90_gap"
    )


def spot_price_spikes(
    bids: DataFrame,
    factor: float = 1.5,
    lookback_minutes: int = 60,
    min_observations: int = 6,
) -> DataFrame:
    """Find prices above ``factor`` times the listing's median in the prior ``lookback_minutes``."""
    lookback_window = (
        Window.partitionBy("machine_id", "num_gpus")
        .orderBy(unix_seconds("ts"))
        .rangeBetween(-lookback_minutes * MINUTE, -1)
    )
    sorted_prices = sort_array("history")
    n_prices = size("history")
    median_low, median_high = (
        get(sorted_prices, (n / 2).cast("int")) for n in (n_prices - 1, n_prices)
    )
    return (
        bids.filter(col("dph_total") > 0)
        # Cleaned rows are at least a minute apart, so lookback_minutes bounds the array size.
        .withColumn("history", collect_list("dph_total").over(lookback_window))
        .filter(
            (n_prices >= min_observations)
            & (col("dph_total") > factor * array_min("history"))
        )
        .select(
            "machine_id",
            "num_gpus",
            "ts",
            "dph_total",
            ((median_low + median_high) / 2).alias("baseline"),
            n_prices.cast("bigint").alias("n_history"),
        )
        .filter(col("dph_total") > factor * col("baseline") + PRICE_TOLERANCE)
    )


def spot_time_to_outbid(bids: DataFrame) -> DataFrame:
    """Find when each spot price is next exceeded for the same listing, with unbounded lookahead.

    No window function finds the next greater value, and a self-join would match every row with all
    later rows. Instead, scan each listing once in reverse time order, one batch at a time.
    """
    listing_key = ["machine_id", "num_gpus"]
    return (
        filter_priced_offers(filter_known_machines(bids))
        .select(*listing_key, unix_seconds("ts").alias("second"), "dph_total")
        .repartition(*listing_key)
        .sortWithinPartitions(*listing_key, desc("second"))
        .mapInArrow(
            _add_next_higher,
            "machine_id bigint, num_gpus int, second bigint, dph_total double, outbid bigint",
        )
        .select(
            *listing_key,
            timestamp_seconds("second").alias("ts"),
            "dph_total",
            timestamp_seconds("outbid").alias("outbid_ts"),
        )
        .withColumn("minutes_held", minutes_between("ts", "outbid_ts"))
    )


def _add_next_higher(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``outbid``, the time of the listing's next higher price in epoch seconds.

    Rows must be sorted by listing, newest first. A listing can span batches, so the suffix maxima
    of the last listing's prices are carried over to the next batch.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        machine, num_gpus, epoch_seconds, price = (
            column.to_numpy() for column in rows.columns
        )
        outbid_idx = _previous_greater_indices(price)
        is_outbid = (
            (outbid_idx >= 0)
            & (machine[outbid_idx] == machine)
            & (num_gpus[outbid_idx] == num_gpus)
        )
        yield batch.append_column(
            "outbid",
            pa.array(epoch_seconds[outbid_idx], mask=~is_outbid)[-len(batch) :],
        )

        suffix_max = np.append(np.maximum.accumulate(price[:0:-1])[::-1], -np.inf)
        is_last_listing = (machine == machine[-1]) & (num_gpus == num_gpus[-1])
        carryover = [rows.filter(is_last_listing & (price > suffix_max))]


def _previous_greater_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous greater element, or -1, using binary lifting."""
    # Level k holds the maximum of the 2**k values before each index.
    maxima = [np.append(-np.inf, values[:-1])]
    index = np.arange(len(values))
    for level in range(len(values).bit_length() - 1):
        maxima.append(np.maximum(maxima[-1], maxima[-1][(index - 2**level).clip(0)]))
    for level in reversed(range(len(maxima))):
        index = (index - 2**level * (maxima[level][index] <= values)).clip(0)
    return index - 1
