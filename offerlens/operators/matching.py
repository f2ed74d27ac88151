"""Put the on-demand and the spot price of a listing next to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_millis,
    when,
)

from offerlens.operators.cleaning import with_arrival_order
from offerlens.primitives.dealing import collapse_by_key
from offerlens.primitives.joins import (
    broadcast_if_small,
    repartitioned_join,
    null_safe_join,
)
from offerlens.schema import ASK, BID, DEDUPE_KEY, PAIR_KEY, SIDES
from offerlens.session import cached

NEAREST_BID_TOLERANCE_MILLIS = 60_000
LISTINGS_PER_SALT_BUCKET = 256


def pivot_sides(
    aligned: DataFrame, suffixes: tuple[str, str] = ("_ask", "_bid")
) -> DataFrame:
    """One row per minute, machine and bundle size, with the first arrival of each side.

    The columns of an absent side are null, its ``seq`` included. The input need not be
    deduplicated: one aggregation does the work of deduplication and of a full outer join.
    """
    aligned = with_arrival_order(aligned)
    others = [name for name in aligned.columns if name not in (*DEDUPE_KEY, "seq")]
    firsts = []
    for side, suffix in zip(SIDES, suffixes):
        arrival = f"if(side = '{side}', seq, NULL)"
        firsts.append(f"min({arrival}) AS `seq{suffix}`")
        firsts.extend(
            f"min_by(`{name}`, {arrival}) AS `{name}{suffix}`" for name in others
        )
    return aligned.groupBy(*PAIR_KEY).agg(*map(expr, firsts))


def match_by_listing(
    aligned: DataFrame, suffixes: tuple[str, str] = ("_ask", "_bid")
) -> DataFrame:
    """The listings seen on both sides in one minute. Unknown machines match each other."""
    return pivot_sides(aligned, suffixes).dropna(
        subset=[f"seq{suffix}" for suffix in suffixes]
    )


def spread(matched: DataFrame) -> DataFrame:
    """Add ``spread``: what guaranteed availability costs over spot, per hour."""
    return matched.withColumn("spread", col("dph_total_ask") - col("dph_total_bid"))


def matched_pairs(aligned: DataFrame) -> DataFrame:
    """Matched listings with their spread."""
    return spread(match_by_listing(aligned))


def _find_skewed_ids(clean: DataFrame) -> tuple[DataFrame, int]:
    """The lanes per side of each minute's ids that need several tiles, and the number of rows."""

    def totalled(rows: DataFrame) -> DataFrame:
        return rows.groupBy("ts", "id").agg(
            *[F.sum(side).alias(side) for side in SIDES]
        )

    ones = [f"bigint(side <=> '{side}') AS {side}" for side in SIDES]
    lanes = [
        f"int(greatest(ceil({side} / {LISTINGS_PER_SALT_BUCKET}), 1)) AS {side}_lanes"
        for side in SIDES
    ]
    with cached(clean.selectExpr("ts", "id", *ones)) as ids:
        tiles = collapse_by_key(ids, ["ts", "id"], totalled).selectExpr(
            "ts", "id", *lanes
        )
        return (
            broadcast_if_small(tiles.filter("ask_lanes > 1 OR bid_lanes > 1")),
            ids.count(),
        )


def match_by_offer_id(
    clean: DataFrame, suffixes: tuple[str, str] = ("_ondemand", "_spot")
) -> DataFrame:
    """Join the sides on minute and offer id, with null ids equal.

    This misses listings whose id differs between the sides, and an id that several listings share
    joins each to each. Ids are counted first, which runs jobs, and the product of a frequent one
    is cut into a grid of tiles: each ask goes to one row of tiles, and each bid to one column.
    """

    def lanes(side: str) -> Column:
        n_lanes = coalesce(f"{side}_lanes", lit(1))
        own = array(pmod(F.hash("machine_id", "num_gpus"), n_lanes))
        return when(col("side") == side, own).otherwise(sequence(lit(0), n_lanes - 1))

    keys = ["ts", "id", "tile_row", "tile_column"]
    others = [name for name in clean.columns if name not in (*keys, "side")]
    frequent, n_rows = _find_skewed_ids(clean)
    salted = (
        null_safe_join(clean, frequent, ["ts", "id"], "left")
        .withColumn("tile_row", explode(lanes(ASK)))
        .withColumn("tile_column", explode(lanes(BID)))
    )
    asks, bids = (
        salted.filter(col("side") == side).selectExpr(
            *keys, *[f"`{name}` AS `{name}{suffix}`" for name in others]
        )
        for side, suffix in zip(SIDES, suffixes)
    )
    return repartitioned_join(asks, bids, keys, n_rows).drop("tile_row", "tile_column")


def match_coverage_series(aligned: DataFrame) -> DataFrame:
    """Per minute: listings on both sides, on one only, and matched although their ids differ."""
    has_ask = col("seq_ask").isNotNull()
    has_bid = col("seq_bid").isNotNull()
    same_id = col("id_ask").eqNullSafe(col("id_bid"))
    return (
        pivot_sides(aligned)
        .groupBy("ts")
        .agg(
            count_if(has_ask & has_bid).alias("n_matched"),
            count_if(~has_bid).alias("n_ask_only"),
            count_if(~has_ask).alias("n_bid_only"),
            count_if(has_ask & has_bid & ~same_id).alias("n_id_differs"),
        )
    )


def match_nearest_bid(aligned: DataFrame) -> DataFrame:
    """Give each clean ask its listing's nearest bid within a minute, the earlier one on a tie.

    Such a bid lies in the ask's own minute or in one next to it, so a look at the neighbouring
    rows replaces a range join.
    """
    history = Window.partitionBy("machine_id", "num_gpus").orderBy("ts")

    def candidate(offset: int) -> Column:
        time = lead("timestamp_bid", offset).over(history)
        price = lead("dph_total_bid", offset).over(history)
        distance = F.abs(unix_millis(time) - unix_millis("timestamp_ask"))
        bid = struct(
            distance.alias("distance"), time.alias("time"), price.alias("price")
        )
        return when(distance <= NEAREST_BID_TOLERANCE_MILLIS, bid)

    return (
        pivot_sides(aligned)
        .withColumn("nearest", least(candidate(-1), candidate(0), candidate(1)))
        .filter(col("timestamp_ask").isNotNull())
        .select(
            *PAIR_KEY,
            col("nearest.time").alias("bid_timestamp"),
            (col("dph_total_ask") - col("nearest.price")).alias("spread"),
        )
    )
