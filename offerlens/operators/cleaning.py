"""From stored observations to the clean rows that the analyses start from.

Clean rows are unique per side, minute, machine and bundle size. However often a machine was
reported, a listing therefore has at most one clean row a minute, which bounds every window and
group that is keyed by listing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    xxhash64,
)

from offerlens.functions.decimals import nan_to_null, round_fixed
from offerlens.functions.times import MINUTE, floor_time, utc_day
from offerlens.primitives.dealing import collapse_by_key, collapse_in_order
from offerlens.schema import (
    DEDUPE_KEY,
    OFFER_FIELDS,
    PAIR_KEY,
    STANDARD_GPU_COUNTS,
    Field,
)


def conform_offers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw offers as they are stored: side, timestamp and the offer fields at their decimals.

    Absent fields become null. Other columns are dropped unless named in ``keep``.
    """

    def stored(field: Field) -> Column:
        if field.name not in present:
            return lit(None).cast(field.type)
        value = col(field.name).try_cast(field.type)
        if field.decimals:
            return round_fixed(value, field.decimals)
        return nan_to_null(value) if field.type == "double" else value

    present = set(raw.columns)
    fields = [stored(field).alias(field.name) for field in OFFER_FIELDS]
    return raw.select("side", "timestamp", *fields, *keep)


def union_snapshots(*tables: DataFrame) -> DataFrame:
    """All rows of several offer tables, matched by column name. Missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def filter_standard_configs(
    offers: DataFrame, counts: Sequence[int] = STANDARD_GPU_COUNTS
) -> DataFrame:
    """Drop offers with an unusual or unknown number of GPUs."""
    return offers.filter(col("num_gpus").isin(*counts))


def filter_by_gpu_count(offers: DataFrame, num_gpus: int = 1) -> DataFrame:
    """Keep one bundle size, so that prices are comparable."""
    return offers.filter(col("num_gpus") == num_gpus)


def filter_by_side(offers: DataFrame, side: str) -> DataFrame:
    """Keep the on-demand (``ask``) or the spot (``bid``) rows."""
    return offers.filter(col("side") == side)


def filter_known_machines(offers: DataFrame) -> DataFrame:
    """Keep rows that can be followed over time, which takes a machine id."""
    return offers.filter(col("machine_id").isNotNull())


def filter_priced_offers(offers: DataFrame) -> DataFrame:
    """Keep rows that have a price."""
    return offers.filter(col("dph_total").isNotNull())


def align_snapshots(offers: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Add ``ts``, the timestamp floored so that the two sides of a poll share one value."""
    return offers.withColumn("ts", floor_time("timestamp", seconds))


def with_day(rows: DataFrame, time: str = "timestamp") -> DataFrame:
    """Add ``day``, the UTC date by which tables are stored."""
    return rows.withColumn("day", utc_day(time))


def with_arrival_order(offers: DataFrame) -> DataFrame:
    """Give offers without a ``seq`` the order in which the market returns them.

    That is by poll, and within a poll by price and then id, nulls last. A hash of the row settles
    remaining ties.
    """
    if "seq" in offers.columns:
        return offers
    order = ["timestamp", isnull("dph_total"), "dph_total", isnull("id"), "id"]
    return offers.withColumn("seq", struct(*order, xxhash64(*offers.columns)))


def dedupe_offers(
    aligned: DataFrame, whole_rows: bool = False, in_order: bool = False
) -> DataFrame:
    """Keep the first arrival, the lowest ``seq``, of each listing and minute.

    Rows with equal ``seq`` must be copies. They are counted first, which runs a job. Columns that
    the caller does not use are never read. An aggregate per column is fastest for the few columns
    of an analysis; ask for ``whole_rows`` when most are kept, as a ranking is then twice as fast.
    With ``in_order`` each task holds a range of side and time, ready to be stored by side and day.
    """

    def ranked(rows: DataFrame) -> DataFrame:
        arrival = row_number().over(Window.partitionBy(*key).orderBy("seq"))
        return rows.withColumn("arrival", arrival).filter("arrival = 1").drop("arrival")

    def aggregated(rows: DataFrame) -> DataFrame:
        others = [name for name in rows.columns if name not in (*key, "seq")]
        firsts = [expr(f"min_by(`{name}`, seq) AS `{name}`") for name in others]
        return rows.groupBy(*key).agg(F.min("seq").alias("seq"), *firsts)

    key = DEDUPE_KEY if in_order else (*PAIR_KEY, "side")
    collapse = collapse_in_order if in_order else collapse_by_key
    return collapse(
        with_arrival_order(aligned), key, ranked if whole_rows else aggregated
    )


def with_unit_price(offers: DataFrame) -> DataFrame:
    """Add ``price_per_gpu``."""
    return offers.withColumn("price_per_gpu", try_divide("dph_total", "num_gpus"))


def clean_offers(
    offers: DataFrame,
    counts: Sequence[int] = STANDARD_GPU_COUNTS,
    whole_rows: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Standard bundle sizes, one row per listing and minute, with ``ts`` and ``price_per_gpu``."""
    aligned = align_snapshots(filter_standard_configs(offers, counts))
    return with_unit_price(dedupe_offers(aligned, whole_rows, in_order))
