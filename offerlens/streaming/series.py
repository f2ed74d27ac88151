"""Live time series. Exact percentiles and distinct counts cannot be updated incrementally, so each
batch appends its rows to a log and recomputes only the affected points."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    timestamp_seconds,
    unix_seconds,
    when,
)

from offerlens.functions.labels import country
from offerlens.functions.times import HOUR, MINUTE, floor_time
from offerlens.jobs.timelines import OBSERVATIONS_SCHEMA
from offerlens.operators.cleaning import (
    align_snapshots,
    dedupe_offers,
    filter_known_machines,
    filter_by_gpu_count,
    with_day,
)
from offerlens.operators.matching import matched_pairs
from offerlens.operators.pricing import PRICE_PERCENTS, price_bands
from offerlens.operators.spreads import SPREAD_PERCENTS, spread_bands
from offerlens.primitives.joins import broadcast_if_small
from offerlens.session import cached
from offerlens.sources.stored_table import StoredTable
from offerlens.streaming.live_table import LiveTable

QUARTER_HOUR = 15 * MINUTE


class LiveSeries(LiveTable):
    """A time series backed by an observation log from which any point can be recomputed."""

    log_schema = OBSERVATIONS_SCHEMA
    series_schema: str
    # The last key column is the point's timestamp.
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = StoredTable(spark, f"{folder}/log", self.log_schema, ["day"])
        table_schema = f"{self.series_schema}, day date"
        self.series = StoredTable(spark, f"{folder}/series", table_schema, ["day"])

    def sightings(self, batch: DataFrame) -> DataFrame:
        """Extract the observations to log from a batch, with their event time in ``ts``."""
        return align_snapshots(filter_by_gpu_count(batch))

    @abstractmethod
    def points(self, timestamps: DataFrame) -> DataFrame:
        """Recompute from the log the points affected by observations at ``timestamps``."""

    def logged_at(self, timestamps: DataFrame) -> DataFrame:
        """Read the log rows at ``timestamps``, using partition pruning and file skipping."""
        return self.log.read_around(with_day(timestamps, "ts"), "ts").join(
            timestamps, "ts", "left_semi"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            with_day(self.sightings(batch), "ts").select(*self.log.columns)
        ) as observations:
            self.log.append(observations)
            timestamps = broadcast_if_small(observations.select("ts").distinct())
        self.series.upsert(with_day(self.points(timestamps), self.key[-1]), self.key)

    def read(self) -> DataFrame:
        return self.series.read().drop("day")


class LivePriceBands(LiveSeries):
    """1-GPU offer counts and price percentiles per side and minute."""

    key = ("side", "ts")
    series_schema = "side string, ts timestamp, n_offers bigint, " + ", ".join(
        f"p{percentile} double" for percentile in PRICE_PERCENTS
    )

    def points(self, timestamps: DataFrame) -> DataFrame:
        return price_bands(dedupe_offers(self.logged_at(timestamps)))


class LiveSpreadBands(LiveSeries):
    """Spread percentiles per minute. The two sides of a pair may arrive arbitrarily far apart."""

    key = ("ts",)
    series_schema = "ts timestamp, n_pairs bigint, " + ", ".join(
        f"p{percentile} double" for percentile in SPREAD_PERCENTS
    )

    def points(self, timestamps: DataFrame) -> DataFrame:
        return spread_bands(matched_pairs(self.logged_at(timestamps)))


def _explode_quarter_hours(direction: int) -> Column:
    """Explode ``ts`` into itself and the three quarter hours after (1) or before (-1) it."""
    epoch_seconds = unix_seconds("ts")
    offsets = range(0, direction * HOUR, direction * QUARTER_HOUR)
    return explode(
        array(*[timestamp_seconds(epoch_seconds + offset) for offset in offsets])
    )


class LiveSlidingSupply(LiveSeries):
    """Machine count and minimum price for 1-GPU offers, in 1-hour windows sliding by 15 minutes."""

    key = ("side", "country", "period_start")
    log_schema = "side string, country string, ts timestamp, machine_id bigint, min_price double, day date"
    series_schema = "side string, country string, period_start timestamp, n_machines bigint, min_price double"

    def sightings(self, batch: DataFrame) -> DataFrame:
        price = col("dph_total")
        return (
            filter_by_gpu_count(filter_known_machines(batch))
            .groupBy(
                "side",
                country("geolocation").alias("country"),
                floor_time("timestamp", QUARTER_HOUR).alias("ts"),
                "machine_id",
            )
            .agg(F.min(when(price > 0, price)).alias("min_price"))
        )

    def points(self, timestamps: DataFrame) -> DataFrame:
        window_starts = timestamps.select(
            _explode_quarter_hours(-1).alias("ts")
        ).distinct()
        return (
            self.logged_at(
                window_starts.select(_explode_quarter_hours(1).alias("ts")).distinct()
            )
            .withColumn("ts", _explode_quarter_hours(-1))
            .join(window_starts, "ts", "left_semi")
            .groupBy("side", "country", col("ts").alias("period_start"))
            .agg(
                count_distinct("machine_id").alias("n_machines"),
                F.min("min_price").alias("min_price"),
            )
        )
