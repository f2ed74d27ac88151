"""Live tables for listings and machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, min_by, struct, unix_seconds

from offerlens.jobs.history import CleanHistory
from offerlens.jobs.timelines import PriceHistory, SessionHistory, get_partitions_since
from offerlens.operators.cleaning import (
    align_snapshots,
    filter_known_machines,
    filter_standard_configs,
    with_day,
)
from offerlens.operators.runs import MOVE_THRESHOLD, price_moves
from offerlens.schema import LISTING_KEY
from offerlens.session import checkpoint
from offerlens.sources.stored_table import StoredTable
from offerlens.streaming.live_table import LiveTable

LISTING_STATE_SCHEMA = (
    "side string, machine_id bigint, num_gpus int, first_ts timestamp, last_ts timestamp, "
    "seq bigint, id bigint, host_id bigint, dph_total double, day date"
)
PRICE_MOVES_SCHEMA = (
    "side string, machine_id bigint, num_gpus int, ts timestamp, prev_price double, "
    "dph_total double, change_pct double, day date"
)


class LiveCleanOffers(LiveTable):
    """Cleaned offer history. New minutes are appended; only updates rewrite a day partition."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = CleanHistory(spark, f"{folder}/clean")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.history.merge_offers(batch)

    def read(self) -> DataFrame:
        return self.history.read()


class LiveListingState(LiveTable):
    """The latest offer for each listing, and whether it is currently listed.

    Listings are partitioned by the day they were last seen. A batch rewrites only the partitions
    of the listings it changes, so long-inactive listings are not rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.listings = StoredTable(
            spark, f"{folder}/listings", LISTING_STATE_SCHEMA, ["side", "day"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def get_latest_state(df: DataFrame) -> DataFrame:
            # Take the latest minute, breaking ties by earliest arrival.
            sort_key = struct(-unix_seconds("last_ts"), "seq")
            latest = min_by(
                struct("last_ts", "seq", "id", "host_id", "dph_total"), sort_key
            )
            first_ts = F.min("first_ts").alias("first_ts")
            states = df.groupBy(*LISTING_KEY).agg(first_ts, latest.alias("latest"))
            return with_day(
                states.select(*LISTING_KEY, "first_ts", "latest.*"), "last_ts"
            )

        self.listings.recover()
        observations = align_snapshots(
            filter_standard_configs(filter_known_machines(batch))
        )
        incoming = checkpoint(
            get_latest_state(
                observations.selectExpr("*", "ts AS first_ts", "ts AS last_ts")
            )
        )
        stored = self.listings.read().join(incoming, list(LISTING_KEY), "left_semi")
        upserts = checkpoint(
            get_latest_state(stored.unionByName(incoming)).subtract(stored)
        )
        outdated_keys = upserts.select(*LISTING_KEY, lit(True).alias("outdated"))
        self.listings.replace(
            None, lambda df: df.join(outdated_keys, list(LISTING_KEY), "left"), upserts
        )

    def read(self) -> DataFrame:
        listings = self.listings.read().drop("seq", "day")
        # Safe to broadcast: one row per side.
        latest_ts = broadcast(
            listings.groupBy("side").agg(F.max("last_ts").alias("now"))
        )
        is_listed = col("last_ts") == col("now")
        return (
            listings.join(latest_ts, "side")
            .withColumn("is_listed", is_listed)
            .drop("now")
        )


class _PositivePriceVersions(PriceHistory):
    """History of positive prices only, since a percentage change from zero is undefined."""

    def pieces(self, log: DataFrame) -> DataFrame:
        return super().pieces(log).filter(col("dph_total") > 0)


class LivePriceMoves(LiveTable):
    """Price moves exceeding ``threshold``. Late data may insert, update or retract a move."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = MOVE_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.prices = _PositivePriceVersions(spark, folder)
        self.moves = StoredTable(spark, f"{folder}/moves", PRICE_MOVES_SCHEMA, ["day"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if cutoffs := self.prices.load(batch):
            self.moves.recover()
            versions = self.prices.runs.read(
                get_partitions_since(self.prices.runs, cutoffs.first)
            )
            moves = price_moves(cutoffs.since(versions, col("end_day")), self.threshold)
            self.moves.replace(
                get_partitions_since(self.moves, cutoffs.first),
                lambda stored: cutoffs.mark(stored, col("day")),
                with_day(moves, "ts"),
            )

    def read(self) -> DataFrame:
        return self.moves.read().drop("day")


class LiveMachineSessions(LiveTable):
    """Availability sessions per machine. A late row that bridges two sessions merges them."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = SessionHistory(spark, folder)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.sessions.load(batch)

    def read(self) -> DataFrame:
        return self.sessions.read()
