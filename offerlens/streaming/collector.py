"""Exactly-once ingestion of raw responses into daily offer tables or daily CSV files."""

from __future__ import annotations

import logging
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from offerlens.operators.cleaning import conform_offers, with_day
from offerlens.schema import DAILY_OFFERS_SCHEMA
from offerlens.session import cached
from offerlens.sources import csv_sink
from offerlens.sources.responses import (
    parse_responses,
    get_response_outcomes,
    parse_responses_as_text,
    stream_responses,
    dedupe_responses,
)
from offerlens.sources.stored_table import StoredTable
from offerlens.streaming.live_table import POLL_INTERVAL, LiveTable

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "response_id bigint, side string, timestamp timestamp, n_offers bigint, failure string, "
    "batch bigint, day date"
)
# Partition by batch within each day, so that a retried batch overwrites its earlier output.
PARTITION_COLUMNS = ("side", "day", "batch")
COLLECTED_OFFERS_SCHEMA = f"{DAILY_OFFERS_SCHEMA}, batch bigint"


class Collector(LiveTable):
    """Stores the offers from responses that no earlier batch has processed.

    A ledger table records every response's outcome. It is used to report failures and to
    deduplicate redelivered responses, no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = StoredTable(spark, f"{folder}/responses", LEDGER_SCHEMA, ["day"])
        self.offers_folder = f"{folder}/offers"

    @abstractmethod
    def store(self, responses: DataFrame, batch_id: int) -> None:
        """Write the offers from a batch's new responses."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self.ledger.partitions_of(with_day(batch))
        processed = self.ledger.read(partitions).filter(col("batch") < batch_id)
        with cached(
            dedupe_responses(batch).join(processed, "response_id", "left_anti")
        ) as new_responses:
            self.store(new_responses, batch_id)
            outcomes = with_day(get_response_outcomes(new_responses))
            self.ledger.append(
                outcomes.withColumn("batch", lit(batch_id).cast("bigint"))
            )
        is_failed = (col("batch") == batch_id) & col("failure").isNotNull()
        if (
            n_failed := self.ledger.read(partitions)
            .filter(is_failed)
            .distinct()
            .count()
        ):
            log.warning(
                "Batch %d: %d responses failed; see %s", batch_id, n_failed, self.folder
            )

    def failures(self) -> DataFrame:
        """Return the failed responses, with the reason in ``failure``."""
        failed = self.ledger.read().filter(col("failure").isNotNull())
        return failed.select("response_id", "side", "timestamp", "failure").distinct()


class TableCollector(Collector):
    """Writes offers to a typed Parquet table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.offers = StoredTable(
            spark, self.offers_folder, COLLECTED_OFFERS_SCHEMA, PARTITION_COLUMNS
        )

    def store(self, responses: DataFrame, batch_id: int) -> None:
        offers = with_day(conform_offers(parse_responses(responses)))
        self.offers.overwrite(offers.withColumn("batch", lit(batch_id)))

    def read(self) -> DataFrame:
        return self.offers.read().drop("batch")


class CsvCollector(Collector):
    """Writes offers to daily CSV files."""

    def store(self, responses: DataFrame, batch_id: int) -> None:
        formatted_offers = parse_responses_as_text(responses).withColumn(
            "batch", lit(batch_id)
        )
        csv_sink.write_text(
            formatted_offers.hint("rebalance", "side", "day"),
            self.offers_folder,
            mode="overwrite",
            partition_by=PARTITION_COLUMNS,
            order=("timestamp", "response_id", "position"),
        )

    def read(self) -> DataFrame:
        return csv_sink.read_written_lines(self.spark, self.offers_folder)


def collect_daily_csv(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Append offers received since the last run to the daily CSV files; return all their lines."""
    return CsvCollector(spark, output_dir).catch_up(
        stream_responses(spark, landing_dir)
    )


def stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that ingests new responses into the daily offer table."""
    return TableCollector(spark, output_dir).start(
        stream_responses(spark, landing_dir), interval
    )
