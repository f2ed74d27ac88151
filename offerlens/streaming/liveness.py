"""Liveness alerts for a collector that has stopped delivering data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from offerlens.functions.times import utc_day
from offerlens.jobs.timelines import get_partitions_since
from offerlens.operators.cleaning import align_snapshots, with_day
from offerlens.operators.feed import ALERT_AFTER_MINUTES, liveness_alerts, minute_health
from offerlens.sources.responses import get_response_outcomes
from offerlens.sources.stored_table import StoredTable
from offerlens.streaming.live_table import LiveTable

OUTCOMES_SCHEMA = "ts timestamp, side string, failure string, day date"
ALERTS_SCHEMA = (
    "last_ok_ts timestamp, recovered_ts timestamp, silent_minutes bigint, day date"
)


class LivenessAlerts(LiveTable):
    """Raises an alert on an outage, resolves it on recovery, and retracts it if late responses
    show that there was no outage."""

    def __init__(
        self, spark: SparkSession, folder: str, after_minutes: int = ALERT_AFTER_MINUTES
    ):
        super().__init__(spark, folder)
        self.after_minutes = after_minutes
        self.log = StoredTable(spark, f"{folder}/log", OUTCOMES_SCHEMA, ["day"])
        self.alerts = StoredTable(spark, f"{folder}/alerts", ALERTS_SCHEMA, ["day"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        cutoff_day = batch.agg(utc_day(F.min("timestamp"))).first()[0]
        if cutoff_day is None:
            return
        outcomes = align_snapshots(
            get_response_outcomes(batch.dropna(subset="timestamp"))
        )
        failure_flag = when(col("failure").isNotNull(), "failed").alias("failure")
        self.log.append(
            with_day(outcomes.select("ts", "side", failure_flag).distinct(), "ts")
        )

        # Look back to the last healthy minute: its alert is the only earlier one that can change.
        partitions = get_partitions_since(self.log, cutoff_day)
        for day in sorted(self.log.partitions() - partitions, reverse=True):
            partitions.add(day)
            if not minute_health(self.log.read([day])).filter("all_ok").isEmpty():
                break
        alerts = liveness_alerts(
            minute_health(self.log.read(partitions)), self.after_minutes
        )
        self.alerts.rewrite(partitions, lambda _: with_day(alerts, "last_ok_ts"))

    def read(self) -> DataFrame:
        return self.alerts.read().drop("day")
