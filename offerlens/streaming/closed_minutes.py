"""Per-minute live tables with a flag for minutes that are still open.

Files arrive out of order, so a watermark would drop rows whenever a backlog spans more than one
micro-batch. These tables keep a log instead, and include every row regardless of lateness.
``is_open`` flags the minutes that are recent enough for more rows to be expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from offerlens.functions.times import MINUTE
from offerlens.operators.cleaning import (
    align_snapshots,
    dedupe_offers,
    filter_standard_configs,
)
from offerlens.schema import LISTING_KEY
from offerlens.streaming.series import LiveSeries

ALLOWED_DELAY_MINUTES = 10


class LiveFirstArrivals(LiveSeries):
    """The offer id and price that arrived first for each standard listing and minute."""

    key = (*LISTING_KEY, "ts")
    series_schema = (
        "side string, ts timestamp, machine_id bigint, num_gpus int, seq bigint, id bigint, "
        "dph_total double"
    )
    log_schema = f"{series_schema}, day date"

    def sightings(self, batch: DataFrame) -> DataFrame:
        return align_snapshots(filter_standard_configs(batch))

    def points(self, timestamps: DataFrame) -> DataFrame:
        return dedupe_offers(self.logged_at(timestamps))


def flag_open_minutes(
    table: LiveSeries, delay_minutes: int = ALLOWED_DELAY_MINUTES
) -> DataFrame:
    """Read the table, setting ``is_open`` within ``delay_minutes`` of its latest event time."""
    last_day_log = table.log.read(sorted(table.log.partitions())[-1:])
    max_event_time = last_day_log.agg(F.max(unix_seconds("ts"))).first()[0] or 0
    is_open = unix_seconds("ts") + delay_minutes * MINUTE >= max_event_time
    return table.read().withColumn("is_open", is_open)
