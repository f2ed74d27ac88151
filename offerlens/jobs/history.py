"""Cleaned offer history table, partitioned by side and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from offerlens.operators.cleaning import clean_offers, with_day
from offerlens.schema import DEDUPE_KEY, DAILY_OFFERS_SCHEMA, LINE_KEY, LISTING_KEY
from offerlens.sources.daily_files import (
    LINE_RULES,
    ParseRules,
    with_file_order,
    mark_outdated_rows,
    parse_files,
    parsed_offers,
)
from offerlens.sources.stored_table import StoredTable, differs

CLEAN_HISTORY_SCHEMA = (
    f"{DAILY_OFFERS_SCHEMA}, seq bigint, ts timestamp, price_per_gpu double, source string, "
    "file_path string, line_no bigint"
)
# Sequence number for file rows, so they sort after every history row in arrival order.
MAX_SEQ = 2**63 - 1


def _prepare_history_rows(offers: DataFrame) -> DataFrame:
    return with_day(clean_offers(offers, whole_rows=True, in_order=True)).selectExpr(
        "*",
        "'history' AS source",
        "string(NULL) AS file_path",
        "bigint(NULL) AS line_no",
    )


def _prepare_file_rows(offers: DataFrame) -> DataFrame:
    deduped = clean_offers(with_file_order(offers), whole_rows=True).select(
        "*", "seq.*"
    )
    return deduped.withColumns({"source": lit("file"), "seq": lit(MAX_SEQ)})


def _arrived_earlier(new: Column, stored: Column) -> Column:
    return new.seq < stored.seq


def _is_earlier_or_corrected(new: Column, stored: Column) -> Column:
    new_position, stored_position = (
        struct(row.file_path, row.line_no) for row in (new, stored)
    )
    return (
        (stored.source == "file")
        & (new_position <= stored_position)
        & differs(new, stored)
    )


class CleanHistory:
    """Deduplicated offer history: one row per listing and minute, with all offer fields."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, folder, CLEAN_HISTORY_SCHEMA, ["side", "day"])

    def read(self) -> DataFrame:
        """Return all rows, with their origin (``history`` or ``file``) in the ``source`` column."""
        return self.table.read().drop(*LINE_KEY)

    def rebuild(self, offers: DataFrame) -> None:
        """Clean ``offers`` and overwrite the partitions they cover."""
        self.table.overwrite(_prepare_history_rows(offers), rebalance=False)

    def merge_offers(self, offers: DataFrame) -> None:
        """Upsert observations, keeping the earliest arrival for each key."""
        updates = _prepare_history_rows(offers)
        self.table.upsert(
            updates, DEDUPE_KEY, _arrived_earlier, time="ts", rebalance=False
        )

    def merge_files(self, lines: DataFrame, rules: ParseRules = LINE_RULES) -> None:
        """Backfill from daily files without overwriting rows whose source is ``history``.

        A file row is superseded by one from an earlier file or line, and is updated or deleted
        when its source line changes or is removed, so the result is independent of load order.
        """
        parsed = parse_files(lines, rules)
        offers = parsed_offers(parsed)
        key = [*LINE_KEY, *LISTING_KEY, "timestamp"]
        partitions = self.table.partitions_of(offers)
        self.table.replace(
            partitions, lambda stored: mark_outdated_rows(stored, parsed, key)
        )
        self.table.upsert(
            _prepare_file_rows(offers), DEDUPE_KEY, _is_earlier_or_corrected, time="ts"
        )
