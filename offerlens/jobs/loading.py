"""Validate daily files and load them into a typed table, quarantining malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.schema import DAILY_OFFERS_SCHEMA, LINE_KEY, LINES_SCHEMA
from offerlens.sources.daily_files import (
    LINE_RULES,
    RECORD_RULES,
    ParseRules,
    build_validation_report,
    file_day,
    mark_outdated_rows,
    parse_files,
    parsed_offers,
    parsed_paths,
    raise_on_statuses,
    rejected_lines,
)
from offerlens.sources.stored_table import StoredTable

FILE_DAYS_SCHEMA = "file_path string, side string, day date, file_day string"


def quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of rejected lines and their rejection reasons under ``folder``."""
    schema = f"{LINES_SCHEMA}, reason string, file_day string"
    return StoredTable(spark, f"{folder}/quarantine", schema, ["file_day"])


def loaded_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the typed offers table under ``folder``, with each row's source file and line."""
    schema = f"file_path string, line_no bigint, {DAILY_OFFERS_SCHEMA}"
    return StoredTable(spark, f"{folder}/offers", schema, ["side", "day"])


def quarantine_rejects(parsed: DataFrame, folder: str) -> None:
    """Replace the parsed files' quarantine entries with their current rejected records."""
    quarantine = quarantine_table(parsed.sparkSession, folder)
    files = parsed_paths(parsed)
    rejected = rejected_lines(parsed).withColumn("file_day", file_day())
    quarantine.rewrite(
        quarantine.partitions_of(files.withColumn("file_day", file_day())),
        lambda stored: stored.join(files, "file_path", "left_anti").unionByName(
            rejected
        ),
    )


def validate_daily_csv(
    lines: DataFrame, folder: str, rules: ParseRules = LINE_RULES
) -> DataFrame:
    """Quarantine malformed lines and return error counts by file and error type."""
    parsed = parse_files(lines, rules, columns=())
    quarantine_rejects(parsed, folder)
    return build_validation_report(parsed)


def load_daily_csv(
    lines: DataFrame,
    folder: str,
    rules: ParseRules = RECORD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Load files into the typed table and return it.

    Rows are upserted by file and line. Reloading a file inserts new lines, updates changed ones
    (such as a partially written last line) and deletes those that were removed.
    With ``strict``, a record with a bad timestamp fails the load before anything is written.
    """
    parsed = parse_files(lines, rules)
    if strict:
        raise_on_statuses(parsed, "bad_timestamp")
    quarantine_rejects(parsed, folder)
    table = loaded_table(lines.sparkSession, folder)
    _delete_stale_rows(table, parsed, folder)
    table.upsert(parsed_offers(parsed), LINE_KEY)
    return table.read()


def _delete_stale_rows(table: StoredTable, parsed: DataFrame, folder: str) -> None:
    """Delete stale rows, scanning only the partitions these files have ever written to.

    A manifest tracks them. It is updated before the table, so it stays complete if a load fails.
    """
    manifest = StoredTable(
        table.spark, f"{folder}/files", FILE_DAYS_SCHEMA, ["file_day"]
    )
    files = parsed_paths(parsed).withColumn("file_day", file_day())
    offers = parsed_offers(parsed)
    key = [*LINE_KEY, *table.partition_by]
    if manifest.partitions():
        entries = manifest.read(manifest.partitions_of(files)).join(
            files, "file_path", "left_semi"
        )
        table.replace(
            table.partitions_of(entries), lambda df: mark_outdated_rows(df, parsed, key)
        )
    new_entries = (
        offers.select("file_path", "side", "day")
        .distinct()
        .withColumn("file_day", file_day())
    )
    manifest.upsert(new_entries, manifest.columns, supersedes=None)
