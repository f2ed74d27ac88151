"""Read the collectors' daily CSV files as numbered lines and parse them into typed offers.

A ``lines`` DataFrame has ``file_path``, ``line_no`` (1-based) and ``line_text``. Each line is parsed
independently against its file's header, so a large file can be read in parallel. Only the few
rejected lines are examined together, in case they belong to a multiline record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
    xxhash64,
)

from offerlens.functions.binding import let
from offerlens.functions.csv_text import (
    has_open_quote,
    read_field,
    split_fields,
    unquote,
)
from offerlens.functions.times import (
    ISO_MILLISECONDS,
    ISO_SECONDS_OR_MILLISECONDS,
    parse_instant,
    utc_day,
)
from offerlens.primitives.joins import broadcast_if_small, null_safe_join
from offerlens.primitives.running import assign_run_ids
from offerlens.schema import (
    CSV_COLUMNS,
    CSV_HEADER,
    LINE_KEY,
    OFFER_COLUMNS,
    OFFER_FIELDS,
)
from offerlens.session import checkpoint
from offerlens.sources import csv_sink, folders

# An offer file is named like 2026-06-15-asks.csv, or is a part file written by this library.
FLAT_FILE_PATTERN = r"-(ask|bid)s\.csv\z"
PART_FILE_PATTERN = r"(?:\A|/)side=(ask|bid)/day=[^/]+/(?:batch=\d+/)?part-[^/]+\.csv\z"

# Rejection reasons in the order they are checked, mapped to their count column names.
REJECTED_STATUSES = {
    "empty": "n_empty",
    "header_repeat": "n_header_repeats",
    "open_quote": "n_open_quote",
    "too_wide": "n_too_wide",
    "bad_timestamp": "n_bad_timestamp",
}
ACCEPTED_STATUSES = {"short": "n_short", "complete": "n_complete"}
MALFORMED_STATUSES = ("open_quote", "too_wide", "bad_timestamp")


@dataclass(frozen=True)
class ParseRules:
    """Options that relax the default format: daily files, one offer per line, millisecond times."""

    line_breaks: bool = False
    whole_seconds: bool = False
    part_files: bool = False


LINE_RULES = ParseRules()
RECORD_RULES = ParseRules(line_breaks=True, whole_seconds=True)
FOLDER_RULES = ParseRules(line_breaks=True, whole_seconds=True, part_files=True)


def read_lines(spark: SparkSession, path: str, file_glob: str = "*.csv") -> DataFrame:
    """Read numbered lines from files under ``path`` matching ``file_glob``, with relative paths.

    Lines are numbered within each file block, then offset by the line count of the preceding
    blocks. The text is checkpointed first because a second read could produce different blocks:
    Spark sizes them by the available executors, and the files may still be growing.
    """
    block_key = ["uri", "block_start"]
    files = spark.read.text(
        folders.literal(path), recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    raw_lines = checkpoint(
        files.select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line_text"),
        )
    )
    root_pattern = rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{folders.depth(spark, path)}}}/"
    relative_path = replace(
        regexp_replace("uri", root_pattern, ""), lit("+"), lit("%2B")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("uri").orderBy("block_start")
    )
    block_offsets = (
        raw_lines.groupBy(*block_key)
        .agg(count("*").alias("n_lines"), F.max("row_id").alias("last_row_id"))
        .select(
            *block_key,
            url_decode(relative_path).alias("file_path"),
            (cumulative_lines - col("last_row_id")).alias("shift"),
        )
    )
    return raw_lines.join(broadcast_if_small(block_offsets), block_key).select(
        "file_path", (col("row_id") + col("shift")).alias("line_no"), "line_text"
    )


def file_side(rules: ParseRules = LINE_RULES) -> Column:
    """Extract the side from ``file_path``, or null if it is not an offer file."""
    flat, part = (
        regexp_extract("file_path", pattern, 1)
        for pattern in (FLAT_FILE_PATTERN, PART_FILE_PATTERN)
    )
    return when(flat != "", flat).when(lit(rules.part_files) & (part != ""), part)


def file_day() -> Column:
    """Extract the date from ``file_path``, or ``undated`` if it has none.

    The date is in local time, so use it only to organise files.
    """
    date = regexp_extract("file_path", r"(?s).*(\d{4}-\d\d-\d\d)", 1)
    return when(date != "", date).otherwise("undated")


def _field(name: str) -> Column:
    return expr(f"get(fields, positions.{name})")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split the lines of all offer files into ``fields`` and assign each line a ``status``.

    The status is ``header`` for line 1, and otherwise a key of ``REJECTED_STATUSES`` or
    ``ACCEPTED_STATUSES``.
    """
    return _classify(lines, _parse_headers(lines, LINE_RULES, None), LINE_RULES)


def parse_files(
    lines: DataFrame,
    rules: ParseRules = LINE_RULES,
    columns: Sequence[str] = OFFER_COLUMNS,
    files: DataFrame | None = None,
) -> DataFrame:
    """Parse all offer files, or only ``files``, and checkpoint the result for reuse.

    Returns one row per record, with its file, first line number, side and ``status``. Accepted
    records have their day, timestamp and offer ``columns``; all others keep their ``line_text``.
    """

    def parse(records: DataFrame) -> DataFrame:
        raw_text = when(~is_accepted, col("line_text")).alias("line_text")
        classified = _classify(records, headers, rules)
        return classified.select(
            *LINE_KEY, *_offer_columns(columns), "status", raw_text
        )

    headers = _parse_headers(lines, rules, files)
    is_accepted = col("status").isin(*ACCEPTED_STATUSES)
    parsed = checkpoint(parse(lines))
    if not rules.line_breaks:
        return parsed
    is_rejected = col("status").isin(*REJECTED_STATUSES)
    records = checkpoint(_merge_multiline_records(parsed.filter(is_rejected)))
    if records.filter("n_lines > 1").isEmpty():
        return parsed
    return parsed.filter(~is_rejected).union(checkpoint(parse(records)))


def _merge_multiline_records(rejected: DataFrame) -> DataFrame:
    """Merge consecutive lines, from one unbalanced quote through the next, into a single record.

    A line containing a timestamp always starts a new record, so a truncated line is never merged
    with the record after it.
    """
    text = col("line_text")
    file_window = Window.partitionBy("file_path").orderBy("line_no")
    is_consecutive = col("line_no") == lag("line_no").over(file_window) + 1
    runs = assign_run_ids(
        rejected, file_window, is_consecutive & ~text.rlike(ISO_SECONDS_OR_MILLISECONDS)
    )

    run_window = Window.partitionBy("file_path", "run")
    quote_flag = has_open_quote(text).cast("int")
    prior_quotes = F.sum(quote_flag).over(run_window.orderBy("line_no")) - quote_flag
    total_quotes = F.sum(quote_flag).over(run_window)
    flagged = runs.withColumn(
        "continues", (prior_quotes % 2 == 1) & (prior_quotes < total_quotes)
    )
    ordered_lines = sort_array(collect_list(struct("line_no", "line_text")))[
        "line_text"
    ]
    return (
        assign_run_ids(flagged, file_window, col("continues"))
        .groupBy("file_path", "run")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(ordered_lines, "\n").alias("line_text"),
            count("*").alias("n_lines"),
        )
    )


def _parse_headers(
    lines: DataFrame, rules: ParseRules, files: DataFrame | None
) -> DataFrame:
    first_lines = lines.filter((col("line_no") == 1) & file_side(rules).isNotNull())
    if files is not None:
        first_lines = first_lines.join(files, "file_path", "left_semi")
    positions = [
        f"int(array_position(names, '{name}') - 1) AS {name}" for name in CSV_COLUMNS
    ]
    column_names = transform(split_fields("line_text"), unquote)
    headers = first_lines.withColumn("names", column_names).select(
        "file_path",
        file_side(rules).alias("side"),
        col("line_text").alias("header"),
        size("names").alias("width"),
        expr(f"struct({', '.join(positions)})").alias("positions"),
    )
    return broadcast_if_small(headers)


def _classify(lines: DataFrame, headers: DataFrame, rules: ParseRules) -> DataFrame:
    pattern = ISO_SECONDS_OR_MILLISECONDS if rules.whole_seconds else ISO_MILLISECONDS
    timestamp = let(
        unquote(_field("timestamp")), lambda text: parse_instant(text, pattern)
    )
    line = col("line_text")
    status = (
        when(col("line_no") == 1, "header")
        .when(line == "", "empty")
        .when(line == col("header"), "header_repeat")
        .when(has_open_quote(line), "open_quote")
        .when(size("fields") > col("width"), "too_wide")
        .when(col("timestamp").isNull(), "bad_timestamp")
        .when(size("fields") < col("width"), "short")
        .otherwise("complete")
    )
    return (
        lines.join(headers, "file_path")
        # Wrap the split in explode so it is evaluated once, not again for each pushed-down filter.
        .withColumn("fields", explode(array(split_fields(line))))
        .withColumn("timestamp", timestamp)
        .withColumn("status", status)
    )


def _offer_columns(columns: Sequence[str]) -> list[Column | str]:
    fields = [field for field in OFFER_FIELDS if field.name in columns]
    values = [
        read_field(_field(field.name), field.type).alias(field.name) for field in fields
    ]
    return ["side", utc_day("timestamp").alias("day"), "timestamp", *values]


def typed_offers(classified: DataFrame) -> DataFrame:
    """Return each accepted line's file, line number, side, day, timestamp and offer fields."""
    accepted = classified.filter(col("status").isin(*ACCEPTED_STATUSES))
    return accepted.select(*LINE_KEY, *_offer_columns(OFFER_COLUMNS))


def parsed_offers(parsed: DataFrame) -> DataFrame:
    """Return the accepted records from the output of ``parse_files``."""
    return parsed.filter(col("status").isin(*ACCEPTED_STATUSES)).drop(
        "status", "line_text"
    )


def parsed_paths(parsed: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each file that ``parse_files`` read."""
    return parsed.filter(col("status") == "header").select("file_path")


def mark_outdated_rows(
    stored: DataFrame, parsed: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Flag rows as ``outdated`` if their file was reparsed and no offer matches on ``join_keys``."""
    files = broadcast_if_small(parsed_paths(parsed).withColumn("is_reread", lit(True)))
    offers = parsed_offers(parsed).select(*join_keys, lit(True).alias("is_current"))
    joined = null_safe_join(
        stored.join(files, "file_path", "left"), offers, join_keys, "left"
    )
    return joined.withColumn("outdated", col("is_reread") & col("is_current").isNull())


def raise_on_statuses(parsed: DataFrame, *statuses: str) -> None:
    """Raise a ``ValueError`` identifying the first record with one of ``statuses``, if any."""
    if first := parsed.filter(col("status").isin(*statuses)).orderBy(*LINE_KEY).first():
        raise ValueError(f"{first.file_path}, line {first.line_no}: {first.status}")


def with_file_order(offers: DataFrame) -> DataFrame:
    """Combine file path and line number into ``seq``, the arrival order used for cleaning."""
    return offers.withColumn("seq", struct(*LINE_KEY)).drop(*LINE_KEY)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected data lines with their rejection ``reason``."""
    rejected = classified.filter(col("status").isin(*REJECTED_STATUSES))
    return rejected.select(*LINE_KEY, "line_text", col("status").alias("reason"))


def build_validation_report(classified: DataFrame) -> DataFrame:
    """Report each offer file's line counts by status and whether it has the standard header."""
    status = col("status")
    is_standard_header = (status == "header") & (col("line_text") == CSV_HEADER)
    return classified.groupBy("file_path").agg(
        bool_or(is_standard_header).alias("standard_header"),
        count_if(status != "header").alias("n_lines"),
        *[
            count_if(status == value).alias(name)
            for value, name in (REJECTED_STATUSES | ACCEPTED_STATUSES).items()
        ],
    )


def file_digests(lines: DataFrame) -> DataFrame:
    """Compute each file's ``n_lines`` and a 128-bit ``digest`` of its line numbers and text.

    Line hashes can be combined in any order, so files are compared without shuffling their text.
    """
    hashes = [
        F.hex(bit_xor(xxhash64(lit(salt), "line_no", "line_text"))) for salt in (1, 2)
    ]
    return lines.groupBy("file_path").agg(
        count("*").alias("n_lines"), concat_ws("-", *hashes).alias("digest")
    )


def compare_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of digests and label each file as added, deleted, replaced or unchanged."""
    old = before.selectExpr("file_path", "n_lines AS n_lines_before", "digest AS old")
    new = after.selectExpr("file_path", "n_lines AS n_lines_after", "digest AS new")
    action = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("replaced")
    )
    return (
        old.join(new, "file_path", "full")
        .select("file_path", action.alias("action"), "n_lines_before", "n_lines_after")
        .fillna(0)
    )


def read_offer_csv(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read offers under ``path`` from daily files (in any column order) and CSV sink partitions.

    A malformed record in a daily file raises an error unless ``quarantine_path`` is set, in which
    case all rejected records are appended there as Parquet.
    """
    parsed = parse_files(read_lines(spark, path, "*-{asks,bids}.csv"), RECORD_RULES)
    if quarantine_path:
        rejected_lines(parsed).write.mode("append").parquet(quarantine_path)
    else:
        raise_on_statuses(parsed, *MALFORMED_STATUSES)
    daily_offers = parsed_offers(parsed).select("side", *CSV_COLUMNS)
    return daily_offers.unionByName(csv_sink.read_written_offers(spark, path))
