"""Named queries for the collectors' daily CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.functions.times import format_instant
from offerlens.jobs import loading, report
from offerlens.jobs.history import CleanHistory
from offerlens.jobs.summary import DailySummary
from offerlens.jobs.sync import FileMirror
from offerlens.operators import cleaning
from offerlens.plans import inputs
from offerlens.plans.inputs import HISTORY_CTE
from offerlens.schema import DEDUPE_KEY, CSV_HEADER, OFFER_FIELDS, Field
from offerlens.session import new_scratch_path
from offerlens.sources.daily_files import (
    RECORD_RULES,
    classify_lines,
    parse_files,
    parsed_offers,
    typed_offers,
)
from offerlens.sources.tables import read_table


def _classified_sql(table: str, whole_seconds: bool = False) -> str:
    timestamp_expr = "l.fields[list_position(h.fields, 'timestamp')]"
    if whole_seconds:
        timestamp_expr = rf"regexp_replace({timestamp_expr}, '(:\d\d)Z$', '\1.000Z')"
    return rf"""
WITH split AS (
    SELECT *, file_path[-8:-6] AS side,
        [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS fields
    FROM {table} WHERE file_path LIKE '%-asks.csv' OR file_path LIKE '%-bids.csv'
), stamped AS (
    SELECT l.*, h.fields AS names, h.line_text AS header,
        {timestamp_expr} AS iso_text,
        try_strptime(iso_text, '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp
    FROM split l JOIN split h ON h.file_path = l.file_path AND h.line_no = 1
)
SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty'
    WHEN line_text = header THEN 'header_repeat'
    WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'open_quote'
    WHEN len(fields) > len(names) THEN 'too_wide'
    WHEN (strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') = iso_text) IS NOT TRUE THEN 'bad_timestamp'
    WHEN len(fields) < len(names) THEN 'short' ELSE 'complete' END AS status
FROM stamped
"""


def _value_sql(field: Field) -> str:
    raw_value = f"fields[list_position(names, '{field.name}')]"
    typed_value = f"try_cast({raw_value} AS {field.type})"
    type_checks = {"string": f"{raw_value} <> ''", "double": f"isfinite({typed_value})"}
    is_valid = type_checks.get(
        field.type, rf"regexp_full_match({raw_value}, '\s*[+-]?\d+\s*')"
    )
    return f"CASE WHEN {is_valid} THEN {typed_value} END AS {field.name}"


def _loaded_sql(table: str, whole_seconds: bool = False) -> str:
    return f"""
SELECT file_path, line_no, side, timestamp::DATE AS day, timestamp,
    {", ".join(map(_value_sql, OFFER_FIELDS))}
FROM ({_classified_sql(table, whole_seconds)}) WHERE status IN ('short', 'complete')
"""


def _cleaned_sql(table: str) -> str:
    return f"""
SELECT *, date_trunc('minute', timestamp) AS ts
FROM ({_loaded_sql(table)}) WHERE num_gpus IN (1, 2, 4, 8)
QUALIFY row_number()
    OVER (PARTITION BY side, ts, machine_id, num_gpus ORDER BY file_path, line_no) = 1
"""


def _read_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def _read_mirror_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mirror_lines")


VALIDATE_DAILY_CSV_SQL = f"""
SELECT file_path, header = '{CSV_HEADER}' AS standard_header, count(*) - 1 AS n_lines,
    count(*) FILTER (status = 'empty') AS n_empty,
    count(*) FILTER (status = 'header_repeat') AS n_header_repeats,
    count(*) FILTER (status = 'open_quote') AS n_open_quote,
    count(*) FILTER (status = 'too_wide') AS n_too_wide,
    count(*) FILTER (status = 'bad_timestamp') AS n_bad_timestamp,
    count(*) FILTER (status = 'short') AS n_short,
    count(*) FILTER (status = 'complete') AS n_complete
FROM ({_classified_sql("csv_lines")}) GROUP BY ALL
"""


def validate_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by type for each daily file and quarantine malformed lines."""
    output_dir = new_scratch_path(spark, "validation")
    return loading.validate_daily_csv(_read_current_lines(spark, data_dir), output_dir)


WHOLE_RECORDS_SQL = r"""
WITH stretches AS (
    SELECT *, count_if(line_no = 2
        OR regexp_matches(line_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z'))
        OVER (PARTITION BY file_path ORDER BY line_no) AS stretch
    FROM csv_lines
), spans AS (
    SELECT file_path AS path, line_no AS opens, lead(line_no) OVER quotes AS closes
    FROM stretches WHERE len(string_split(line_text, '"')) % 2 = 0
    WINDOW quotes AS (PARTITION BY file_path, stretch ORDER BY line_no)
    QUALIFY row_number() OVER quotes % 2 = 1
)
SELECT file_path, min(line_no) AS line_no, string_agg(line_text, chr(10) ORDER BY line_no) line_text
FROM csv_lines LEFT JOIN spans ON path = file_path AND line_no BETWEEN opens AND closes
GROUP BY file_path, coalesce(opens, line_no)
"""
LOAD_DAILY_CSV_SQL = _loaded_sql(f"({WHOLE_RECORDS_SQL})", whole_seconds=True)


def load_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily files into a single typed table, regardless of their column order."""
    return loading.load_daily_csv(
        _read_current_lines(spark, data_dir), new_scratch_path(spark, "loaded")
    )


SNAPSHOT_TIME_SQL = f"""
SELECT DISTINCT side, timestamp, iso_text, timestamp::DATE AS day
FROM ({_classified_sql("csv_lines")}) WHERE status IN ('short', 'complete')
"""


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, ISO 8601 string and UTC date of each poll in the daily files."""
    offers_df = typed_offers(classify_lines(_read_current_lines(spark, data_dir)))
    polls_df = offers_df.select("side", "timestamp", "day").distinct()
    return polls_df.select(
        "side", "timestamp", format_instant("timestamp").alias("iso_text"), "day"
    )


UNION_SNAPSHOTS_SQL = f"""{HISTORY_CTE}
SELECT * EXCLUDE (ts, hour_start, day, country) FROM history
UNION ALL BY NAME SELECT * EXCLUDE (day) FROM ({LOAD_DAILY_CSV_SQL})
"""


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the observations from the history and the daily files without deduplicating."""
    parsed = parse_files(_read_current_lines(spark, data_dir), RECORD_RULES)
    file_offers_df = parsed_offers(parsed).drop("day")
    return cleaning.union_snapshots(inputs.offers(spark, data_dir), file_offers_df)


SYNC_DAILY_FILES_SQL = """
SELECT file_path, CASE WHEN count(copy.line_text) = 0 THEN 'added'
        WHEN count(source.line_text) = 0 THEN 'deleted'
        WHEN bool_and(source.line_text IS NOT DISTINCT FROM copy.line_text) THEN 'unchanged'
        ELSE 'replaced' END AS action,
    count(copy.line_text) AS n_lines_before, count(source.line_text) AS n_lines_after
FROM csv_lines source FULL JOIN mirror_lines copy USING (file_path, line_no)
WHERE file_path LIKE '%.csv' GROUP BY file_path
"""


def sync_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the analyst's mirror of the daily files and return a per-file change summary."""
    mirror = FileMirror(spark, new_scratch_path(spark, "copy"))
    mirror.seed(_read_mirror_lines(spark, data_dir))
    return mirror.sync(_read_current_lines(spark, data_dir))


MERGE_FILES_INTO_HISTORY_SQL = f"""{HISTORY_CTE}
SELECT side, ts, machine_id, num_gpus, id, dph_total, source FROM (
    SELECT *, 'history' AS source FROM clean
    UNION ALL BY NAME SELECT *, 'file' AS source FROM ({_cleaned_sql("csv_lines")})
)
QUALIFY row_number() OVER (PARTITION BY side, ts, machine_id, num_gpus ORDER BY source DESC) = 1
"""


def merge_files_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily files into the stored clean history, deduplicating overlapping records."""
    history = CleanHistory(spark, new_scratch_path(spark, "history"))
    history.rebuild(inputs.offers(spark, data_dir))
    history.merge_files(_read_current_lines(spark, data_dir))
    return history.read().select(*DEDUPE_KEY, "id", "dph_total", "source")


REFRESH_DAILY_SUMMARY_SQL = f"""
SELECT side, day, count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_after,
    median(dph_total) FILTER (NOT is_new) AS median_before,
    median(dph_total) FILTER (is_new) AS median_after
FROM (
    SELECT *, false AS is_new FROM ({_cleaned_sql("mirror_lines")})
    UNION ALL SELECT *, true AS is_new FROM ({_cleaned_sql("csv_lines")})
)
WHERE num_gpus = 1 GROUP BY ALL
"""


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily summary after a sync and return each day's old and new values."""
    summary = DailySummary(spark, new_scratch_path(spark, "summary"))
    summary.update(_read_mirror_lines(spark, data_dir))
    return summary.refresh(_read_current_lines(spark, data_dir))


ANALYZE_MARKET_SQL = f"""
WITH single AS (FROM ({_cleaned_sql("csv_lines")}) WHERE num_gpus = 1)
SELECT min(a.ts) AS first_ts, max(a.ts) AS last_ts, count(DISTINCT a.ts) AS n_snapshots,
    count(*) AS n_pairs, median(a.dph_total - b.dph_total) AS median_spread,
    avg(a.dph_total - b.dph_total) AS mean_spread,
    (SELECT median(dph_total) FROM single WHERE side = 'ask') AS ask_median,
    (SELECT median(dph_total) FROM single WHERE side = 'bid') AS bid_median
FROM single a JOIN single b ON a.ts = b.ts AND a.machine_id IS NOT DISTINCT FROM b.machine_id
WHERE a.side = 'ask' AND b.side = 'bid'
"""


def analyze_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full market report from the daily files and return its summary."""
    return report.analyze_market(
        _read_current_lines(spark, data_dir), new_scratch_path(spark, "report")
    )
