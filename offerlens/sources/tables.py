"""Read the Parquet tables in a data directory with explicit schemas, converting NaN to null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens import schema

TABLE_SCHEMAS = {
    "offers": schema.OFFERS_SCHEMA,
    "market_offers": schema.MARKET_OFFERS_SCHEMA,
    "api_responses": schema.RESPONSES_SCHEMA,
    "csv_lines": schema.LINES_SCHEMA,
    "mirror_lines": schema.LINES_SCHEMA,
    "saved_searches": schema.SAVED_SEARCHES_SCHEMA,
    "offer_archive": schema.OFFERS_SCHEMA,
    "host_logs": schema.HOST_LOGS_SCHEMA,
}

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
MAX_BYTES_PER_BATCH = 64 * 1024**3


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column. The operators expect NaN-free input."""
    return df.selectExpr(
        *[
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        ]
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as stored, allowing predicate pushdown on doubles."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a directory), converting NaN to null."""
    return replace_nan_with_null(read_raw_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing and newly arriving files, converting NaN to null."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return replace_nan_with_null(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))
