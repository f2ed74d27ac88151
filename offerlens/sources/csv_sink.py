"""CSV sink for offers, partitioned as ``side=.../day=...`` with one header per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, schema_of_variant, when

from offerlens.functions.csv_text import quote
from offerlens.functions.decimals import format_fixed, format_plain
from offerlens.functions.times import format_instant, utc_day
from offerlens.primitives.dealing import range_partition_by_size
from offerlens.schema import CSV_COLUMNS, CSV_HEADER, OFFER_FIELDS, Field
from offerlens.sources import folders
from offerlens.sources.tables import replace_nan_with_null

PARTITION_COLUMNS = ("side", "day")

# Override Spark's defaults: escape quotes by doubling them, write empty strings as empty fields
# and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _variant_text(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike(r"\A(?:DOUBLE|DECIMAL)")
    return when(is_number, format_plain(value.try_cast("double"))).otherwise(
        value.cast("string")
    )


def format_csv_columns(offers: DataFrame, as_sent: Column | None = None) -> DataFrame:
    """Format the CSV columns of typed offers as strings.

    ``as_sent`` is a struct of raw values to fall back on where a typed value is null.
    """

    def format_field(field: Field) -> Column:
        value = col(field.name)
        if field.decimals:
            formatted = format_fixed(value, field.decimals)
        else:
            formatted = (
                format_plain(value) if field.type == "double" else value.cast("string")
            )
        if as_sent is None:
            return formatted
        return coalesce(formatted, _variant_text(as_sent[field.name]))

    fields = {field.name: format_field(field) for field in OFFER_FIELDS}
    return offers.withColumns({"timestamp": format_instant("timestamp"), **fields})


def write_text(
    df: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str],
    order: Sequence[str],
) -> None:
    """Write the CSV columns, sorting each file by ``order``. Empty input produces no files."""
    sorted_df = df.sortWithinPartitions(*partition_by, *order).selectExpr(
        *CSV_COLUMNS, *partition_by
    )
    writer = (
        sorted_df.write.partitionBy(*partition_by).mode(mode).options(**CSV_OPTIONS)
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.option("partitionOverwriteMode", "dynamic").csv(path)


def write_offer_csv(
    offers: DataFrame,
    path: str,
    mode: str = "append",
    order: Sequence[str] = ("timestamp", "id"),
    distinct: bool = False,
) -> None:
    """Append offers to their side and day partitions, or replace those in ``overwrite`` mode.

    A large partition is split into several files, with ``order`` preserved across them. Set
    ``distinct`` to drop exact duplicate rows.
    """
    with_day = offers.withColumn("day", utc_day("timestamp"))
    formatted = format_csv_columns(
        range_partition_by_size(with_day, [*PARTITION_COLUMNS, *order], distinct)
    )
    write_text(formatted, path, mode, PARTITION_COLUMNS, order)


def _read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        ", ".join(f"{name} string" for name in (*CSV_COLUMNS, "side")) + ", day date"
    )
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true")
    side_dirs = [
        folders.literal(side_dir)
        for side_dir in folders.glob_paths(spark, path, "side=*")
    ]
    return (
        reader.option("basePath", path).csv(side_dirs) if side_dirs else reader.csv([])
    )


def read_written_offers(spark: SparkSession, path: str) -> DataFrame:
    """Read the records under ``path`` back as typed offers. Invalid numbers become null."""
    cast_exprs = [
        f"try_cast({field.name} AS {field.type}) AS {field.name}"
        for field in OFFER_FIELDS
    ]
    raw_df = _read_raw_csv(spark, path)
    return replace_nan_with_null(
        raw_df.selectExpr("side", "timestamp(timestamp) AS timestamp", *cast_exprs)
    )


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the records under ``path`` back as ``side``, ``day`` and ``line_text``."""
    line = concat_ws(",", *[quote(col(name)) for name in CSV_COLUMNS])
    return _read_raw_csv(spark, path).select(
        *PARTITION_COLUMNS, line.alias("line_text")
    )


def build_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Count the records and bytes in the written files per side and day, excluding headers."""
    data_bytes = col("_metadata.file_size") - len(f"{CSV_HEADER}\n")
    return (
        _read_raw_csv(spark, path)
        .select(*PARTITION_COLUMNS, "_metadata.file_path", data_bytes.alias("n_bytes"))
        .groupBy(*PARTITION_COLUMNS, "file_path", "n_bytes")
        .count()
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.sum("count").alias("n_lines"), F.sum("n_bytes").alias("n_bytes"))
    )
