"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, concat_ws, lit, md5, unhex

from offerlens.llm.arrays import SLICE_BYTES, text_slices
from offerlens.session import new_scratch_path, get_checkpoint_dir
from offerlens.sources import folders

Store = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Small row groups limit writer memory and let the next pass split the files evenly.
    "parquet.block.size": str(16 * 1024 * 1024),
}


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config for jobs that run inside the ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, cleaning up the shuffle files no longer needed."""
    spark = df.sparkSession
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.options(**TABLE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(folders.literal(path))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a new table in the shared scratch directory, without cleanup."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with folders.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        yield lambda df: _write_and_read(df, f"{temp_dir}/{uuid.uuid4().hex}")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(spark: SparkSession, total: int | None, bucket_size: int) -> int:
    """Return how many ``bucket_size`` hash buckets cover ``total``, at least one per shuffle task."""
    return max(shuffle_partitions(spark), -(-(total or 0) // bucket_size))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def digest(value: Column | str) -> Column:
    """Return the 16-byte MD5 digest of a string or binary column, for use as a join key."""
    return unhex(md5(value))


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that identifies documents despite null or duplicate ids."""
    return digest(
        concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    )


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = {
        field: df[temp_col][field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the fields of ``build_struct(result)`` as columns.

    ``results`` must have two columns, a ``document_key`` and a result, and at most one row per key.
    The result is null for unmatched documents.
    """
    key = temp_column_name()
    result = temp_column_name()
    joined = docs.withColumn(key, document_key()).join(
        results.toDF(key, result), key, "left"
    )
    return with_struct_fields(joined, build_struct(col(result))).drop(key, result)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in slices of about ``slice_bytes``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    return arrow_udf(apply, return_type)
