"""Hadoop FileSystem helpers that work with any storage Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of ``path`` below the root of its file system."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, for libraries unaware of Spark's default file system."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that readers do not treat them as wildcards."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, base_path: str, pattern: str) -> list[str]:
    """List the paths under ``base_path`` that match a glob pattern."""
    fs, hadoop_path = _locate(spark, f"{literal(base_path)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a directory under ``parent`` and delete it on exit, unless the block raises."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
