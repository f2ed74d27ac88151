"""A partitioned Parquet table that jobs update a few partitions at a time.

Writes are built on Spark's append and dynamic partition overwrite, and assume a single writer.
Tables are partitioned by side and day, so partition lists stay small regardless of row count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from offerlens.primitives.joins import repartitioned_join
from offerlens.session import cached, checkpoint
from offerlens.sources import folders

# Partition column values, as strings.
Partition = tuple[str, ...]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Dynamic overwrite only replaces partitions that receive rows. To empty a partition, overwrite it
# with a single marker row that has this column set to true. Reads filter out marker rows.
EMPTY_MARKER = "_vacant"
MAX_CONCURRENT_WRITES = 8


def differs(new: Column, stored: Column) -> Column:
    """Return the default upsert condition: replace the stored row if any value changed."""
    return ~new.eqNullSafe(stored)


class StoredTable:
    """A partitioned Parquet table at ``path``. Reads as empty if it does not exist yet."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._file_schema = StructType.fromDDL(f"{schema}, {EMPTY_MARKER} boolean")
        self.columns = self._file_schema.names[:-1]

    def partitions(self) -> set[Partition]:
        """Return the partitions that exist in storage."""
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        return {
            tuple(
                segment.partition("=")[2]
                for segment in path.split("/")[-len(self.partition_by) :]
            )
            for path in folders.glob_paths(self.spark, self.path, pattern)
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        partition_values = (
            df.select(*self.partition_by).distinct().select(self._partition())
        )
        return {tuple(row[0]) for row in partition_values.collect()}

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows in any of ``partitions``."""
        return array_join(self._partition(), "/").isin(
            ["/".join(values) for values in partitions]
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the other directories."""
        if partitions is None:
            paths = [self.path] if folders.exists(self.spark, self.path) else []
        else:
            paths = [
                path
                for path in map(self._folder, partitions)
                if folders.exists(self.spark, path)
            ]
        if not paths:
            return (
                self.spark.createDataFrame([], self._file_schema)
                .limit(0)
                .drop(EMPTY_MARKER)
            )
        reader = self.spark.read.schema(self._file_schema).option("basePath", self.path)
        df = reader.parquet(*map(folders.literal, paths))
        return df.filter(col(EMPTY_MARKER).isNull()).selectExpr(*self.columns)

    def read_around(self, df: DataFrame, time: str) -> DataFrame:
        """Read the stored rows within the partitions and ``time`` range covered by ``df``."""
        micros = unix_micros(time)
        by_partition = df.groupBy(*self.partition_by)
        time_ranges = by_partition.agg(self._partition(), F.min(micros), F.max(micros))
        partition_bounds = time_ranges.drop(*self.partition_by).collect()
        if not partition_bounds:
            return self.read([])
        partitions, min_times, max_times = zip(*partition_bounds)
        bounds = [
            timestamp_micros(lit(bound)) for bound in (min(min_times), max(max_times))
        ]
        return self.read(partitions).filter(col(time).between(*bounds))

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df``. Disable ``rebalance`` if it is already distributed by table partition."""
        self.recover()
        self._write(self._laid_out(df.selectExpr(*self.columns), rebalance), "append")

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in ``df``, which must not read from this table."""
        self.recover()
        self._write(
            self._laid_out(df.selectExpr(*self.columns), rebalance), "overwrite"
        )

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows in ``partitions`` with the result of applying ``transform`` to them.

        Spark swaps partitions one by one, so a job killed mid-commit would lose the rows that a
        retry needs. The result is therefore staged first, so that ``recover`` can republish it.
        """
        self.recover()
        existing_partitions = self.partitions() & set(partitions)
        df = transform(self.read(existing_partitions))
        if not existing_partitions:
            self.overwrite(df)
            return
        with folders.temporary_folder(
            self.spark, f"{self.path}/_staging"
        ) as staging_dir:
            df.selectExpr(*self.columns).write.parquet(f"{staging_dir}/rows")
            if emptied_partitions := existing_partitions - self.partitions_of(
                self._staged(staging_dir)
            ):
                self._markers(emptied_partitions).write.mode("append").parquet(
                    f"{staging_dir}/rows"
                )
            with folders.temporary_folder(self.spark, f"{staging_dir}/publishing"):
                self._publish(staging_dir)

    def replace(
        self,
        partitions: Collection[Partition] | None,
        flag_outdated: Callable[[DataFrame], DataFrame],
        df: DataFrame | None = None,
    ) -> None:
        """Delete the rows in ``partitions`` flagged ``outdated`` and insert ``df`` in one rewrite.

        Partitions with no deletes or inserts are not rewritten.
        """
        self.recover()
        deletes = (
            flag_outdated(self.read(partitions))
            .filter("outdated")
            .select(*self.columns)
        )
        inserts = (
            deletes.limit(0) if df is None else checkpoint(df.select(*self.columns))
        )

        def apply_changes(stored: DataFrame) -> DataFrame:
            retained = flag_outdated(stored).filter("outdated IS NOT TRUE")
            return retained.select(*self.columns).union(inserts)

        if changed_partitions := self.partitions_of(deletes.union(inserts)):
            self.rewrite(changed_partitions, apply_changes)

    def replace_folders(
        self, parents: Collection[Partition], build_df: Callable[[Partition], DataFrame]
    ) -> None:
        """Replace whole parent directories (all partitions that differ only in the last column).

        Each is written by a separate job, with one file per partition of ``build_df(parent)``.
        """

        @inheritable_thread_target(self.spark)
        def stage_folder(parent: Partition) -> None:
            folder = "/".join(map("{}={}".format, self.partition_by, parent))
            df = (
                build_df(parent).selectExpr(*self.columns).drop(*self.partition_by[:-1])
            )
            df.write.parquet(f"{staging_dir}/folders/{folder}")

        self.recover()
        with folders.temporary_folder(
            self.spark, f"{self.path}/_staging"
        ) as staging_dir:
            with ThreadPoolExecutor(self._concurrent_writes()) as pool:
                list(pool.map(stage_folder, parents))
            with folders.temporary_folder(self.spark, f"{staging_dir}/publishing"):
                self._publish(staging_dir)

    def recover(self) -> None:
        """Complete any rewrite that was interrupted while publishing its staged data."""
        for marker_path in folders.glob_paths(
            self.spark, self.path, "_staging/*/publishing/*"
        ):
            staging_dir = marker_path.rsplit("/", 2)[0]
            if not folders.exists(self.spark, f"{staging_dir}/recovered"):
                self._publish(staging_dir)
                folders.touch(self.spark, f"{staging_dir}/recovered")

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        supersedes: Callable[[Column, Column], Column] | None = differs,
        time: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Insert rows with a new key, and update stored rows where ``supersedes(new, stored)``.

        ``df`` must be unique on ``key_cols``, and a key must stay in one partition. If
        ``supersedes`` is None, rows are only inserted. Only partitions with updates are rewritten;
        the others are appended to. If the key has a timestamp column, pass it as ``time`` to enable
        file skipping. ``rebalance`` works as in ``append`` and applies only to the initial load.
        """
        self.recover()
        if not self.partitions():
            self.append(df, rebalance)
            return

        def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
            return repartitioned_join(
                left, right.select(*key_cols), key_cols, n_rows, "left_anti"
            )

        def find_updates(target: DataFrame) -> DataFrame:
            target_structs = target.select(
                *key_cols, struct(*self.columns).alias("stored")
            )
            matched = repartitioned_join(df, target_structs, key_cols, n_rows)
            return matched.filter(
                supersedes(struct(*self.columns), col("stored"))
            ).drop("stored")

        def merge(target: DataFrame) -> DataFrame:
            retained = anti_join(target, find_updates(target))
            upserts = anti_join(df.filter(self.within(changed_partitions)), retained)
            return retained.unionByName(upserts.selectExpr(*self.columns))

        with cached(df):
            stored = (
                self.read_around(df, time)
                if time
                else self.read(self.partitions_of(df))
            )
            n_rows = df.count() + stored.count()
            changed_partitions = (
                self.partitions_of(find_updates(stored)) if supersedes else set()
            )
            self.append(anti_join(df.filter(~self.within(changed_partitions)), stored))
            if changed_partitions:
                self.rewrite(changed_partitions, merge)

    def _partition(self) -> Column:
        exprs = [
            f"coalesce(string({name}), '{NULL_PARTITION}')"
            for name in self.partition_by
        ]
        return array(*map(expr, exprs))

    def _folder(self, partition: Partition) -> str:
        return "/".join([self.path, *map("{}={}".format, self.partition_by, partition)])

    def _laid_out(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        # Rebalancing splits a large partition across tasks and writes a small one as a single file.
        return df.hint("rebalance", *self.partition_by) if rebalance else df

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.partitionBy(*self.partition_by)
        writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _concurrent_writes(self) -> int:
        return max(MAX_CONCURRENT_WRITES, self.spark.sparkContext.defaultParallelism)

    def _publish(self, staging_dir: str) -> None:
        if folders.exists(self.spark, f"{staging_dir}/rows"):
            self._write(self._laid_out(self._staged(staging_dir)), "overwrite")
            return
        *parent_cols, leaf_col = self.partition_by
        pattern = "/".join([*(f"{name}=*" for name in parent_cols), "part-*"])
        files = folders.glob_paths(self.spark, f"{staging_dir}/folders", pattern)
        file_counts = Counter(
            "/".join(path.split("/")[-len(parent_cols) - 1 : -1]) for path in files
        )

        @inheritable_thread_target(self.spark)
        def publish_folder(folder: str) -> None:
            reader = self.spark.read.schema(self._file_schema)
            df = reader.parquet(folders.literal(f"{staging_dir}/folders/{folder}"))
            writer = (
                df.drop(*parent_cols, EMPTY_MARKER)
                .coalesce(file_counts[folder])
                .write.partitionBy(leaf_col)
            )
            writer.option("partitionOverwriteMode", "static")
            writer.mode("overwrite").parquet(f"{self.path}/{folder}")

        with ThreadPoolExecutor(self._concurrent_writes()) as pool:
            list(pool.map(publish_folder, file_counts))

    def _staged(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self._file_schema).parquet(
            folders.literal(f"{staging_dir}/rows")
        )

    def _markers(self, partitions: Collection[Partition]) -> DataFrame:
        values_df = self.spark.range(1).select(
            explode(lit([*map(list, partitions)])).alias("of")
        )
        partition_cols = [
            col("of")[index].cast(self._file_schema[name].dataType).alias(name)
            for index, name in enumerate(self.partition_by)
        ]
        return values_df.select(*partition_cols, lit(True).alias(EMPTY_MARKER))
