"""Partitioned Parquet tables that are updated by overwriting whole partitions.

A table supports one writer at a time. Spark commits new partitions only after every task has
succeeded, so executor loss never corrupts a table. The commit isn't atomic across partitions, so
every job either repeats its write or verifies what was written.
"""

import hashlib
import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, spark_partition_id, xxhash64

from tarnhouse.operators.rows import create_local_df
from tarnhouse.operators.sizing import get_shuffle_settings
from tarnhouse.schemas import Schema, to_ddl
from tarnhouse.session import SMALL_SPLITS, preferring, run_concurrently
from tarnhouse.storage import files
from tarnhouse.storage.scratch import materialized

# Merges changes into existing rows. Must be idempotent.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_CODEC = "snappy"

# Minimum number of a partition's rows in one task to justify a separate file.
MIN_ROWS_PER_FILE = 5000

# Every file has a fixed overhead, so don't coalesce write tasks just because they hold few bytes.
_WRITE_SETTINGS = SMALL_SPLITS | {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}


def overwrite_partition_dir(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a single partition directory with ``df``."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, "overwrite", list(partition_by), _CODEC)


@dataclass(frozen=True)
class Table:
    """A directory of plain Snappy Parquet files. ``schema`` includes the ``partition_by`` columns.

    Partition values in arguments and results refer to the first partition column, which has low
    cardinality (typically a calendar period). Set ``gather=False`` to skip the rebalance shuffle
    when there are few partitions or the rows are already clustered by partition.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: tuple[str, ...]
    gather: bool = True

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current rows, if any. Given ``partitions``, list and read only their files."""
        if partitions is None:
            paths = [] if self._is_new() else [self.path]
        else:
            existing_partitions = set(self.stored_partitions()).intersection(
                map(str, partitions)
            )
            paths = [self.folder_of(value) for value in sorted(existing_partitions)]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.schema)

    def live(self) -> DataFrame:
        """Return a view, without partition columns, that reflects this session's later writes."""
        if self.spark.catalog.tableExists(self._view):
            self.spark.catalog.refreshTable(self._view)
        else:
            reader = self.spark.read.schema(
                to_ddl(self._columns_below(len(self.partition_by)))
            )
            table_uri = files.make_folder(self.spark, self.path)
            df = reader.parquet(table_uri, recursiveFileLookup=True)
            df.createOrReplaceTempView(self._view)
        return self.spark.table(self._view)

    def folder_of(self, partition: object) -> str:
        """Return the directory path of a partition."""
        return f"{self.path}/{self.partition_by[0]}={partition}"

    def in_partitions(self, values: Collection) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        # Pass dates as strings because PySpark can't convert dates before the year 1000.
        literals = [
            value.isoformat() if isinstance(value, date) else value for value in values
        ]
        return col(self.partition_by[0]).isin(literals)

    def stored_partitions(self) -> list[str]:
        """Return the values of the existing partition directories as strings."""
        return self._values_in(self.path)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        ]

    def append(self, df: DataFrame) -> None:
        """Append files to the partitions. This is the only write that is not idempotent.

        By default, appends share one temporary directory and commit everything in it, including
        files left by a killed run. A random attempt ID gives each append its own directory.
        """
        writer = self._arranged(df).write
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        with self._writing():
            writer.parquet(self.path, "append", list(self.partition_by), _CODEC)

    def replace_partitions(self, df: DataFrame, also: Collection = ()) -> None:
        """Overwrite the leaf partitions in ``df``; truncate any in ``also`` that get no rows."""
        to_clear = (
            set(map(str, also)).difference(map(str, self.partitions_of(df)))
            if also
            else ()
        )
        writer = self._arranged(df).write.option("partitionOverwriteMode", "dynamic")
        with self._writing():
            writer.parquet(self.path, "overwrite", list(self.partition_by), _CODEC)
            run_concurrently(self.spark, self._empty, to_clear)

    def replace_from_loads(
        self, df: DataFrame, load_key: Column, also: Collection = ()
    ) -> None:
        """Like ``replace_partitions``, but shuffle only the rows that would produce small files.

        ``load_key`` is a low-cardinality column such as the ingestion date. Each (partition, load)
        group that averages at least ``MIN_ROWS_PER_FILE`` rows per task is written without a
        shuffle. These groups are materialized and rows are matched to them by value, so each row is
        written exactly once regardless of how the input is split.
        """
        group_key = xxhash64(*self.partition_by, load_key)
        counts_df = df.groupBy(
            group_key.alias("_run"), spark_partition_id().alias("task")
        ).count()
        avg_counts_df = counts_df.groupBy("_run").agg(avg("count").alias("rows"))
        large_groups_df = avg_counts_df.filter(col("rows") >= MIN_ROWS_PER_FILE).select(
            "_run"
        )
        with self._writing(), materialized(large_groups_df) as clustered_keys_df:
            clustered_df, fragmented_df = (
                df.join(broadcast(clustered_keys_df), group_key == col("_run"), how)
                for how in ("semi", "anti")
            )
            output_df = clustered_df.select(*self.schema).unionByName(
                self._arranged(fragmented_df)
            )
            replace(self, gather=False).replace_partitions(output_df, also)

    def rewrite(self, compute: Callable[[], DataFrame], also: Collection = ()) -> None:
        """Overwrite whole partitions with rows that ``compute`` derives from this same table.

        Partitions in ``also`` that get no rows are truncated. A failure during the partition swap
        could lose data, so the new rows are written to a staging directory first. The next rewrite
        completes any interrupted swap before reading the table.
        """
        if self._is_new():
            self.replace_partitions(compute())
            return
        self.finish_interrupted_rewrite()
        with files.working_folder(self.spark, self._staging) as staging_dir:
            partition_columns = list(self.partition_by[:1]) if self._is_nested else []
            with preferring(self.spark, _WRITE_SETTINGS):
                df = compute().select(*self.schema)
                with preferring(df.sparkSession, get_shuffle_settings(df)):
                    df.write.parquet(f"{staging_dir}/rows", "error", partition_columns)
            files.write_text(
                self.spark, f"{staging_dir}/also", "\n".join(map(str, also))
            )
            with files.working_folder(self.spark, f"{staging_dir}/swapping"):
                self._swap(staging_dir)

    def upsert(self, changes_df: DataFrame, merge: MergeFunction) -> None:
        """Merge ``changes_df`` into the affected partitions without reading the others."""
        changes_df = changes_df.select(*self.schema)
        if self._is_new():
            self.replace_partitions(merge(self.read(), changes_df))
            return
        with materialized(changes_df) as materialized_df:
            if affected_partitions := self.partitions_of(materialized_df):
                self.rewrite(
                    lambda: merge(self.read(affected_partitions), materialized_df)
                )

    def replace_groups(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete all rows that match a key in ``keys_df`` and insert ``df``, which may be empty.

        ``keys_df`` must include the partition column.
        """
        affected_partitions = self.partitions_of(keys_df)

        def build_replacement() -> DataFrame:
            unmatched_df = self.read(affected_partitions).join(
                keys_df, keys_df.columns, "anti"
            )
            return unmatched_df.unionByName(df.select(*self.schema))

        if affected_partitions:
            self.rewrite(build_replacement, affected_partitions)

    def finish_interrupted_rewrite(self) -> None:
        """Commit the staged rows of any rewrite that was interrupted during its partition swap."""
        for name in files.list_names(self.spark, self._staging):
            staging_dir = f"{self._staging}/{name}"
            swap_markers = files.list_names(self.spark, f"{staging_dir}/swapping")
            if swap_markers and not files.exists(self.spark, f"{staging_dir}/finished"):
                self._swap(staging_dir)
                files.make_marker(self.spark, f"{staging_dir}/finished")

    def _swap(self, staging_dir: str) -> None:
        also = files.read_text(self.spark, f"{staging_dir}/also").splitlines()
        if not self._is_nested:
            df = self.spark.read.schema(to_ddl(self.schema)).parquet(
                f"{staging_dir}/rows"
            )
            self.replace_partitions(df, also)
            return

        # Dynamic overwrite only replaces leaf partitions, so overwrite each top-level one directly.
        def swap_partition(value: str) -> None:
            staged_path = f"{staging_dir}/rows/{self.partition_by[0]}={value}"
            df = self.spark.read.schema(to_ddl(self._columns_below(1))).parquet(
                staged_path
            )
            df = df.coalesce(files.count_names(self.spark, staged_path, "*.parquet"))
            overwrite_partition_dir(df, self.folder_of(value), self.partition_by[1:])

        staged_partitions = self._values_in(f"{staging_dir}/rows")
        with self._writing():
            run_concurrently(self.spark, swap_partition, staged_partitions)
            run_concurrently(
                self.spark, self._empty, set(also).difference(staged_partitions)
            )

    def _empty(self, partition: str) -> None:
        empty_df = create_local_df(self.spark, [], self._columns_below(1))
        overwrite_partition_dir(
            empty_df, self.folder_of(partition), self.partition_by[1:]
        )

    @contextmanager
    def _writing(self) -> Iterator[None]:
        with preferring(self.spark, _WRITE_SETTINGS):
            yield
        if self.spark.catalog.tableExists(self._view):
            self.spark.catalog.refreshTable(self._view)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """If ``gather``, rebalance so small partitions get one file and large ones many tasks."""
        df = df.select(*self.schema)
        return df.hint("rebalance", *self.partition_by) if self.gather else df

    def _columns_below(self, depth: int) -> Schema:
        parent_columns = self.partition_by[:depth]
        return {
            name: dtype
            for name, dtype in self.schema.items()
            if name not in parent_columns
        }

    def _values_in(self, directory: str) -> list[str]:
        names = files.list_names(self.spark, directory, f"{self.partition_by[0]}=*")
        return [name.partition("=")[2] for name in names]

    def _is_new(self) -> bool:
        return files.count_names(self.spark, self.path) == 0

    @property
    def _is_nested(self) -> bool:
        return len(self.partition_by) > 1

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"

    @property
    def _view(self) -> str:
        """Name of the temporary view whose file listing is shared by all ``live`` results."""
        uri = files.qualify_path(self.spark, self.path)
        return f"_folder_{hashlib.sha1(uri.encode()).hexdigest()}"


def create_date_partitioned_table(
    spark: SparkSession, path: str, schema: Schema
) -> Table:
    """Return a raw table partitioned by UTC ingestion date (``ingest_date=<day>``)."""
    return Table(spark, path, schema | {"ingest_date": "date"}, ("ingest_date",))
