"""Helpers for reading a directory as a stream and writing micro-batches to a table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.functions.times import month_of
from tarnhouse.operators.joins import replace_by_key
from tarnhouse.operators.sizing import file_bytes
from tarnhouse.schemas import Schema, to_ddl
from tarnhouse.session import SMALL_SPLITS, AtLeast, preferring, shuffle_partitions
from tarnhouse.storage.table import Table

# Use RocksDB since the default state store fills the heap, and checkpoint only per-batch changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_FILE_BYTES_PER_STATE_TASK = 64 * 2**20


class Sink(NamedTuple):
    """A job's output settings. A restart must use the same target and checkpoint directories.

    With a trigger ``interval`` such as ``"15 minutes"``, the job runs until stopped. Without one,
    it processes all available input and terminates. Time-based tables are partitioned by month, or
    by day if ``daily`` is set, which suits tables where rewriting a month is too expensive. Tables
    of individual sales lines or readings are always partitioned by day.

    The number of state partitions is the greater of the session's shuffle partition count and
    ``state_tasks``. Spark fixes this number when the job first starts.
    """

    target: str
    checkpoint: str
    interval: str | None = None
    daily: bool = False
    state_tasks: int = 0

    def sized_for(self, *backlog: DataFrame) -> "Sink":
        """Return a copy with enough state tasks to bound the bytes of ``backlog`` per task."""
        num_tasks = sum(map(file_bytes, backlog)) // _FILE_BYTES_PER_STATE_TASK
        return self._replace(state_tasks=max(num_tasks, self.state_tasks))

    def with_period(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add the ``period`` partition column, derived from ``time_column``."""
        day = to_date(time_column)
        period = (day if self.daily else month_of(day)).cast("string")
        return df.withColumn("period", coalesce(period, lit("undated")))

    def by_day(self) -> "Sink":
        """Return a copy that partitions by day."""
        return self._replace(daily=True)


class StreamingTable(NamedTuple):
    """A table and the streaming query that maintains it."""

    table: Table
    query: StreamingQuery

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read().drop(*self.table.partition_by)

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession, directory: str, schema: Schema, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files from ``directory`` recursively, regardless of modification time."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )
        .parquet(directory)
    )


def start(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[Table, DataFrame], None],
    sink: Sink,
) -> StreamingTable:
    """Start a streaming query that calls ``write_batch`` for each micro-batch.

    ``write_batch`` must be idempotent because a restart can replay the last batch.
    """
    trigger = (
        {"processingTime": sink.interval} if sink.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: write_batch(table, batch))
        .option("checkpointLocation", sink.checkpoint)
        .trigger(**trigger)
    )
    settings = _STATE_STORE_SETTINGS | SMALL_SPLITS
    if sink.state_tasks > shuffle_partitions(stream_df.sparkSession):
        settings["spark.sql.shuffle.partitions"] = AtLeast(sink.state_tasks)
    with preferring(stream_df.sparkSession, settings):
        return StreamingTable(table, writer.start())


def start_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], partition_column: str, sink: Sink
) -> StreamingTable:
    """Start a query that upserts the updated rows of a streaming aggregation by ``keys``."""
    table = Table(
        agg_df.sparkSession, sink.target, dict(agg_df.dtypes), (partition_column,)
    )
    return start(
        agg_df,
        table,
        lambda table, batch: table.upsert(batch, replace_by_key(keys)),
        sink,
    )
