"""Compact the small files from sales ingestion into a few large files per daily partition."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, pmod, xxhash64

from tarnhouse.operators.rows import create_local_df
from tarnhouse.schemas import CSV_SALES
from tarnhouse.sources.sales_drop import MERGED
from tarnhouse.storage.small_files import SmallFileTable

TARGET_FILE_BYTES = 128 * 2**20

_STORAGE_STATS_SCHEMA = {"ingest_date": "date", "files": "bigint", "bytes": "bigint"}


def get_daily_storage_stats(
    table: SmallFileTable, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Return the current number of data ``files`` and total ``bytes`` for each day in the range."""
    days = [
        day
        for day in map(date.fromisoformat, table.stored_partitions())
        if start <= day <= end
    ]
    day = col("partition").cast("date")
    stats = table.data_files(days).groupBy(day).agg(count("*"), F.sum("size"))
    return create_local_df(table.spark, stats.collect(), _STORAGE_STATS_SCHEMA)


def compact(
    table: SmallFileTable,
    start: date = date.min,
    end: date = date.max,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each daily partition in the range to at most ``ceil(bytes / target_bytes)`` files.

    Rows are unchanged, and partitions already within the limit are skipped. Polls can still append
    to a compacted partition. If interrupted, the next compaction or poll completes any pending
    partition swaps.
    """
    table.finish_interrupted_rewrite()
    stats = get_daily_storage_stats(table, start, end)
    fragmented = stats.filter(col("files") > ceil(col("bytes") / target_bytes))
    if days := table.partitions_of(fragmented):
        table.rewrite(
            lambda: repartition_for_compaction(
                table.read(days), fragmented, target_bytes
            )
        )


def repartition_for_compaction(
    df: DataFrame, stats: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Repartition raw rows so each day's output file count is based on its size in ``bytes``."""
    target_file_counts = stats.select(
        "ingest_date", ceil(col("bytes") / target_bytes).alias("_files")
    )
    return (
        df.join(broadcast(target_file_counts), "ingest_date")
        .withColumn("source_file", lit(MERGED))
        .repartition("ingest_date", pmod(xxhash64(*CSV_SALES), col("_files")))
    )
