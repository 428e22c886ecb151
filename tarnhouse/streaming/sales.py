"""Streaming jobs that maintain tables from raw sales lines."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    pmod,
    struct,
    xxhash64,
)

from tarnhouse.domain import RATES_TO_EUR
from tarnhouse.models import silver
from tarnhouse.operators.joins import null_safe_join
from tarnhouse.operators.rows import greatest_per_key
from tarnhouse.operators.sieve import build_bloom_filter, build_duplicate_bloom_filter
from tarnhouse.quality.rules import SALES_NOT_NULL, SALES_UNIQUE
from tarnhouse.storage.scratch import IntermediateTables
from tarnhouse.storage.table import Table
from tarnhouse.streaming.runner import StreamingTable, Sink, start_upsert_stream, start

# Deduplication keeps the line with the greatest values in these columns, compared in order.
DEDUP_ORDER_COLUMNS = (
    "_ingested_at",
    "quantity",
    "unit_price",
    "currency",
    "country_code",
    "product_category",
)


def city_daily_revenue(lines: DataFrame, sink: Sink) -> StreamingTable:
    """Aggregate valid lines, units and revenue by city and day; late lines update their own day."""
    keys = ["city", "country_code", "sale_date"]
    totals_df = (
        silver.sales(lines)
        .groupBy(*keys)
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            silver.total_revenue().cast("double").alias("revenue_eur"),
        )
    )
    return start_upsert_stream(
        sink.with_period(totals_df, "sale_date"), keys, "period", sink
    )


def audit_counts(
    lines: DataFrame, sink: Sink, window: str = "15 minutes"
) -> StreamingTable:
    """Count lines with nulls, non-positive values or no EUR exchange rate per ingestion window."""
    non_positive = (col("quantity") <= 0) | (col("unit_price") <= 0)
    missing_rate = col("currency").isNull() | ~col("currency").isin(*RATES_TO_EUR)
    counts_df = lines.groupBy(
        F.window("_ingested_at", window)["start"].alias("window_start")
    ).agg(
        count("*").alias("line_count"),
        count_if(SALES_NOT_NULL.broken()).alias("null_lines"),
        count_if(non_positive).alias("non_positive_lines"),
        count_if(missing_rate).alias("unrated_lines"),
    )
    return start_upsert_stream(
        sink.with_period(counts_df, "window_start"), ["window_start"], "period", sink
    )


def unique_lines(lines: DataFrame, sink: Sink, buckets: int = 4) -> StreamingTable:
    """Deduplicate sales lines on the ``SALES_UNIQUE`` key, however late the duplicates arrive.

    The table is as large as the input, so it doubles as the deduplication state. Nearly all lines
    have a new key and are appended. Each day is hashed by file name into ``buckets`` partitions,
    and only partitions with a superseded line are rewritten. ``buckets`` must not change for an
    existing table. Only potential duplicates are shuffled for comparison.
    """
    partition_key = concat_ws("_", "period", pmod(xxhash64("_filename"), buckets))
    lines = (
        sink.by_day()
        .with_period(lines, "sale_date")
        .withColumn("part", partition_key)
        .drop("period")
    )
    table = Table(lines.sparkSession, sink.target, dict(lines.dtypes), ("part",))
    return start(lines, table, _merge_sales_batch, sink)


def _merge_sales_batch(table: Table, batch: DataFrame) -> None:
    table.finish_interrupted_rewrite()
    keys = SALES_UNIQUE.columns
    priority = struct(*DEDUP_ORDER_COLUMNS)
    existing_priority = col("held")
    with IntermediateTables() as intermediates:
        # The key includes the file name, so only existing lines from the batch's files can match.
        filename_filter = build_bloom_filter(batch, ["_filename"], intermediates)
        candidates_df = filename_filter.caught(table.read(table.partitions_of(batch)))
        duplicate_filter = build_duplicate_bloom_filter(
            batch.unionByName(candidates_df), keys, intermediates
        )
        deduped_df = greatest_per_key(
            duplicate_filter.caught(batch), keys, DEDUP_ORDER_COLUMNS
        )
        existing_keys_df = duplicate_filter.caught(candidates_df).select(
            *keys, priority.alias("held")
        )
        joined_df = null_safe_join(deduped_df, existing_keys_df, keys, "left")
        upserts_df = intermediates.store(
            joined_df.filter(
                existing_priority.isNull() | (priority > existing_priority)
            )
        )
        updates_df = upserts_df.filter(existing_priority.isNotNull())
        updated_partitions = table.partitions_of(updates_df)
        incoming_df = duplicate_filter.passed(batch).unionByName(
            upserts_df.drop("held")
        )

        def build_replacement() -> DataFrame:
            existing_df = table.read(updated_partitions)
            unchanged_df = null_safe_join(
                duplicate_filter.caught(existing_df),
                updates_df.select(*keys),
                keys,
                "anti",
            )
            merged_df = incoming_df.filter(
                table.in_partitions(updated_partitions)
            ).unionByName(unchanged_df)
            return merged_df.hint("rebalance", "part").unionByName(
                duplicate_filter.passed(existing_df)
            )

        table.append(incoming_df.filter(~table.in_partitions(updated_partitions)))
        if updated_partitions:
            # Existing lines that bypass the join are already clustered, so rebalance only the rest.
            replace(table, gather=False).rewrite(build_replacement)
