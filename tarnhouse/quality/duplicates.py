"""Reports that diagnose uniqueness check failures and find duplicates those checks miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from tarnhouse.functions.fingerprints import multiset_fingerprint
from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.operators.sieve import build_duplicate_bloom_filter
from tarnhouse.quality.rules import INDICATORS_UNIQUE, SALES_UNIQUE
from tarnhouse.schemas import SALES_LINE
from tarnhouse.storage.scratch import IntermediateTables, materialize


def find_duplicate_sales_keys(sales_df: DataFrame) -> DataFrame:
    """Find sales keys duplicated within a file. ``variants`` above 1 indicates conflicting values."""
    attributes = struct(
        *[name for name in SALES_LINE if name not in SALES_UNIQUE.columns]
    )
    with IntermediateTables() as intermediates:
        bloom_filter = build_duplicate_bloom_filter(
            sales_df, SALES_UNIQUE.columns, intermediates
        )
        intermediates.keep(bloom_filter.words)
    return (
        bloom_filter.caught(sales_df)
        .groupBy(*SALES_UNIQUE.columns)
        .agg(
            count("*").alias("row_count"), count_distinct(attributes).alias("variants")
        )
        .filter(col("row_count") > 1)
    )


def find_duplicate_indicator_keys(values_df: DataFrame) -> DataFrame:
    """Find duplicate indicator keys, with the number of loads and distinct values for each."""
    return (
        values_df.groupBy(*INDICATORS_UNIQUE.columns)
        .agg(
            count("*").alias("row_count"),
            count_distinct("ingestion_dt").alias("loads"),
            count_distinct("value").alias("distinct_values"),
        )
        .filter(col("row_count") > 1)
    )


def find_duplicate_stop_ids(stops_df: DataFrame) -> DataFrame:
    """Find duplicate stop IDs. Only ``most_in_snapshot`` above 1 indicates an error in the feed."""
    return (
        stops_df.groupBy("stop_id", "_ingested_at")
        .count()
        .groupBy("stop_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("snapshots"),
            F.max("count").alias("most_in_snapshot"),
        )
        .filter(col("row_count") > 1)
    )


def find_duplicate_files(sales_df: DataFrame) -> DataFrame:
    """Find files whose rows exactly match a previously loaded file, with the original's name.

    Each file is aggregated to a fingerprint during the scan, so individual rows are never shuffled.
    """
    files_df = materialize(
        sales_df.groupBy("_filename").agg(
            multiset_fingerprint(list(SALES_LINE)).alias("content"),
            count("*").alias("line_count"),
            F.min("_ingested_at").alias("loaded_at"),
        )
    )
    earliest_filename = F.min(struct("loaded_at", "_filename"))["_filename"]
    originals_df = materialize(
        files_df.groupBy("content")
        .agg(earliest_filename.alias("original_filename"), count("*").alias("files"))
        .filter(col("files") > 1)
    )
    return (
        join_group_aggregates(files_df, originals_df, ["content"], size="files")
        .filter(col("_filename") != col("original_filename"))
        .select("_filename", "original_filename", "line_count")
    )
