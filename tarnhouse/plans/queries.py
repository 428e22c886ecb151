"""End-to-end jobs over a directory of input tables, each run in a new scratch lakehouse."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tarnhouse.inputs import read_table, read_tables
from tarnhouse.models import bronze
from tarnhouse.plans import (
    access,
    build,
    economy,
    reconcile,
    stop_history,
    transit,
    weather,
)
from tarnhouse.quality.duplicates import find_duplicate_files
from tarnhouse.storage.scratch import create_scratch_dir


def indicator_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily snapshots in order and return the latest revision of each indicator value."""
    values_df = read_table(spark, data_dir, "indicator_values")
    ingest_date = to_date("ingestion_dt")
    target_path = f"{create_scratch_dir(spark, 'revisions')}/current"
    for (snapshot_date,) in sorted(values_df.select(ingest_date).distinct().collect()):
        economy.upsert_revisions(
            values_df.filter(ingest_date == snapshot_date), target_path
        )
    return economy.current_indicators_table(spark, target_path).read()


def stop_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 stop history: every version of each stop with its validity interval."""
    stops_df = read_table(spark, data_dir, "gtfs_stops")
    return stop_history.merge_snapshots(
        stops_df, create_scratch_dir(spark, "stop-history")
    )
