"""SCD Type 2 history of when each stop opened, changed and closed, built from snapshots.

Each stop's most recent version, open or closed, is stored in the ``latest`` partition. Superseded
versions move to a partition named after the superseding snapshot. Later merges never read those
partitions, so the cost of a merge doesn't grow with the length of the history.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from tarnhouse.functions.times import wall_clock
from tarnhouse.operators.rows import greatest_per_key, create_local_df
from tarnhouse.schemas import STOP
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.table import Table

HISTORY_SCHEMA = STOP | {
    "version": "int",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}

_TRACKED_COLUMNS = [column for column in STOP if column != "stop_id"]
_LATEST = "latest"


def merge_snapshots(stops_df: DataFrame, target_path: str) -> DataFrame:
    """Merge unprocessed snapshots of ``stops_df`` into ``target_path`` and return the full history.

    A snapshot is the set of rows with the same ``_ingested_at``. A version is valid from its first
    snapshot until the first one in which the stop has changed or is missing. Raises ``ValueError``
    if a new snapshot is older than one already merged.
    """
    spark = stops_df.sparkSession
    table = _history_table(spark, target_path)
    ledger = Ledger(spark, f"{target_path}/_merged", {"_ingested_at": "timestamp_ntz"})
    merged_df = ledger.read()
    pending_df = (
        stops_df.select("_ingested_at")
        .distinct()
        .join(merged_df, "_ingested_at", "anti")
    )
    pending_times = sorted(taken_at for (taken_at,) in pending_df.collect())
    (watermark,) = merged_df.agg(F.max("_ingested_at")).first()
    if pending_times and watermark and pending_times[0] < watermark:
        raise ValueError(
            f"snapshot {pending_times[0]} is older than the merged one of {watermark}"
        )

    for taken_at in pending_times:
        snapshot_df = stops_df.filter(col("_ingested_at") == wall_clock(taken_at))
        table.rewrite(partial(_apply_snapshot, table, snapshot_df, taken_at))
        ledger.append(create_local_df(spark, [(taken_at,)], ledger.schema))
    return table.read().select(*HISTORY_SCHEMA)


def _history_table(spark: SparkSession, target_path: str) -> Table:
    return Table(spark, target_path, HISTORY_SCHEMA | {"shelf": "string"}, ("shelf",))


def _apply_snapshot(table: Table, snapshot: DataFrame, taken_at: datetime) -> DataFrame:
    """Return the latest and newly superseded versions after applying the snapshot. Idempotent."""
    snapshot_ts = wall_clock(taken_at)
    attributes = struct(*_TRACKED_COLUMNS)
    valid_df = snapshot.filter(col("stop_id").isNotNull()).select(*STOP)
    deduplicated_df = greatest_per_key(valid_df, ["stop_id"], _TRACKED_COLUMNS)
    incoming_df = deduplicated_df.select("stop_id", attributes.alias("new"))
    existing_df = (
        table.read([_LATEST]).withColumn("old", attributes).drop(*_TRACKED_COLUMNS)
    )

    is_unchanged = col("valid_to").isNull() & col("old").eqNullSafe(col("new"))
    has_new_version = col("new").isNotNull() & ~is_unchanged
    existing_version = struct(
        col("old").alias("details"),
        "version",
        "valid_from",
        when(~is_unchanged, coalesce("valid_to", snapshot_ts)).alias("valid_to"),
        when(has_new_version, f"until-{taken_at:%Y%m%dT%H%M%S.%f}")
        .otherwise(_LATEST)
        .alias("shelf"),
    )
    new_version = struct(
        col("new").alias("details"),
        coalesce(col("version") + 1, lit(1)).alias("version"),
        snapshot_ts.alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        lit(_LATEST).alias("shelf"),
    )
    versions = array(
        when(col("old").isNotNull(), existing_version),
        when(has_new_version, new_version),
    )
    return (
        existing_df.join(incoming_df, "stop_id", "full")
        .select("stop_id", inline(array_compact(versions)))
        .select("*", "details.*")
    )
