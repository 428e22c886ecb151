"""Incrementally merge newly ingested rows into bronze, including late-arriving data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tarnhouse.functions.times import literal, wall_clock
from tarnhouse.models.bronze import BronzeModel
from tarnhouse.operators.rows import create_local_df
from tarnhouse.quality.checks import OnFailure, audit_groups
from tarnhouse.storage.ledger import Ledger


def watermark_ledger(
    model: BronzeModel, spark: SparkSession, state_path: str
) -> Ledger:
    """Return the ledger of each completed merge's watermark and new row counts per period."""
    schema = {
        "merged_until": "timestamp_ntz",
        "period": model.period_type,
        "new_rows": "bigint",
    }
    return Ledger(spark, state_path, schema)


def merge_late_arrivals(
    model: BronzeModel,
    source_df: DataFrame,
    target_path: str,
    state_path: str,
    until: datetime,
    on_failure: OnFailure = "report",
) -> dict[str, int]:
    """Merge rows ingested since the last watermark and before ``until`` into their partitions.

    Late rows affect nearly every period partition, so rebuilding those would rewrite the whole
    table on each run. New rows are appended instead. A partition is rebuilt only if it already has
    some of them, from an interrupted merge or another job, so rows are never lost or duplicated.

    The watermark only advances to the last merged load, so ``until`` may be in the future.
    Returns violation counts for the new rows; a key already in the table counts as a duplicate.
    """
    spark = source_df.sparkSession
    table = model.table(spark, target_path)
    ledger = watermark_ledger(model, spark, state_path)
    watermark = ledger.read().agg(F.max("merged_until")).first()[0] or datetime.min

    new_df = model.with_period(_filter_by_load_time(model, source_df, watermark, until))
    last_load_by_period = dict(
        new_df.groupBy("period").agg(F.max("_ingested_at")).collect()
    )
    if not last_load_by_period:
        return dict.fromkeys(model.audits.names, 0)
    until = max(last_load_by_period.values()) + timedelta(microseconds=1)

    table.finish_interrupted_rewrite()
    affected_df = table.read(last_load_by_period)
    is_recent = col("_ingested_at") >= wall_clock(watermark)
    existing_df = affected_df.filter(~is_recent) if model.audits.key else None
    violations, period_counts = audit_groups(
        new_df, model.audits, "period", on_failure, existing_df
    )

    periods_to_rebuild = table.partitions_of(affected_df.filter(is_recent))
    model.rebuild(
        _filter_by_load_time(model, source_df, datetime.min, until),
        target_path,
        periods_to_rebuild,
    )
    table.append(new_df.filter(~table.in_partitions(periods_to_rebuild)))

    entries = [
        (until, period, counts["row_count"]) for period, counts in period_counts.items()
    ]
    ledger.append(create_local_df(spark, entries, ledger.schema))
    return violations


def get_merge_history(ledger: Ledger, since: datetime) -> DataFrame:
    """Return each period's row count as of watermark ``since`` and its number of later refreshes."""
    is_later = col("merged_until") > wall_clock(since)
    return (
        ledger.read()
        .groupBy("period")
        .agg(
            F.sum(when(is_later, 0).otherwise(col("new_rows"))).alias("rows_before"),
            count_if(is_later).alias("refreshes"),
        )
    )


def _filter_by_load_time(
    model: BronzeModel, source_df: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    if "ingest_date" in source_df.columns:
        # Enable partition pruning on raw tables partitioned by ingest date.
        date_bounds = literal(since.date()), literal(until.date())
        source_df = source_df.filter(col("ingest_date").between(*date_bounds))
    ingested_at = col("_ingested_at")
    return model.rows(source_df).filter(
        (ingested_at >= wall_clock(since)) & (ingested_at < wall_clock(until))
    )
