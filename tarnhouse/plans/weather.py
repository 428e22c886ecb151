"""Incrementally merge newly fetched readings into a daily weather summary table.

Averages can't be merged, so each daily row also stores the sums and counts of its seed readings.
A merge combines those partial aggregates with the *current* raw snapshots for that day. Readings
are therefore never double-counted, and those from a snapshot replaced by a rerun are dropped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from tarnhouse.functions.numbers import snap_to_zero
from tarnhouse.functions.times import month_of
from tarnhouse.operators.rows import union_all
from tarnhouse.plans.lakehouse import Lakehouse, Outcome
from tarnhouse.quality.checks import OnFailure, audit
from tarnhouse.quality.rules import WEATHER_CHECKS
from tarnhouse.schemas import WEATHER_DAILY, WEATHER_MEASURES, to_ddl
from tarnhouse.sources.weather import build_daily_snapshots, raw_weather
from tarnhouse.storage.table import Table

_DAILY_KEYS = ["city", "country", "date"]
_PARTIAL_AGG_SCHEMA = (
    {"readings": "bigint"}
    | {f"{measure}_sum": "double" for measure in WEATHER_MEASURES}
    | {f"{measure}_count": "bigint" for measure in WEATHER_MEASURES}
)

SUMMARY_SCHEMA = WEATHER_DAILY | {"readings": "bigint", "new_readings": "bigint"}
_METADATA_SCHEMA = {
    "seed": f"struct<{to_ddl(_PARTIAL_AGG_SCHEMA)}>",
    "first_snapshot": "date",
    "last_snapshot": "date",
    "month": "date",
}


def daily_table(lake: Lakehouse) -> Table:
    """Return the summary table, including each day's seed aggregates and source snapshot range."""
    return Table(
        lake.spark,
        lake.stored("weather_daily"),
        SUMMARY_SCHEMA | _METADATA_SCHEMA,
        ("month",),
    )


def seed_daily(lake: Lakehouse, readings_df: DataFrame) -> None:
    """Seed the daily table with historical readings. Call this before merging any API responses."""
    daily_table(lake).replace_partitions(
        _aggregate_daily(_to_partial_aggregates(readings_df, lit(None).cast("date")))
    )


def run_weather_pipeline(
    lake: Lakehouse, responses_df: DataFrame, on_failure: OnFailure = "report"
) -> Outcome:
    """Audit and land API responses, merge them into the daily table and return the full summary.

    ``new_readings`` counts readings from API responses. Only affected months are rewritten.
    """
    raw_table = raw_weather(lake.spark, lake.raw("weather_readings"))
    summary_table = daily_table(lake)
    readings_df = build_daily_snapshots(responses_df, raw_table).rows
    # Audit before writing, or a later merge would pick up blocked readings from the raw table.
    violations = audit(readings_df, WEATHER_CHECKS, on_failure)
    raw_table.replace_partitions(readings_df)

    if snapshot_dates := raw_table.partitions_of(readings_df):
        _merge_snapshots(
            summary_table, raw_table.read(), min(snapshot_dates), max(snapshot_dates)
        )
    return Outcome(summary_table.read().select(*SUMMARY_SCHEMA), violations)


def _merge_snapshots(
    table: Table, raw_df: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute the months that have, or previously had, readings from snapshots in this range."""
    table.finish_interrupted_rewrite()
    partials_df = _to_partial_aggregates(raw_df, col("ingest_date")).withColumn(
        "month", month_of("date")
    )
    overlaps_range = (col("first_snapshot") <= end_date) & (
        col("last_snapshot") >= start_date
    )
    month_dfs = [
        df.filter(overlaps_range).select("month") for df in (table.read(), partials_df)
    ]
    affected_months = table.partitions_of(union_all(month_dfs))

    def recompute_months() -> DataFrame:
        existing_df = table.read(affected_months)
        (earliest_date,) = existing_df.agg(
            least(F.min("first_snapshot"), lit(start_date))
        ).first()
        recent_df = partials_df.filter(
            (col("first_snapshot") >= earliest_date)
            & table.in_partitions(affected_months)
        )
        seed_df = existing_df.filter(col("seed.readings") > 0).select(
            *_DAILY_KEYS, "seed.*"
        )
        return _aggregate_daily(
            recent_df.unionByName(seed_df, allowMissingColumns=True)
        )

    table.rewrite(recompute_months, also=affected_months)


def _to_partial_aggregates(readings_df: DataFrame, snapshot_date: Column) -> DataFrame:
    """Map each timestamped reading to a partial aggregate. ``snapshot_date`` is null for seed rows."""
    return readings_df.filter(col("timestamp").isNotNull()).select(
        "city",
        "country",
        to_date("timestamp").alias("date"),
        snapshot_date.alias("first_snapshot"),
        snapshot_date.alias("last_snapshot"),
        lit(1).alias("readings"),
        *[col(name).alias(f"{name}_sum") for name in WEATHER_MEASURES],
        *[
            col(name).isNotNull().cast("int").alias(f"{name}_count")
            for name in WEATHER_MEASURES
        ],
    )


def _aggregate_daily(partials_df: DataFrame) -> DataFrame:
    def mean(measure: str) -> Column:
        return snap_to_zero(
            try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))
        )

    is_seed = col("first_snapshot").isNull()
    seed_totals = struct(
        *[F.sum(when(is_seed, col(name))).alias(name) for name in _PARTIAL_AGG_SCHEMA]
    )
    daily_df = partials_df.groupBy(*_DAILY_KEYS).agg(
        mean("temperature_c").alias("avg_temperature_c"),
        mean("humidity_pct").alias("avg_humidity_pct"),
        snap_to_zero(F.sum("precipitation_mm_sum")).alias("total_precipitation_mm"),
        mean("wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.sum("readings").alias("readings"),
        count("first_snapshot").alias("new_readings"),
        seed_totals.alias("seed"),
        F.min("first_snapshot").alias("first_snapshot"),
        F.max("last_snapshot").alias("last_snapshot"),
    )
    return daily_df.withColumn("month", month_of("date"))
