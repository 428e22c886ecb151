"""Build development scores from indicator responses and upsert the latest indicator revisions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tarnhouse.models import bronze
from tarnhouse.models.views import publish_models
from tarnhouse.plans.lakehouse import Lakehouse, Outcome
from tarnhouse.quality.checks import OnFailure
from tarnhouse.quality.rules import INDICATOR_CHECKS, INDICATORS_UNIQUE
from tarnhouse.sources.indicators import land_indicators, raw_indicators
from tarnhouse.storage.table import Table

ECONOMY_VIEWS = ("gold_regional_development_score", "gold_population_growth_trends")

CURRENT_INDICATORS_SCHEMA = {
    "country_code": "string",
    "year": "int",
    "indicator": "string",
    "value": "double",
    "first_ingested_at": "timestamp_ntz",
    "last_ingested_at": "timestamp_ntz",
}


def run_economy_pipeline(
    lake: Lakehouse, responses: DataFrame, on_failure: OnFailure = "report"
) -> Outcome:
    """Land the responses, rebuild bronze from the latest snapshot and publish the economic views.

    Every snapshot contains the full history. Using only the latest ensures that downward revisions
    also take effect.
    """
    model = replace(bronze.INDICATORS, audits=INDICATOR_CHECKS)
    raw_table = raw_indicators(lake.spark, lake.raw(model.source))
    target_path = lake.stored(model.name)
    land_indicators(responses, raw_table.path)

    latest_snapshot = raw_table.read(
        [date.fromisoformat(day) for day in raw_table.stored_partitions()[-1:]]
    )
    violations = bronze.refresh_range(
        model, latest_snapshot, target_path, on_failure=on_failure
    )
    views = publish_models(
        {model.name: model.live(lake.spark, target_path)}, ECONOMY_VIEWS
    )
    return Outcome(views["gold_regional_development_score"], violations)


def current_indicators_table(spark: SparkSession, target_path: str) -> Table:
    """Return the table that holds the latest value per country, year and indicator."""
    return Table(spark, target_path, CURRENT_INDICATORS_SCHEMA, ("year",))


def upsert_revisions(snapshot: DataFrame, target_path: str) -> None:
    """Upsert raw indicator rows into the current indicators table.

    Keeps the most recently ingested value, breaking ties by largest value. The merge is idempotent
    and order-independent, so snapshots can be replayed or arrive out of order.
    """
    updates = snapshot.dropna(subset=["year", "value"]).withColumns(
        {
            "first_ingested_at": col("ingestion_dt"),
            "last_ingested_at": col("ingestion_dt"),
        }
    )
    current_indicators_table(snapshot.sparkSession, target_path).upsert(
        updates, _merge_latest_revisions
    )


def _merge_latest_revisions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.unionByName(changes)
        .groupBy(*INDICATORS_UNIQUE.columns)
        .agg(
            F.max(struct("last_ingested_at", "value"))["value"].alias("value"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        )
    )
