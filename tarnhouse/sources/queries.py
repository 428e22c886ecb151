"""Run the ingestion jobs against a directory of recorded source data.

Jobs that write output use a new scratch directory as the target and read their result back from it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, lit, octet_length

from tarnhouse.inputs import read_table, read_tables
from tarnhouse.operators.ordering import with_row_number
from tarnhouse.operators.rows import union_all
from tarnhouse.quality.profile import count_nulls
from tarnhouse.schemas import INPUT_TABLES
from tarnhouse.sources import (
    catalog,
    endpoints,
    fetch,
    gtfs,
    indicators,
    statistics,
    timetable,
    weather,
)
from tarnhouse.storage.scratch import materialize, create_scratch_dir

# Placeholder base URL for replayed requests, which are never sent.
REPLAYED_INDICATOR_SERVICE = "https://indicators.example/v2"


def ingest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest recorded indicator responses and return the raw daily snapshots."""
    target = create_scratch_dir(spark, "raw-indicators")
    indicators.land_indicators(read_table(spark, data_dir, "indicator_replies"), target)
    return indicators.raw_indicators(spark, target).read()


def indicator_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator run's outcome: stored, superseded, empty, or failed with a reason."""
    responses = read_table(spark, data_dir, "indicator_replies")
    return indicators.compute_run_outcomes(indicators.parse_replies(responses))


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest recorded weather responses and return the raw daily snapshots."""
    target = create_scratch_dir(spark, "raw-weather")
    weather.land_weather(read_table(spark, data_dir, "weather_replies"), target)
    return weather.raw_weather(spark, target).read()


def skipped_weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather requests that produced no reading, with the reason."""
    responses = read_table(spark, data_dir, "weather_replies")
    return weather.get_skipped_requests(materialize(weather.parse_replies(responses)))


def ingest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest recorded statistics responses as wide snapshots and return one row per cell."""
    target = create_scratch_dir(spark, "raw-statistics")
    statistics.land_statistics(
        read_table(spark, data_dir, "statistics_replies"), target
    )
    return statistics.read_stored_cells(spark, target)


def statistics_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all statistics responses into a long table of dataset, location, period and value."""
    target = create_scratch_dir(spark, "statistics-values")
    statistics.land_long_values(
        read_table(spark, data_dir, "statistics_replies"), target
    )
    return statistics.long_table(spark, target).read().drop("ingest_date", "run")


def ingest_gtfs_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the GTFS archives and summarize the raw tables by feed, day and entity."""
    target = create_scratch_dir(spark, "raw-gtfs")
    gtfs.land_feeds(read_table(spark, data_dir, "gtfs_archives"), target)
    return gtfs.describe_stored_tables(spark, target)


def gtfs_download_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed GTFS downloads, and missing or malformed members in the successful ones."""
    return gtfs.find_download_problems(read_table(spark, data_dir, "gtfs_archives"))


def gtfs_typed_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's typed stops, routes, trips and stop times, flagging unparseable columns."""
    raw_dir = create_scratch_dir(spark, "raw-gtfs")
    target = create_scratch_dir(spark, "timetable")
    archives = read_table(spark, data_dir, "gtfs_archives")
    landing_result = gtfs.land_feeds(archives, raw_dir, timetable.ENTITIES)
    timetable.write_typed_tables(landing_result.rows, raw_dir, target)
    entity_dfs = [
        timetable.typed_table(spark, target, entity)
        .read()
        .withColumn("entity", lit(entity))
        for entity in timetable.ENTITIES
    ]
    records = union_all(entity_dfs, fill=True)
    leading_columns = ["feed", "entity", "_ingested_at"]
    value_columns = records.drop(*leading_columns, "bad_columns", "ingest_date").columns
    return records.select(*leading_columns, *value_columns, "bad_columns")


def register_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six raw tables and query them by name for row and null counts per column."""
    location = create_scratch_dir(spark, "raw")
    database = f"raw_{uuid.uuid4().hex}"
    input_names = [name for name in catalog.RAW_SCHEMAS if name in INPUT_TABLES]
    catalog.land_by_day(spark, location, read_tables(spark, data_dir, input_names))
    catalog.register_tables(spark, location, database)
    return union_all(
        count_nulls(spark.table(f"{database}.{name}").drop("ingest_date")).select(
            lit(name).alias("table_name"), "*"
        )
        for name in catalog.RAW_SCHEMAS
    )


def indicator_request_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a request for every country, indicator and recorded run, and return the outcomes."""
    recorded = read_table(spark, data_dir, "indicator_replies")
    # Runs are scheduled, so this set stays small regardless of the number of countries.
    run_times = recorded.agg(collect_set("run_at")).scalar()
    countries = recorded.select("country_code").distinct()
    requests = endpoints.indicator_requests(countries, REPLAYED_INDICATOR_SERVICE)
    keys = ["run_at", "country_code", "indicator"]
    responses = fetch.fetch(
        requests.withColumn("run_at", run_times).withColumn(
            "run_at", explode("run_at")
        ),
        create_scratch_dir(spark, "indicator-replies"),
        fetch.ReplayResponseProvider(recorded, keys),
    )
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    return responses.select(
        *keys, "url", "status", body_bytes, fetch.outcome().alias("outcome")
    )
