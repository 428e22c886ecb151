"""Parse the landed GTFS stops, routes, trips and stop times of all feeds into typed raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, to_date, when

from tarnhouse.functions.text import parse_number, parse_whole_number
from tarnhouse.functions.times import parse_timetable_seconds
from tarnhouse.schemas import INPUT_TABLES, LOAD_TIME
from tarnhouse.session import run_concurrently
from tarnhouse.sources.archives import read_entity_records
from tarnhouse.sources.gtfs import read_landed
from tarnhouse.sources.runs import log_problems
from tarnhouse.storage.scratch import materialize, materialized
from tarnhouse.storage.table import Table, create_date_partitioned_table

ENTITIES = ("stops", "routes", "trips", "stop_times")

_TIME_COLUMNS = ("arrival_time", "departure_time")


def typed_table(spark: SparkSession, target: str, entity: str) -> Table:
    """Return ``<target>/gtfs_<entity>``, with its declared columns, ``feed`` and ``bad_columns``."""
    schema = INPUT_TABLES[f"gtfs_{entity}"] | {
        "feed": "string",
        "bad_columns": "string",
    }
    return create_date_partitioned_table(spark, f"{target}/gtfs_{entity}", schema)


def read_typed_records(tables: DataFrame, raw_dir: str, entity: str) -> DataFrame:
    """Read an entity's records from the given ``tables`` in ``raw_dir`` and apply its schema.

    Columns are matched by exact name and strings are unchanged. Unparseable numbers and times
    become null and are listed in ``bad_columns``. Values are not checked for plausibility.
    """
    schema = INPUT_TABLES[f"gtfs_{entity}"]
    typed_columns = {
        name: _parse_column(name, dtype)
        for name, dtype in schema.items()
        if name not in LOAD_TIME
    }
    bad_columns = [
        when(col(name).isNotNull() & value.isNull(), name)
        for name, value in typed_columns.items()
    ]
    chunks = read_landed(tables.filter(col("entity") == entity), raw_dir)
    return read_entity_records(chunks, entity, list(typed_columns)).select(
        *[value.alias(name) for name, value in typed_columns.items()],
        col("run_at").alias("_ingested_at"),
        "feed",
        concat_ws(",", *bad_columns).alias("bad_columns"),
        to_date("run_at").alias("ingest_date"),
    )


def write_typed_tables(tables: DataFrame, raw_dir: str, target: str) -> DataFrame:
    """Write typed copies of ``tables`` in ``raw_dir``, replacing only their feeds, days and entities.

    Logs parse failures. Returns and logs the tables that came from malformed archive members.
    """
    spark = tables.sparkSession
    key_columns = ["feed", "ingest_date"]
    tables = materialize(tables.filter(col("entity").isin(*ENTITIES)))

    def write_entity(entity: str) -> None:
        keys_to_replace = tables.filter(col("entity") == entity).select(*key_columns)
        with materialized(read_typed_records(tables, raw_dir, entity)) as records:
            invalid_records = records.filter(col("bad_columns") != "")
            log_problems(
                invalid_records, "bad_columns", f"{entity} with values that don't parse"
            )
            typed_table(spark, target, entity).replace_groups(keys_to_replace, records)

    run_concurrently(spark, write_entity, ENTITIES)
    log_problems(tables, "damage", "transit members damaged")
    return tables.filter(col("damage").isNotNull()).select(
        *key_columns, "entity", "archive_id", "damage"
    )


def _parse_column(name: str, dtype: str) -> Column:
    raw_value = col(name)
    if name in _TIME_COLUMNS:
        return when(parse_timetable_seconds(raw_value).isNotNull(), raw_value)
    parsers = {"int": parse_whole_number, "double": parse_number}
    return parsers[dtype](raw_value) if dtype in parsers else raw_value
