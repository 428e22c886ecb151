"""Register the raw Parquet directories as external tables so SQL can query them by name."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tarnhouse import schemas
from tarnhouse.session import run_concurrently
from tarnhouse.storage import files
from tarnhouse.storage.table import Table, create_date_partitioned_table

RAW_SCHEMAS = {
    "csv_sales": schemas.CSV_SALES,
    "indicator_values": schemas.INDICATOR_VALUES,
    "weather_readings": schemas.WEATHER_READINGS,
    "gtfs_stops": schemas.GTFS_STOPS,
    "gtfs_routes": schemas.GTFS_ROUTES,
    "statistics_values": schemas.STATISTICS_VALUES,
}


def date_partitioned_tables(spark: SparkSession, location: str) -> dict[str, Table]:
    """Return the six raw tables, partitioned as ``<location>/<name>/ingest_date=<day>``."""
    return {
        name: create_date_partitioned_table(spark, f"{location}/{name}", schema)
        for name, schema in RAW_SCHEMAS.items()
    }


def land_by_day(
    spark: SparkSession, location: str, loads: Mapping[str, DataFrame]
) -> None:
    """Write typed raw rows partitioned by ingestion date, overwriting the affected partitions."""
    tables = date_partitioned_tables(spark, location)

    def write_table(name: str) -> None:
        ingest_date = to_date(schemas.load_time_column(RAW_SCHEMAS[name]))
        tables[name].replace_partitions(
            loads[name].withColumn("ingest_date", ingest_date)
        )

    run_concurrently(spark, write_table, loads)


def register_tables(
    spark: SparkSession,
    location: str,
    database: str = "raw",
    tables: Mapping[str, Table] | None = None,
) -> None:
    """Create the database and external tables if they don't exist, and sync their partitions.

    ``tables`` defaults to the six date-partitioned tables in ``location``. No data is copied or
    modified. Call this again after a load to make new partitions visible. Raises ``ValueError`` if
    a table name is already registered with a different location.
    """
    tables = tables or date_partitioned_tables(spark, location)

    def prepare_location_clause(path: str) -> str:
        escaped = (
            files.make_folder(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped}'"

    def register_table(name: str) -> None:
        table = tables[name]
        qualified_name = f"`{database}`.`{name}`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schemas.to_ddl(table.schema)}) USING parquet"
            f" PARTITIONED BY ({', '.join(table.partition_by)}) {prepare_location_clause(table.path)}"
        )
        details = dict(
            spark.sql(f"DESCRIBE EXTENDED {qualified_name}").drop("comment").collect()
        )
        if unquote(details["Location"]) != unquote(
            files.qualify_path(spark, table.path)
        ):
            raise ValueError(
                f"{qualified_name} already stands for {details['Location']}"
            )
        spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")

    # Dropping a database deletes its directory, so use an empty one separate from the data.
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` {prepare_location_clause(f'{location}/_database')}"
    )
    run_concurrently(spark, register_table, tables)
