"""Typed tables of the raw layer and the landing jobs for each web source."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from tarnhouse.plans.lakehouse import Lakehouse
from tarnhouse.schemas import STATISTICS_VALUES
from tarnhouse.sources import gtfs, indicators, statistics, timetable, weather
from tarnhouse.sources.sales_drop import raw_sales
from tarnhouse.storage.scratch import materialized
from tarnhouse.storage.table import Table, create_date_partitioned_table


def raw_tables(lake: Lakehouse) -> dict[str, Table]:
    """Return the typed raw tables, keyed by the names used in models and reports."""
    spark = lake.spark
    statistics_schema = STATISTICS_VALUES | {"run_at": "timestamp_ntz"}
    return {
        "csv_sales": raw_sales(spark, lake.raw("csv_sales")),
        "indicator_values": indicators.raw_indicators(
            spark, lake.raw("indicator_values")
        ),
        "weather_readings": weather.raw_weather(spark, lake.raw("weather_readings")),
        "statistics_values": create_date_partitioned_table(
            spark, lake.raw("statistics_values"), statistics_schema
        ),
    } | {
        f"gtfs_{entity}": timetable.typed_table(spark, lake.raw_layer, entity)
        for entity in timetable.ENTITIES
    }


def read_raw(lake: Lakehouse, table_names: Iterable[str]) -> dict[str, DataFrame]:
    """Read the named raw tables. A table with no landed data yields an empty DataFrame."""
    tables = raw_tables(lake)
    return {name: tables[name].read() for name in table_names}


def land_indicators(lake: Lakehouse, replies: DataFrame) -> DataFrame:
    """Write the daily indicator snapshots and return the failed runs."""
    return indicators.land_indicators(replies, lake.raw("indicator_values")).problems


def land_weather(lake: Lakehouse, replies: DataFrame) -> DataFrame:
    """Write the daily weather snapshots and return the skipped requests."""
    return weather.land_weather(replies, lake.raw("weather_readings")).problems


def land_statistics(lake: Lakehouse, replies: DataFrame) -> DataFrame:
    """Write the snapshots as received and in long format, and return the skipped responses."""
    result = statistics.land_statistics(replies, lake.raw("statistics"))
    table = raw_tables(lake)["statistics_values"]
    key_cols = ["dataset", "ingest_date"]
    values_df = statistics.unpivot(result.rows).withColumn(
        "ingest_date", to_date("run_at")
    )
    with materialized(result.rows.select(*key_cols).distinct()) as snapshot_keys_df:
        table.replace_groups(snapshot_keys_df, values_df)
    return result.problems


def land_transit(lake: Lakehouse, archives: DataFrame) -> DataFrame:
    """Write the GTFS feeds as received and as typed timetable tables, and return any problems."""
    result = gtfs.land_feeds(archives, lake.raw("gtfs"))
    timetable.write_typed_tables(result.rows, lake.raw("gtfs"), lake.raw_layer)
    return result.problems


LANDING_JOBS: dict[str, Callable[[Lakehouse, DataFrame], DataFrame]] = {
    "indicators": land_indicators,
    "weather": land_weather,
    "statistics": land_statistics,
    "transit": land_transit,
}
