"""Data quality reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarnhouse.inputs import read_table, read_tables
from tarnhouse.operators.rows import union_all
from tarnhouse.quality import duplicates, rules
from tarnhouse.quality.checks import find_rule_violations
from tarnhouse.quality.freshness import summarise_loads
from tarnhouse.quality.orphans import find_transit_orphans
from tarnhouse.quality.profile import profile
from tarnhouse.quality.quarantine import split_sales
from tarnhouse.quality.suite import run_all_checks
from tarnhouse.storage.scratch import create_scratch_dir


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result row for each of the six audits and six plausibility checks."""
    return run_all_checks(read_tables(spark, data_dir, rules.CHECKS_BY_TABLE))


def sales_audit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows that fail an audit, with their failure reasons."""
    sales = read_table(spark, data_dir, "csv_sales")
    return split_sales(sales, create_scratch_dir(spark, "audited-sales")).quarantined


def audit_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales keys within a file, distinguishing exact duplicates from conflicts."""
    return duplicates.find_duplicate_sales_keys(
        read_table(spark, data_dir, "csv_sales")
    )


def audit_duplicate_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate indicator keys within or across loads."""
    return duplicates.find_duplicate_indicator_keys(
        read_table(spark, data_dir, "indicator_values")
    )


def check_duplicate_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stop IDs within or across snapshots."""
    return duplicates.find_duplicate_stop_ids(read_table(spark, data_dir, "gtfs_stops"))


def check_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales rows with a missing required value."""
    return find_rule_violations(
        read_table(spark, data_dir, "csv_sales"), rules.SALES_AUDITS.rules
    )


def check_stop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops with a missing ID or coordinates outside the service area."""
    return find_rule_violations(
        read_table(spark, data_dir, "gtfs_stops"), rules.STOP_CHECKS.rules
    )


def check_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather readings with a missing required value or an out-of-range temperature."""
    readings = read_table(spark, data_dir, "weather_readings")
    return find_rule_violations(readings, rules.WEATHER_CHECKS.rules)


def check_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicator rows with a missing required value or an out-of-range value."""
    indicators = read_table(spark, data_dir, "indicator_values")
    return find_rule_violations(indicators, rules.INDICATOR_CHECKS.rules)


def gtfs_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in the GTFS tables that have no match in the same snapshot."""
    table_names = ("gtfs_stops", "gtfs_routes", "gtfs_trips", "gtfs_stop_times")
    return find_transit_orphans(*read_tables(spark, data_dir, table_names).values())


def redropped_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales files that were reloaded under a different name."""
    return duplicates.find_duplicate_files(read_table(spark, data_dir, "csv_sales"))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each source column of the models."""
    return union_all(
        profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in read_tables(spark, data_dir, rules.CHECKS_BY_TABLE).items()
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and size of the latest load for each source table of the models."""
    return union_all(
        summarise_loads(df).select(lit(name).alias("table_name"), "*")
        for name, df in read_tables(spark, data_dir, rules.CHECKS_BY_TABLE).items()
    )
