"""Read input tables from a folder using their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.models import silver
from tarnhouse.operators.rows import filter_to_max
from tarnhouse.schemas import INPUT_TABLES, to_ddl
from tarnhouse.storage import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to the raw layout ``<data_dir>/<name>``."""
    schema = INPUT_TABLES[name]
    path = f"{data_dir}/{name}"
    if files.exists(spark, f"{path}.parquet"):
        path += ".parquet"
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid sales lines with their revenue, the input to most sales reports."""
    return silver.sales(read_table(spark, data_dir, "csv_sales"))


def read_latest_snapshots(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read the latest snapshot of each given transit table."""
    return [
        filter_to_max(read_table(spark, data_dir, name), "_ingested_at")
        for name in names
    ]
