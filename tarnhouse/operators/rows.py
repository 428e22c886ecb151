"""Helpers for creating, unioning and filtering DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tarnhouse.schemas import Schema, to_ddl


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no tasks."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates; ``fill`` makes missing columns null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill), dfs)


def filter_to_max(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` equals its global maximum."""
    return rows.where(col(column) == rows.agg(F.max(column)).scalar())


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` values (nulls lowest).

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    other_columns = [
        column for column in rows.columns if column not in (*keys, *order_by)
    ]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("greatest")
    )
    return max_rows.select(*keys, "greatest.*").select(*rows.columns)


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank`` column.

    Spark plans this as a group limit on both sides of the shuffle, so each task sends at most
    ``limit`` rows per group (up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = rows.withColumn("rank", row_number).where(col("rank") <= limit)
    return top_rows.withColumn("rank", col("rank").cast("bigint"))


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all exact arithmetic is done."""
    decimal_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns(
        {name: col(name).cast("double") for name in decimal_columns}
    )
