"""Profile every column of a table in a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import NumericType

from tarnhouse.functions.sketches import distinct_sketch

# Pre-aggregate sketches into this many groups so that no task receives one from every input split.
_MERGE_GROUPS = 256


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based ``position``, and exact row and null counts."""
    non_null_counts = array(*map(count, df.columns)).alias("values")
    counts_df = df.agg(count("*").alias("row_count"), non_null_counts)
    return counts_df.select(
        "row_count", posexplode("values").alias("index", "filled")
    ).select(
        lit(df.columns)[col("index")].alias("column_name"),
        (col("index") + 1).alias("position"),
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts and its approximate distinct count."""
    partials_df = df.groupBy((spark_partition_id() % _MERGE_GROUPS).alias("_part")).agg(
        count("*").alias("rows"),
        array(*map(count, df.columns)).alias("filled"),
        array(*map(distinct_sketch, df.columns)).alias("sketches"),
    )
    column_stats = []
    for index, name in enumerate(df.columns):
        metrics = {
            "row_count": F.sum("rows"),
            "null_count": F.sum(col("rows") - col("filled")[index]),
            "approx_distinct": hll_sketch_estimate(
                hll_union_agg(col("sketches")[index])
            ),
        }
        fields = [
            coalesce(expr, lit(0)).alias(field) for field, expr in metrics.items()
        ]
        column_stats.append(struct(lit(name).alias("column_name"), *fields))
    return partials_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def exact_profile(df: DataFrame) -> DataFrame:
    """Return per-column row and null counts, plus ``abs_total`` if numeric, else ``distinct_count``."""
    column_stats = []
    for name, data_type in ((field.name, field.dataType) for field in df.schema):
        distinct_count = lit(None).cast("bigint")
        abs_total = lit(None).cast("double")
        if isinstance(data_type, NumericType):
            abs_total = coalesce(F.sum(F.abs(col(name).cast("double"))), lit(0.0))
        else:
            distinct_count = count_distinct(name)
        metrics = {
            "column_name": lit(name),
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "distinct_count": distinct_count,
            "abs_total": abs_total,
        }
        column_stats.append(
            struct(*[expr.alias(field) for field, expr in metrics.items()])
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
