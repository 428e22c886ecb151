"""Freshness and load volume metrics for raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, max_by, to_date

from tarnhouse.schemas import load_time_column


def summarise_loads(df: DataFrame) -> DataFrame:
    """Return a one-row summary comparing a raw table's latest load day with its daily average."""
    load_time_col = load_time_column(df.columns)
    daily_df = df.groupBy(to_date(load_time_col)).agg(
        F.max(load_time_col).alias("loaded_at"), count("*").alias("rows")
    )
    return daily_df.agg(
        F.max("loaded_at").alias("last_loaded_at"),
        count("*").alias("load_days"),
        max_by("rows", "loaded_at").alias("last_day_rows"),
        avg("rows").alias("avg_day_rows"),
    )
