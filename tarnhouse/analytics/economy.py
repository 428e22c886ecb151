"""Compare economic indicator values across loads and sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, try_divide

from tarnhouse.quality.rules import INDICATORS_UNIQUE

_KEY = ["country_code", "year"]


def revisions(indicator_values: DataFrame) -> DataFrame:
    """Return each change in an indicator value between consecutive loads that include it."""
    keys = INDICATORS_UNIQUE.columns
    window = Window.partitionBy(*keys).orderBy("ingestion_dt")
    return (
        indicator_values.dropna(subset=["year", "value"])
        .groupBy(*keys, "ingestion_dt")
        .agg(F.max("value").alias("value"))
        .withColumn("previous_ingestion_dt", lag("ingestion_dt").over(window))
        .withColumn("previous_value", lag("value").over(window))
        .filter(col("value") != col("previous_value"))
        .withColumn("difference", col("value") - col("previous_value"))
    )


def compare_population_sources(
    statistics: DataFrame, indicator_values: DataFrame
) -> DataFrame:
    """Compare yearly population in the unpivoted statistics table against the raw indicators."""
    statistics_rows = statistics.filter(
        (col("dataset") == "population") & col("time").rlike(r"^\d{4}\z")
    ).withColumns({"country_code": col("geo"), "year": col("time").try_cast("int")})
    indicator_rows = indicator_values.filter(col("indicator_name") == "population")

    statistics_pop = col("statistics_population")
    indicator_pop = col("indicator_population")
    return (
        _get_latest_values(statistics_rows, "run_at", "statistics_population")
        .join(
            _get_latest_values(indicator_rows, "ingestion_dt", "indicator_population"),
            _KEY,
            "full",
        )
        .withColumn(
            "gap_pct", try_divide(statistics_pop - indicator_pop, indicator_pop) * 100
        )
    )


def _get_latest_values(df: DataFrame, load_time_col: str, output_col: str) -> DataFrame:
    """Return the latest value per key. Ties use the maximum, to prefer totals over subgroups."""
    latest_value = F.max(struct(load_time_col, "value"))["value"]
    return (
        df.dropna(subset=["year", "value"])
        .groupBy(*_KEY)
        .agg(latest_value.alias(output_col))
    )
