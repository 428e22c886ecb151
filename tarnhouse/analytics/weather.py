"""Gap detection for weather readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_add, date_sub, datediff, lag, to_date

from tarnhouse.models.silver import filter_valid_readings
from tarnhouse.schemas import LOCATION


def find_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Return the missing date ranges between days with valid readings, per location."""
    covered_days = filter_valid_readings(readings).select(
        *LOCATION, to_date("timestamp").alias("day")
    )
    prev_day = lag("day").over(Window.partitionBy(*LOCATION).orderBy("day"))
    return (
        covered_days.distinct()
        .withColumn("before", prev_day)
        .select(
            *LOCATION,
            date_add("before", 1).alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
            (datediff("day", "before") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )
