"""Gold model built on the silver transport stops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tarnhouse.functions.numbers import rounded_quotient, fixed_point_sum

# Number of decimal places of a coordinate that a double represents reliably.
_COORDINATE_SCALE = 12


def hub_analytics(stops: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct stops and fare zones, and average the coordinates of all rows, by region."""
    return stops.groupBy(*by, "region").agg(
        count_distinct("stop_id").alias("total_stops"),
        count_distinct("zone_id").alias("total_zones"),
        _mean_coordinate("stop_lat").alias("avg_latitude"),
        _mean_coordinate("stop_lon").alias("avg_longitude"),
    )


def _mean_coordinate(column: str) -> Column:
    total = fixed_point_sum(col(column), _COORDINATE_SCALE)
    return rounded_quotient(
        total, count("*").cast("decimal(19,0)") * 10**_COORDINATE_SCALE, 4
    )
