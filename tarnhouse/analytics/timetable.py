"""Reports on one snapshot of a transit timetable.

Neither side of a join on ``trip_id`` is pre-aggregated by that key alone. Both sides therefore read
directly from a shuffle, which adaptive query execution (AQE) requires to split skewed partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    lag,
    struct,
)

from tarnhouse.domain import SERVICE_AREA, BoundingBox
from tarnhouse.functions.geo import is_in_box
from tarnhouse.functions.times import parse_timetable_seconds
from tarnhouse.models import silver
from tarnhouse.operators.nearest import nearest_neighbours
from tarnhouse.operators.rows import top_per_group
from tarnhouse.storage.scratch import materialize

WALKING_DISTANCE_M = 500


def summarize_routes(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return each route's trip and stop counts, and its first and last departure in seconds."""
    departure = parse_timetable_seconds(col("departure_time"))
    trip_stops = stop_times.groupBy("trip_id", "stop_id").agg(
        F.min(departure).alias("first"), F.max(departure).alias("last")
    )
    route_stats = (
        _get_route_trips(trips)
        .join(trip_stops, "trip_id")
        .groupBy("route_id")
        .agg(
            count_distinct("stop_id").alias("stops"),
            F.min("first").alias("first_departure_s"),
            F.max("last").alias("last_departure_s"),
        )
    )
    trip_counts = (
        _get_route_trips(trips).groupBy("route_id").agg(count("*").alias("trips"))
    )
    return (
        routes.dropna(subset="route_id")
        .groupBy("route_id")
        .agg(F.min("route_type").alias("route_type"))
        .join(trip_counts, "route_id", "left")
        .join(route_stats, "route_id", "left")
        .fillna(0, ["trips", "stops"])
    )


def find_busiest_stops(
    stops: DataFrame, trips: DataFrame, stop_times: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` stops per region by trip count, with their route counts."""
    trip_stops = stop_times.select("stop_id", "trip_id").dropna().distinct()
    regions = silver.transport_stops(stops).select("region", "stop_id").distinct()
    trip_counts = (
        trip_stops.groupBy("stop_id")
        .agg(count("*").alias("trips"))
        .join(regions, "stop_id")
    )
    busiest = materialize(
        top_per_group(trip_counts, ["region"], [desc("trips"), "stop_id"], top_n)
    )

    # Count routes only for the busiest stops, of which there are at most ``top_n`` per region.
    route_counts = (
        trip_stops.join(broadcast(busiest), "stop_id", "semi")
        .join(_get_route_trips(trips), "trip_id")
        .groupBy("stop_id")
        .agg(count_distinct("route_id").alias("routes"))
    )
    report = busiest.join(route_counts, "stop_id", "left").fillna(0, ["routes"])
    return report.select("region", "rank", "stop_id", "trips", "routes")


def compute_headways(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute headway statistics per stop, route, direction and service ID.

    Departure times are deduplicated, which limits each window partition to one row per second.
    """
    route_keys = ["route_id", "direction_id", "service_id"]
    departure = parse_timetable_seconds(col("departure_time")).alias("departure")
    departures = stop_times.select("trip_id", "stop_id", departure).dropna()
    prev_departure = lag("departure").over(
        Window.partitionBy("stop_id", *route_keys).orderBy("departure")
    )
    return (
        departures.join(trips.select("trip_id", *route_keys).distinct(), "trip_id")
        .select("stop_id", *route_keys, "departure")
        .distinct()
        .withColumn("wait", col("departure") - prev_departure)
        .groupBy("stop_id", *route_keys)
        .agg(
            count("*").alias("departures"),
            F.min("wait").alias("min_wait_s"),
            F.max("wait").alias("max_wait_s"),
            avg("wait").alias("avg_wait_s"),
        )
        .filter(col("departures") > 1)
    )


def get_stop_positions(stops: DataFrame, area: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Return one position per stop in ``area``, keeping the lowest latitude, then longitude."""
    is_valid = col("stop_id").isNotNull() & is_in_box(
        area, col("stop_lat"), col("stop_lon")
    )
    position = F.min(struct("stop_lat", "stop_lon")).alias("position")
    return (
        stops.filter(is_valid)
        .groupBy("stop_id")
        .agg(position)
        .select("stop_id", "position.*")
    )


def find_nearest_stops(
    stops: DataFrame,
    radius_m: int = WALKING_DISTANCE_M,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Find each stop's nearest neighbour within ``radius_m``.

    A distance of 0 m suggests a duplicate platform; null indicates an isolated stop.
    """
    points = get_stop_positions(stops, area).toDF("id", "lat", "lon")
    nearest = nearest_neighbours(points, radius_m, area)
    return nearest.withColumnsRenamed(
        {"id": "stop_id", "nearest_id": "nearest_stop_id"}
    )


def _get_route_trips(trips: DataFrame) -> DataFrame:
    return trips.select("route_id", "trip_id").dropna().distinct()
