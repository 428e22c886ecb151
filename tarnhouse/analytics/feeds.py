"""Reports on the latest archive of each GTFS feed. IDs are scoped to their feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    get,
    sequence,
    struct,
    unix_date,
)

from tarnhouse.functions.fingerprints import multiset_fingerprint
from tarnhouse.functions.times import parse_compact_date
from tarnhouse.operators.components import connected_components
from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.sources.archives import read_entity_records, unpack_latest
from tarnhouse.storage.scratch import materialize

# The weekday columns of a GTFS calendar, and the transfer type that forbids a transfer.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
NO_TRANSFER = "3"


def count_trips_per_day(archives: DataFrame) -> DataFrame:
    """Count scheduled services and trips per feed and service date.

    Trips with the same set of services run on the same days, so only one representative per set is
    expanded to dates. A trip listed under several services still counts once per day.
    """
    chunks = unpack_latest(archives, ["calendar", "trips"])
    service_dates = materialize(_expand_service_dates(chunks))

    raw_trips = read_entity_records(chunks, "trips", ["trip_id", "service_id"]).drop(
        "run_at"
    )
    trips = materialize(raw_trips.dropna().distinct())
    representative_trips = (
        trips.groupBy("feed", "trip_id")
        .agg(multiset_fingerprint(["service_id"]).alias("services"))
        .groupBy("feed", "services")
        .agg(F.min("trip_id").alias("trip_id"), count("*").alias("trips"))
    )
    day_keys = ["feed", "service_date"]
    trip_counts = (
        trips.join(representative_trips, ["feed", "trip_id"])
        .join(service_dates, ["feed", "service_id"])
        .select(*day_keys, "trip_id", "trips")
        .distinct()
        .groupBy(*day_keys)
        .agg(F.sum("trips").alias("trips"))
    )
    service_counts = service_dates.groupBy(*day_keys).agg(count("*").alias("services"))
    return service_counts.join(trip_counts, day_keys, "left").fillna(0, ["trips"])


def find_interchanges(archives: DataFrame) -> DataFrame:
    """Cluster each feed's stops by transfer links, using the minimum stop ID as the cluster ID."""
    chunks = unpack_latest(archives, ["stops", "transfers"])

    def build_node_key(stop_id_col: str) -> Column:
        return struct("feed", col(stop_id_col).alias("stop_id"))

    valid_stops = read_entity_records(chunks, "stops", ["stop_id"]).dropna()
    nodes = materialize(
        valid_stops.select(build_node_key("stop_id").alias("node")).distinct()
    )
    edges = (
        read_entity_records(
            chunks, "transfers", ["from_stop_id", "to_stop_id", "transfer_type"]
        )
        .filter(~col("transfer_type").eqNullSafe(NO_TRANSFER))
        .select(
            build_node_key("from_stop_id").alias("a"),
            build_node_key("to_stop_id").alias("b"),
        )
        .join(nodes.toDF("a"), "a", "semi")
        .join(nodes.toDF("b"), "b", "semi")
    )
    clustered = nodes.join(connected_components(edges), "node", "left").select(
        "node.*", coalesce("component", "node")["stop_id"].alias("cluster_id")
    )
    cluster_keys = ["feed", "cluster_id"]
    sizes = materialize(
        clustered.groupBy(*cluster_keys).agg(count("*").alias("cluster_size"))
    )
    return join_group_aggregates(clustered, sizes, cluster_keys, size="cluster_size")


def _expand_service_dates(chunks: DataFrame) -> DataFrame:
    """Expand the calendar to one row per feed, service and active ``service_date``."""
    start, end = (parse_compact_date(col(name)) for name in ("start_date", "end_date"))
    periods = (
        read_entity_records(
            chunks, "calendar", ["service_id", "start_date", "end_date", *WEEKDAYS]
        )
        .select(
            "feed",
            "service_id",
            array(*[col(weekday) == "1" for weekday in WEEKDAYS]).alias("weekdays"),
            unix_date(start).alias("start"),
            unix_date(end).alias("end"),
        )
        .filter(col("service_id").isNotNull() & (col("start") <= col("end")))
        .distinct()
    )
    return (
        periods.withColumn("day", explode(sequence("start", "end")))
        .withColumn("service_date", date_from_unix_date("day"))
        .filter(get("weekdays", F.weekday("service_date")))
        .select("feed", "service_id", "service_date")
        .distinct()
    )
