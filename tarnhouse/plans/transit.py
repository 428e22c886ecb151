"""Transit pipeline: ingest zipped GTFS feeds and compute hub statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from tarnhouse.models import gold_transit, silver
from tarnhouse.models.views import publish_view
from tarnhouse.operators.rows import greatest_per_key
from tarnhouse.plans.lakehouse import Lakehouse, Outcome
from tarnhouse.quality.checks import OnFailure, audit
from tarnhouse.quality.rules import FEED_STOP_CHECKS
from tarnhouse.schemas import GTFS_STOPS
from tarnhouse.sources import gtfs, timetable
from tarnhouse.sources.archives import RECENCY_COLUMNS
from tarnhouse.storage.scratch import IntermediateTables
from tarnhouse.storage.table import Table


def feed_stops_table(lake: Lakehouse) -> Table:
    """Return the bronze table of each feed's current stops."""
    schema = {"feed": "string"} | GTFS_STOPS | {"bucket": "bigint"}
    return Table(lake.spark, lake.stored("bronze_feed_stops"), schema, ("bucket",))


def run_transit_pipeline(
    lake: Lakehouse,
    archives_df: DataFrame,
    on_failure: OnFailure = "report",
    num_buckets: int = 32,
) -> Outcome:
    """Land the archives' stops and replace each input feed's bronze stops with its latest snapshot.

    The latest snapshot is selected from the raw layer, so archives may arrive out of order or more
    than once. Feeds are hashed into ``num_buckets`` partitions; this must stay fixed for a table.
    Publishes the transit views with a ``feed`` column and returns statistics per feed and region.
    """
    table = feed_stops_table(lake)
    raw_path = lake.raw("gtfs")
    bucket = pmod(xxhash64("feed"), num_buckets)
    gtfs.land_feeds(archives_df, raw_path, ["stops"])
    snapshots_df = gtfs.list_landed_tables(lake.spark, raw_path).filter(
        col("entity") == "stops"
    )
    snapshots_df = snapshots_df.join(archives_df.select("feed"), "feed", "semi")
    with IntermediateTables() as intermediates:
        latest_df = intermediates.store(
            greatest_per_key(snapshots_df, ["feed"], RECENCY_COLUMNS)
        )
        stops_df = timetable.read_typed_records(
            latest_df, raw_path, "stops"
        ).withColumn("bucket", bucket)
        stops_df = intermediates.store(stops_df.select(*table.schema))
        violations = audit(stops_df, FEED_STOP_CHECKS, on_failure)

        # Take the feeds from the snapshot listing, because a latest snapshot may have no stops.
        table.replace_groups(latest_df.select("feed", bucket.alias("bucket")), stops_df)

    silver_stops_df = publish_view(
        "silver_transport_stops", silver.transport_stops(table.live(), keep=["feed"])
    )
    hubs_df = gold_transit.hub_analytics(silver_stops_df, by=["feed"])
    return Outcome(publish_view("gold_transport_hub_analytics", hubs_df), violations)
