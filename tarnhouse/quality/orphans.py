"""Referential integrity checks for the transit tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tarnhouse.operators.rows import union_all


def find_unmatched_ids(
    source_df: DataFrame, reference_df: DataFrame, id_col: str
) -> DataFrame:
    """Count rows per ID in ``source_df`` that has no match in the same ``reference_df`` snapshot.

    Both sides are reduced to one row per join key first, so hot keys don't cause skew.
    """
    join_keys = ["_ingested_at", id_col]
    id_counts_df = source_df.filter(col(id_col).isNotNull()).groupBy(*join_keys).count()
    return id_counts_df.join(
        reference_df.select(*join_keys).distinct(), join_keys, "anti"
    ).select(
        "_ingested_at", col(id_col).alias("missing_id"), col("count").alias("row_count")
    )


def find_transit_orphans(
    stops_df: DataFrame,
    routes_df: DataFrame,
    trips_df: DataFrame,
    stop_times_df: DataFrame,
) -> DataFrame:
    """Find all unmatched IDs across a feed's four tables, by snapshot and problem type."""
    orphans_by_problem = {
        "call_without_trip": find_unmatched_ids(stop_times_df, trips_df, "trip_id"),
        "call_without_stop": find_unmatched_ids(stop_times_df, stops_df, "stop_id"),
        "trip_without_route": find_unmatched_ids(trips_df, routes_df, "route_id"),
        "trip_without_calls": find_unmatched_ids(trips_df, stop_times_df, "trip_id"),
    }
    return union_all(
        orphans_df.select(
            "_ingested_at", lit(problem).alias("problem"), "missing_id", "row_count"
        )
        for problem, orphans_df in orphans_by_problem.items()
    )
