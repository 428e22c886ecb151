"""Graph analysis of a timetable snapshot: reachability, earliest arrival and centrality.

Each search iteration expands the whole frontier by one ride. To avoid enumerating pairs of stop
times, boardings are first aggregated per trip and then joined to that trip's stop times.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    lit,
    struct,
)

from tarnhouse.functions.times import parse_timetable_seconds
from tarnhouse.operators.joins import repeated_join
from tarnhouse.operators.ordering import with_previous
from tarnhouse.operators.pagerank import pagerank
from tarnhouse.operators.rows import create_local_df
from tarnhouse.storage.scratch import IntermediateTables, materialize

MORNING_DEPARTURE_S = 8 * 3600


def deduplicate_stop_times(stop_times: DataFrame) -> DataFrame:
    """Return distinct stop times with a non-null trip ID, stop ID and stop sequence."""
    return materialize(
        stop_times.dropna(subset=["trip_id", "stop_id", "stop_sequence"]).distinct()
    )


def find_main_hub(stop_times: DataFrame) -> str | None:
    """Return the stop ID with the most stop times (lowest ID on ties), or None for empty input."""
    busiest = (
        stop_times.groupBy("stop_id").count().orderBy(desc("count"), "stop_id").first()
    )
    return busiest.stop_id if busiest else None


def compute_min_rides(stop_times: DataFrame, origin: str) -> DataFrame:
    """Compute the minimum number of ``rides`` from ``origin`` to each stop; null if unreachable."""
    stop_times = stop_times.select("trip_id", "stop_id", "stop_sequence")
    with (
        repeated_join(stop_times, "stop_id") as join_on_stop,
        repeated_join(stop_times, "trip_id") as join_on_trip,
    ):

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            boardings = (
                join_on_stop(frontier)
                .groupBy("trip_id")
                .agg(
                    F.min("stop_sequence").alias("boarded_at"),
                    (F.min("cost") + 1).alias("cost"),
                )
            )
            return join_on_trip(boardings).filter(
                col("stop_sequence") > col("boarded_at")
            )

        return _compute_min_costs(
            stop_times, origin, 0, expand_frontier
        ).withColumnRenamed("cost", "rides")


def compute_earliest_arrivals(
    stop_times: DataFrame, origin: str, start_s: int = MORNING_DEPARTURE_S
) -> DataFrame:
    """Compute the earliest ``arrival_s`` at each stop, starting from ``origin`` at ``start_s``.

    Transfers are assumed to be instantaneous. Arrivals and departures with unparseable times are
    ignored, as are rides that would arrive before they depart.
    """

    def parse_times(time_col: str, output_col: str) -> DataFrame:
        seconds = parse_timetable_seconds(col(time_col)).alias(output_col)
        return stop_times.select(
            "trip_id", "stop_id", "stop_sequence", seconds
        ).dropna()

    def precedes_arrival(boarding: Column) -> Column:
        is_earlier_stop = boarding["stop_sequence"] < col("stop_sequence")
        return is_earlier_stop & (boarding["departure"] <= col("arrival"))

    with (
        repeated_join(
            parse_times("departure_time", "departure"), "stop_id"
        ) as join_departures,
        repeated_join(
            parse_times("arrival_time", "arrival"), "trip_id"
        ) as join_arrivals,
    ):

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            boardings = join_departures(frontier).filter(
                col("departure") >= col("cost")
            )
            arrivals = join_arrivals(_prune_dominated_boardings(boardings))
            reachable = arrivals.filter(exists("boardings", precedes_arrival))
            return reachable.withColumnRenamed("arrival", "cost")

        return _compute_min_costs(
            stop_times, origin, start_s, expand_frontier
        ).withColumnRenamed("cost", "arrival_s")


def compute_stop_pagerank(stop_times: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each stop's PageRank ``score``, with edges weighted by trip count."""
    stop_times = stop_times.select("trip_id", "stop_sequence", "stop_id")
    hops = with_previous(
        stop_times, ["trip_id"], ["stop_sequence", "stop_id"], "stop_id", "source"
    )
    edges = (
        hops.filter(col("source") != col("stop_id"))
        .groupBy("source", col("stop_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    scores = pagerank(
        stop_times.select(col("stop_id").alias("node")), edges, iterations
    )
    return scores.withColumnRenamed("node", "stop_id")


def _prune_dominated_boardings(boardings: DataFrame) -> DataFrame:
    """Collect each trip's ``boardings`` that are Pareto-optimal by stop sequence and departure.

    This leaves one boarding per trip unless its times are out of order, and at most one per second.
    """
    window = Window.partitionBy("trip_id").orderBy("departure")
    min_prior_sequence = F.min("stop_sequence").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        boardings.groupBy("trip_id", "departure")
        .agg(F.min("stop_sequence").alias("stop_sequence"))
        .withColumn(
            "useful", coalesce(col("stop_sequence") < min_prior_sequence, lit(True))
        )
        .filter("useful")
        .groupBy("trip_id")
        .agg(collect_list(struct("stop_sequence", "departure")).alias("boardings"))
    )


def _compute_min_costs(
    stop_times: DataFrame,
    origin: str,
    initial_cost: int,
    expand_frontier: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute each stop's minimum ``cost``, expanding from improved stops until convergence."""
    schema = {"stop_id": "string", "cost": "int"}
    initial_state = create_local_df(
        stop_times.sparkSession,
        [(origin, initial_cost, None)],
        schema | {"before": "int"},
    )
    cost_improved = ~col("cost").eqNullSafe(col("before"))
    with IntermediateTables() as intermediates:
        min_costs = intermediates.store(initial_state)
        while not (
            frontier := min_costs.filter(cost_improved).select(*schema)
        ).isEmpty():
            updated_costs = (
                min_costs.withColumn("before", col("cost"))
                .unionByName(
                    expand_frontier(frontier).select(*schema), allowMissingColumns=True
                )
                .groupBy("stop_id")
                .agg(F.min("cost").alias("cost"), F.min("before").alias("before"))
            )
            min_costs = intermediates.replace(min_costs, updated_costs)
        intermediates.keep(min_costs)
    return (
        stop_times.select("stop_id")
        .distinct()
        .join(min_costs.select(*schema), "stop_id", "left")
    )
