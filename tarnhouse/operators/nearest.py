"""Exact nearest-neighbour search within a radius, without an all-pairs comparison.

A plain grid join compares all points in adjacent cells, which is quadratic in dense areas. Instead,
each position is compared with *cells*: a cell's lowest-id point is its candidate, and its bounding
box shows whether it could contain a better one. Only those cells are subdivided for the next pass,
so each position has few candidates at a time, regardless of the local density.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from tarnhouse.domain import BoundingBox
from tarnhouse.functions.geo import METRES_PER_DEGREE, distance_m, min_distance_to_box_m
from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.operators.rows import top_per_group, union_all
from tarnhouse.storage.scratch import materialize

# Each pass splits a cell into 2**_SPLIT_BITS parts along each axis.
_SPLIT_BITS = 2

# Subtracted from lower bounds so that floating-point error never pushes them above a true distance.
_TOLERANCE_M = 1e-6

_POSITION = ["lat", "lon"]


def nearest_neighbours(
    points: DataFrame, radius_m: int, area: BoundingBox
) -> DataFrame:
    """Return each point's nearest neighbour as ``nearest_id`` and ``distance_m``.

    ``points`` needs a unique ``id``, plus ``lat`` and ``lon``. Distances are compared in whole
    metres, with ties broken by lowest id. Both columns are null if no other point is within the
    radius. ``area`` must contain all points and must not include a pole or cross the date line.
    """
    points = materialize(points)
    positions = materialize(
        points.groupBy(*_POSITION).agg(
            F.min("id").alias("first"), F.count("*").alias("points")
        )
    )
    nearest_other = _find_nearest_other_position(
        positions.drop("points"), radius_m, area
    )

    # Co-located points are 0 m apart: by id, the first matches the second and the rest the first.
    second_points = top_per_group(points, _POSITION, ["id"], 2).filter(col("rank") == 2)
    position_stats = materialize(
        positions.join(
            second_points.select(*_POSITION, col("id").alias("second")),
            _POSITION,
            "left",
        ).join(nearest_other, "first", "left")
    )
    colocated_id = when(col("id") == col("first"), col("second")).otherwise(
        col("first")
    )
    best = least(
        when(colocated_id.isNotNull(), _make_candidate(lit(0), colocated_id)), "best"
    )
    return join_group_aggregates(
        points, position_stats, _POSITION, size="points"
    ).select("id", best["id"].alias("nearest_id"), best["metres"].alias("distance_m"))


def _make_candidate(metres: Column, point_id: Column) -> Column:
    """Build a candidate struct that sorts by rounded distance, then by id."""
    return struct(floor(metres + 0.5).cast("int").alias("metres"), point_id.alias("id"))


def _find_nearest_other_position(
    positions: DataFrame, radius_m: int, area: BoundingBox
) -> DataFrame:
    """Return each position's ``best`` candidate from any other position, keyed by ``first``."""
    # At this cell size, everything within the radius lies in the 3x3 grid around a position.
    cell_lat = 1.01 * (radius_m + 1) / METRES_PER_DEGREE
    cell_lon = cell_lat / math.cos(math.radians(max(abs(area.south), abs(area.north))))

    def cell_indices(depth: int) -> dict[str, Column]:
        scale = float(2 ** (_SPLIT_BITS * depth))
        return {
            "row": floor((col("lat") - area.south) / cell_lat * scale),
            "column": floor((col("lon") - area.west) / cell_lon * scale),
        }

    frontier = positions
    for axis, index in cell_indices(0).items():
        frontier = frontier.withColumn(axis, explode(sequence(index - 1, index + 1)))
    frontier = frontier.withColumn(
        "best", when(lit(False), _make_candidate(lit(0), col("first")))
    )

    results = []
    for depth in count():
        cells = _get_occupied_cells(
            positions.withColumns(cell_indices(depth)), _SPLIT_BITS if depth else 0
        )
        evaluated = materialize(
            _judge(frontier.join(cells, ["row", "column"]), radius_m)
        )
        results.append(evaluated.select("first", "best"))
        frontier = evaluated.filter("promising").drop("promising")
        if frontier.isEmpty():
            return union_all(results).groupBy("first").agg(F.min("best").alias("best"))


def _get_occupied_cells(indexed_positions: DataFrame, parent_bits: int) -> DataFrame:
    """Return the non-empty cells, keyed by the ``row`` and ``column`` of their parent cell."""
    cell = struct(
        "row",
        "column",
        F.count("*").alias("positions"),
        F.min(struct("first", *_POSITION)).alias("point"),
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
    )
    cells = indexed_positions.groupBy("row", "column").agg(cell.alias("cell"))
    return cells.withColumns(
        {axis: shiftright(axis, parent_bits) for axis in ("row", "column")}
    )


def _judge(candidates: DataFrame, radius_m: int) -> DataFrame:
    """Update each position's best candidate and flag the cells that could contain a better one."""
    lat = col("lat")
    lon = col("lon")
    cell = col("cell")
    point = col("cell.point")
    candidate = _make_candidate(
        distance_m(lat, lon, point["lat"], point["lon"]), point["first"]
    )
    is_valid = (col("offer.metres") <= radius_m) & (point["first"] != col("first"))
    best = F.min(least("best", when(is_valid, col("offer")))).over(
        Window.partitionBy("first")
    )

    lower_bound = _make_candidate(
        min_distance_to_box_m(lat, lon, cell) - _TOLERANCE_M, point["first"]
    )
    can_improve = col("best").isNull() | (lower_bound < col("best"))
    should_split = (
        (cell["positions"] > 1) & (lower_bound["metres"] <= radius_m) & can_improve
    )
    return (
        candidates.withColumn("offer", candidate)
        .withColumn("best", best)
        .withColumn("promising", should_split)
        .filter(col("promising") | (col("offer") == col("best")))
        .select("first", *_POSITION, "cell.row", "cell.column", "best", "promising")
    )
