import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    isnull,
    lag,
    lit,
    rank,
    spark_partition_id,
    when,
)

from tarnhouse.domain import SERVICE_AREA
from tarnhouse.operators import joins, ordering
from tarnhouse.operators.components import connected_components
from tarnhouse.operators.nearest import nearest_neighbours
from tarnhouse.operators.pagerank import pagerank
from tests.brute_force import find_connected_components
from tests.compare import assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half the rows have a null key, and other keys have a few rows each."""
    key = when(col("id") % 2 == 0, col("id") % 1000)
    df = spark.range(0, 40_000, 1, 16)
    return df.select("id", key.alias("key"), (col("id") % 7).alias("n"))


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_running_totals_match_window_sum(skewed, group_by):
    order_by = [desc("n"), "id"]
    window = Window.partitionBy(*group_by)
    result_df = ordering.with_running_totals(
        skewed, order_by, {"n": col("n")}, group_by
    )
    expected_df = skewed.select(
        "*", F.sum("n").over(window.orderBy(*order_by)), F.sum("n").over(window)
    )
    assert_rows_equal(result_df, collect_rows(expected_df))
    assert get_max_partition_fraction(result_df) < 0.5


def test_with_previous_matches_lag_across_partition_boundaries(skewed):
    result_df = ordering.with_previous(skewed, ["key"], ["n", "id"], "id", "before")
    expected_df = skewed.select(
        "*", lag("id").over(Window.partitionBy("key").orderBy("n", "id"))
    )
    assert_rows_equal(result_df, collect_rows(expected_df))


def test_preceding_weight_matches_rank_with_many_ties(skewed):
    result_df = ordering.with_preceding_weight(
        skewed, [isnull("key"), -col("key")], lit(1)
    )
    expected_df = skewed.select(
        "*", rank().over(Window.orderBy(desc_nulls_last("key"))) - 1
    )
    assert_rows_equal(result_df, collect_rows(expected_df))


def test_join_group_aggregates_preserves_duplicates_and_mitigates_skew(skewed):
    keys_df = skewed.select("key")
    joined_df = joins.join_group_aggregates(
        keys_df, keys_df.groupBy("key").count(), ["key"], "count"
    )
    assert_rows_equal(
        joined_df,
        collect_rows(keys_df.select("*", count("*").over(Window.partitionBy("key")))),
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def test_repeated_join_distributes_hot_key_across_partitions(spark, skewed):
    df = skewed.fillna(1)
    lookup_df = spark.range(0, 1000).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    with joins.repeated_join(df, "key") as join:
        assert_rows_equal(join(lookup_df), collect_rows(df.join(lookup_df, "key")))
        assert get_max_partition_fraction(join(lookup_df)) < 0.3


@pytest.mark.parametrize("key", ["key", "id"], ids=["hot key", "no hot key"])
def test_repeated_join_does_not_reshuffle_cached_side(spark, skewed, capsys, key):
    with joins.repeated_join(skewed.fillna(1), key) as join:
        join(spark.range(0, 1000).toDF(key)).explain()
    plan_above_cache = capsys.readouterr().out.partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_connected_components_on_chain_star_and_random_graphs(table):
    rng = random.Random(2)
    chain = rng.sample(range(1000), 1000)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(5000, leaf) for leaf in range(2000, 3000)]
    edges += [
        (rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(250)
    ]
    edges += [(7000, 7000), (7001, 7002), (7002, 7001), (7001, 7002)]
    expected = [
        (node, min_node)
        for node, min_node in find_connected_components(edges).items()
        if node != min_node
    ]
    assert_rows_equal(
        connected_components(table({"a": "int", "b": "int"}, *edges)), expected
    )


def test_pagerank_matches_power_iteration(table):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 5)]
    adjacency = np.zeros((5, 5))
    for source, destination, weight in edges:
        adjacency[source, destination] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(6):
        scores = 0.03 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges_df = table({"source": "int", "target": "int", "weight": "bigint"}, *edges)
    result_df = pagerank(table({"node": "int"}, *zip(range(5))), edges_df, iterations=6)
    assert_rows_equal(result_df, enumerate(scores.tolist()))


def get_distance_metres(origin: tuple, destination: tuple) -> int:
    (lat, lon), (other_lat, other_lon) = map(math.radians, origin), map(
        math.radians, destination
    )
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    )
    central_angle = 2 * math.asin(
        math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lon_term)
    )
    return math.floor(6_371_000 * central_angle + 0.5)


def test_nearest_neighbours_match_brute_force(table):
    rng = random.Random(3)
    positions = [(50.2, 14.6)] * 20 + [(49.8, 14.0), (49.8001, 14.0), (50.3, 14.9)]
    for spread in (0.2, 0.005, 0.0001, 0.000002):
        offsets = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(250)]
        positions += [
            (50.05 + spread * dlat, 14.45 + spread * dlon) for dlat, dlon in offsets
        ]
    rng.shuffle(positions)
    points = {f"p{i}": position for i, position in enumerate(positions)}

    expected = []
    for point_id, origin in points.items():
        distances = [
            (get_distance_metres(origin, points[other]), other)
            for other in points
            if other != point_id
        ]
        metres, nearest = min(distances)
        expected.append(
            (point_id, nearest, metres) if metres <= 500 else (point_id, None, None)
        )

    schema = {"id": "string", "lat": "double", "lon": "double"}
    points_df = table(
        schema, *[(point_id, *position) for point_id, position in points.items()]
    )
    assert_rows_equal(nearest_neighbours(points_df, 500, SERVICE_AREA), expected)
