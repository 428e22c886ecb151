"""PageRank over a weighted, directed graph.

Score lost to damping or to dangling nodes is redistributed evenly across all nodes. Summing it
would take a separate job per iteration, so a virtual *teleport node* accumulates it: whenever a
node receives a contribution, the teleport node receives the fraction that won't be passed along its
edges. Each iteration is then one join and one aggregation, and several run as a single query.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tarnhouse.operators.joins import join_group_aggregates, repeated_join
from tarnhouse.storage.scratch import IntermediateTables, materialize

_ITERATIONS_PER_QUERY = 7


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges with ``source``, ``target`` and ``weight``.

    Scores start uniform and sum to 1. A node with no outgoing edges spreads its score to all nodes.
    """
    teleport_key = _key(lit(None).cast(nodes.schema["node"].dataType))
    transitions = _build_transitions(nodes, edges, teleport_key, damping)

    target = col("target").alias("node")
    incoming_score = F.sum(col("score") * col("share"))
    # The teleport node's outgoing shares are the uniform initial scores.
    scores = transitions.filter(col("node.id").isNull()).select(
        target, col("share").alias("score")
    )
    with IntermediateTables() as intermediates, repeated_join(
        transitions, "node"
    ) as join_transitions:
        scores = checkpoint = intermediates.store(scores)
        for remaining in reversed(range(iterations)):
            scores = (
                join_transitions(scores)
                .groupBy(target)
                .agg(incoming_score.alias("score"))
            )
            if remaining % _ITERATIONS_PER_QUERY == 0:
                scores = checkpoint = intermediates.replace(checkpoint, scores)
        intermediates.keep(checkpoint)
    return scores.select(col("node.id").alias("node"), "score").dropna()


def _key(node: Column) -> Column:
    """Wrap an id in a struct to get a null-safe join key, as the teleport node's id is null."""
    return struct(node.alias("id"))


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, teleport_key: Column, damping: float
) -> DataFrame:
    """Return the ``share`` of score each ``node`` sends to a ``target``, teleport node included."""
    out_edges = materialize(edges.withColumnRenamed("source", "node"))
    degrees = materialize(
        nodes.unionByName(out_edges.select("node", "weight"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), count("weight").alias("links"))
    )
    edge_transitions = join_group_aggregates(
        out_edges, degrees, ["node"], size="links"
    ).select(
        _key(col("node")).alias("node"),
        "target",
        (damping * col("weight") / col("out_weight")).alias("share"),
    )
    from_teleport = degrees.select(
        teleport_key, "node", lit(1 / max(degrees.count(), 1))
    )
    to_nodes = edge_transitions.union(from_teleport)

    teleport_share = when(col("links") > 0, 1 - damping).otherwise(1.0).alias("leak")
    to_teleport = (
        to_nodes.join(
            degrees.select(col("node").alias("target"), teleport_share), "target"
        )
        .groupBy("node")
        .agg(teleport_key, F.sum(col("share") * col("leak")))
    )
    return materialize(
        to_nodes.withColumn("target", _key(col("target"))).union(to_teleport)
    )
