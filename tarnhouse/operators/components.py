"""Connected components of an undirected graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with the
graph's diameter, whereas label propagation needs one iteration per hop.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    xxhash64,
)

from tarnhouse.session import shuffle_partitions
from tarnhouse.storage.scratch import IntermediateTables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its component's minimum node.

    The minimum node is the ``component`` ID and has no output row of its own. Nodes may be of any
    orderable type.
    """
    with IntermediateTables() as intermediates:
        edges = intermediates.store(_canonicalize_edges(input_edges))
        while not _has_converged(edges):
            edges = intermediates.replace(edges, _large_star(edges))
            edges = intermediates.replace(edges, _small_star(edges))
        intermediates.keep(edges)
    return edges.select(col("a").alias("node"), col("b").alias("component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``a > b``, dropping self-loops and duplicates."""
    oriented_edges = edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    return oriented_edges.filter(col("a") != col("b")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of ``a`` and its neighbours, using salting to avoid skew."""
    num_salts = shuffle_partitions(edges.sparkSession)
    salted_edges = edges.withColumn("salt", pmod(xxhash64("b"), num_salts))
    min_node = least("a", F.min(F.min("b")).over(Window.partitionBy("a"))).alias(
        "least"
    )
    return salted_edges.join(
        salted_edges.groupBy("a", "salt").agg(min_node), ["a", "salt"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.union(
        edges.select(col("b").alias("a"), col("a").alias("b"))
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(col("b") > col("a"))
    return larger_neighbours.select(
        col("b").alias("a"), col("least").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    node = explode(array("a", "b")).alias("a")
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(node, col("least").alias("b"))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return nodes.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
