"""Link the connected components within each group without enumerating all pairs.

Each group is split into blocks of bounded size. Within a block, a graph traversal skips visited
members, so a block of duplicates needs only one comparison and one link per member.
For large groups, a few *pivots* (the ``scout`` column) are replicated to every block to connect
them. Only members left outside the group's main component are then compared across blocks.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tarnhouse.llm.batches import flatten_bytes, map_groups, run_bounds
from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.storage.scratch import IntermediateTables

# Takes a member index and candidate indices in a block; returns a mask of matching candidates.
Test = Callable[[int, np.ndarray], np.ndarray]

# Builds the match predicate for a block from its concatenated payloads and their offsets.
Matcher = Callable[[np.ndarray, np.ndarray], Test]

_BLOCK_BYTES = 8 * 2**20
_NUM_PIVOTS = 16


def link_within_groups(
    members: DataFrame, matcher: Matcher, block_rows: int, results: IntermediateTables
) -> DataFrame:
    """Return links (``a``, ``b``) with the same connected components as all matching pairs.

    ``members`` needs ``group``, ``id`` and a binary ``payload``. Links are stored in ``results``.
    """
    num_blocks = ceil(
        greatest(count("*") / block_rows, F.sum(octet_length("payload")) / _BLOCK_BYTES)
    )
    with IntermediateTables() as scratch:
        members = scratch.store(members)
        group_sizes = members.groupBy("group").agg(
            count("*").alias("size"), num_blocks.alias("blocks")
        )
        group_sizes = scratch.store(group_sizes.filter(col("size") > 1))
        is_pivot = pmod(xxhash64("group", "id"), col("size")) < _NUM_PIVOTS
        block_ids = when(is_pivot, _all_buckets("blocks")).otherwise(
            array(_hash_bucket("blocks"))
        )
        blocks = join_group_aggregates(members, group_sizes, ["group"], "size")
        blocks = blocks.withColumn("scout", is_pivot).withColumn(
            "block", explode(block_ids)
        )
        links = results.store(_build_spanning_links(blocks, matcher))

        large_groups = group_sizes.filter(col("blocks") > 1)
        if large_groups.isEmpty():
            return links.select("a", "b")
        members = scratch.store(
            join_group_aggregates(
                members, scratch.store(large_groups), ["group"], "size"
            )
        )
        unlinked = scratch.store(_find_unlinked_members(members, links, scratch))
        bucket_counts = unlinked.groupBy("group").agg(
            F.max("size").alias("rows"), num_blocks.alias("parties")
        )
        cross_blocks = _build_cross_blocks(
            members, unlinked, scratch.store(bucket_counts)
        )
        return links.union(
            results.store(_build_spanning_links(cross_blocks, matcher))
        ).select("a", "b")


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("id"), col(count_col))


def _all_buckets(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _find_unlinked_members(
    members: DataFrame, links: DataFrame, scratch: IntermediateTables
) -> DataFrame:
    """Return members not linked to their group's hub, the root with the most links."""
    links = links.withColumnRenamed("a", "id").join(members, ["group", "id"], "semi")
    links = scratch.store(links)
    hubs = links.groupBy("group", "b").count().groupBy("group")
    hub = max_by("b", struct("count", "b")).alias("hub")
    hubs = scratch.store(hubs.agg(hub, F.sum("count").alias("links")))
    linked = join_group_aggregates(links, hubs, ["group"], "links").filter(
        col("b") == col("hub")
    )
    linked = linked.select("group", "id").union(hubs.select("group", "hub"))
    return members.join(linked, ["group", "id"], "anti")


def _build_cross_blocks(
    members: DataFrame, unlinked: DataFrame, bucket_counts: DataFrame
) -> DataFrame:
    """Build a block for each pairing of an original block and a bucket of unlinked members."""

    def assign_blocks(df: DataFrame, block: Column, bucket: Column) -> DataFrame:
        df = join_group_aggregates(df, bucket_counts, ["group"], "rows")
        df = df.withColumn("block", block).withColumn("party", bucket)
        cross_block_id = col("block") * col("parties") + col("party")
        return df.withColumns({"block": cross_block_id, "scout": lit(False)})

    replicated = assign_blocks(
        members, _hash_bucket("blocks"), explode(_all_buckets("parties"))
    )
    return replicated.unionByName(
        assign_blocks(
            unlinked, explode(_all_buckets("blocks")), _hash_bucket("parties")
        )
    )


def _build_spanning_links(blocks: DataFrame, matcher: Matcher) -> DataFrame:
    """Link each member ``a`` to the root ``b``, the first member of its component in its block.

    Members are sorted pivots first, then by ID, so a group's blocks tend to choose the same root.
    """

    def link_blocks(chunk: pa.RecordBatch) -> dict:
        groups = chunk["group"].to_numpy()
        ids = chunk["id"].to_numpy()
        is_non_pivot = ~chunk["scout"].to_numpy(zero_copy_only=False)
        data, bounds = flatten_bytes(chunk["payload"])
        roots = np.empty_like(ids)
        for start, end in pairwise(
            run_bounds(groups, chunk["block"].to_numpy()).tolist()
        ):
            offsets = bounds[start : end + 1]
            predicate = matcher(data[offsets[0] : offsets[-1]], offsets - offsets[0])
            order = np.lexsort([ids[start:end], is_non_pivot[start:end]])
            roots[start:end] = ids[start + _find_component_roots(order, predicate)]
        is_linked = roots != ids
        return {"group": groups[is_linked], "a": ids[is_linked], "b": roots[is_linked]}

    df = blocks.select("group", "block", "scout", "id", "payload")
    schema = "group bigint, a bigint, b bigint"
    return map_groups(df, ["group", "block"], "payload", link_blocks, schema)


def _find_component_roots(unvisited: np.ndarray, predicate: Test) -> np.ndarray:
    roots = np.arange(len(unvisited))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = predicate(frontier.pop(), unvisited)
            matches = unvisited[is_match]
            unvisited = unvisited[~is_match]
            roots[matches] = root
            frontier.extend(matches)
    return roots
