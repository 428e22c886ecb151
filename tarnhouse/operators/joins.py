"""Null-safe joins, and salted joins for skewed keys.

Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a
shuffle, and only at map task boundaries. The salted joins here cover the remaining cases, mainly a
large side that is partitioned once and joined repeatedly.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tarnhouse.operators.sizing import can_broadcast
from tarnhouse.session import shuffle_partitions

_SALT = "_salt"

# Hot keys are split into salt buckets no larger than 1/N of an average shuffle partition.
_BUCKETS_PER_PARTITION = 4

# Keys with fewer rows than this aren't worth salting, regardless of their share of the data.
_MIN_BUCKET_ROWS = 1000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a ``Table.upsert`` merge function that replaces existing rows matching on ``keys``."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        updated_keys_df = updates_df.select(*keys).distinct()
        return null_safe_join(existing_df, updated_keys_df, keys, "anti").unionByName(
            updates_df
        )

    return merge


class _KeySalter:
    """Salts the hot keys of a join, given per-key row counts in the ``size`` column.

    Only keys above a fixed share of all rows are collected to the driver, so there are at most
    ``_BUCKETS_PER_PARTITION`` per shuffle partition, regardless of the data. If there are no hot
    keys, both sides are left unchanged. ``on`` lists the join columns.
    """

    def __init__(self, counts_df: DataFrame, keys: Sequence[str], size: str):
        target_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(
            counts_df.sparkSession
        )
        max_rows = greatest(
            counts_df.agg(F.sum(size)).scalar() / target_buckets, lit(_MIN_BUCKET_ROWS)
        )
        hot_df = counts_df.withColumn("_pieces", col(size) / max_rows).filter(
            col("_pieces") > 1
        )
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, exponent in hot_df.select(
            xxhash64(*keys), ceil(log2("_pieces"))
        ).collect():
            hashes_by_bucket_count[2**exponent].append(key_hash)

        self.on = [*keys, _SALT] if hashes_by_bucket_count else list(keys)
        self._pieces = lit(1)
        for count, hashes in hashes_by_bucket_count.items():
            self._pieces = when(xxhash64(*keys).isin(hashes), count).otherwise(
                self._pieces
            )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        Hashing the partition ID also spreads duplicate rows, and is stable across task retries.
        """
        if _SALT not in self.on:
            return rows
        salt = pmod(xxhash64(spark_partition_id(), *rows.columns), self._pieces).cast(
            "int"
        )
        return rows.withColumn(_SALT, when(self._pieces > 1, salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        if _SALT not in self.on:
            return lookup_df
        return lookup_df.withColumn(_SALT, explode(sequence(lit(0), self._pieces - 1)))


def join_group_aggregates(
    rows: DataFrame,
    aggregates_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's aggregates without shuffling a large group to a single task.

    ``aggregates_df`` is a materialized table with one row per group and the group's row count in
    the ``size`` column. It is broadcast if small enough; otherwise hot keys are salted. The join is
    null-safe.
    """
    if can_broadcast(aggregates_df):
        return null_safe_join(rows, broadcast(aggregates_df), keys, how)
    salter = _KeySalter(aggregates_df, keys, size)
    salted_df = salter.scatter(rows)
    replicated_df = salter.replicate(aggregates_df)
    return null_safe_join(salted_df, replicated_df, salter.on, how).drop(_SALT)


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare ``rows`` for repeated inner joins on ``key`` and yield the join function.

    The rows are salted, repartitioned, sorted and cached once, so each join only shuffles the other
    side. Caching preserves lineage, so partitions lost with an executor are recomputed.
    """
    salter = _KeySalter(rows.groupBy(key).count(), [key], "count")
    join_keys = salter.on
    cached_df = (
        salter.scatter(rows)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        # Spark only uses a cache's partitioning and sort order once it is materialized.
        cached_df.count()
        yield lambda other_df: cached_df.join(
            salter.replicate(other_df), join_keys
        ).drop(_SALT)
    finally:
        cached_df.unpersist()
