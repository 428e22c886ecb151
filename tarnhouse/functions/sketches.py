"""Mergeable sketches for approximate aggregation over large groups."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2**14 HyperLogLog buckets: a standard error of 0.8% in at most about 16 KB.
_LOG_BUCKETS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _LOG_BUCKETS)
