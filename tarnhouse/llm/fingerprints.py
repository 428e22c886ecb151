"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

This is FracMinHash (Irber et al., 2022) on word shingles. Unlike a fixed-length signature, the
sketch grows with its text, and every text is sampled with the same threshold. The sample of an
excerpt is therefore a subset of the sample of the full document, and the sample of several texts
is the union of their samples.

The threshold alone would leave short texts with few or no hashes, so their sketches are padded with
the next lowest hashes, up to ``MIN_HASHES``. Two sketches are compared over the hash range that
both cover, which is exact when both texts have fewer than ``MIN_HASHES`` shingles.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    array_union,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tarnhouse.llm.batches import apply_text_udf
from tarnhouse.llm.words import SHINGLE_WORDS, shingle_sets
from tarnhouse.operators.rows import top_per_group

SCALE = 8
MIN_HASHES = 64

_HASH_RANGE = 2**63


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's sorted shingle hashes in the lowest ``1 / scale`` of the hash range.

    Small sketches are padded to ``MIN_HASHES`` with the next lowest hashes. Equal texts have equal
    sketches. Only null or wordless text has an empty sketch; a ``scale`` of 1 keeps every shingle.
    """

    def sketch_texts(texts: pa.Array) -> pa.Array:
        hash_sets = (
            (hashes >> 1).view(np.int64)
            for hashes in shingle_sets(texts, shingle_words)
        )
        max_hash = _max_retained_hash(scale)
        sketches = [
            hashes[: max(hashes.searchsorted(max_hash, "right"), MIN_HASHES)]
            for hashes in hash_sets
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    return apply_text_udf(sketch_texts, "array<bigint>", text)


def _max_retained_hash(scale: int) -> int:
    return _HASH_RANGE // scale - 1


def fingerprint(documents: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` per row without a shuffle. Keeps null IDs and duplicates."""
    return documents.select("doc_id", sketch(col("text"), scale).alias("sketch"))


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to the one the same text would have at a larger ``scale``."""
    max_hash = _max_retained_hash(scale)
    return F.filter(
        hashes, lambda value, index: (value <= max_hash) | (index < MIN_HASHES)
    )


def merge_sketches(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Merge two sketches built at ``scale`` into the sketch of the union of their shingles."""
    return downsample_sketch(sort_array(array_union(a, b)), scale)


def merge_sketches_by_group(
    sketches: DataFrame, keys: Sequence[str], scale: int = SCALE
) -> DataFrame:
    """Merge ``sketch`` by group, one row per ``hash``, since a site's sketch won't fit in one row.

    ``scale`` must match the scale used to build the sketches.
    """
    hashes = sketches.select(
        struct(*keys).alias("group"), explode("sketch").alias("hash")
    )
    hashes = hashes.distinct()
    is_sampled = col("hash") <= _max_retained_hash(scale)
    bottom_k = top_per_group(hashes, ["group"], ["hash"], MIN_HASHES).drop("rank")
    return (
        hashes.filter(is_sampled)
        .union(bottom_k.filter(~is_sampled))
        .select("group.*", "hash")
    )


def containment(query: Column, target: Column, scale: int = SCALE) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``target``, from sketches at ``scale``.

    Returns null if ``query`` has no hash in the range that ``target`` covers. This affects wordless
    texts and some short texts compared with a long one. A ``scale`` of 1 avoids the latter.
    """
    return try_divide(
        size(array_intersect(query, target)),
        _count_hashes_in_range(query, target, scale),
    )


def jaccard_similarity(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets, from sketches at ``scale``.

    Returns 1 if both sketches are empty.
    """
    overlap = size(array_intersect(a, b))
    union_size = (
        _count_hashes_in_range(a, b, scale)
        + _count_hashes_in_range(b, a, scale)
        - overlap
    )
    return when(size(a) + size(b) == 0, 1.0).otherwise(try_divide(overlap, union_size))


def _count_hashes_in_range(hashes: Column, other: Column, scale: int) -> Column:
    """Count the ``hashes`` that fall within the hash range covered by the ``other`` sketch."""
    other_is_complete = size(other) < MIN_HASHES
    neither_is_padded = least(size(hashes), size(other)) > MIN_HASHES
    upper_bound = greatest(array_max(other), lit(_max_retained_hash(scale)))
    # Spark does not allow Python UDFs inside a lambda, so pass the sketches in as its argument.
    args = array(struct(hashes.alias("hashes"), upper_bound.alias("reach")))
    in_range = transform(
        args, lambda arg: F.filter(arg.hashes, lambda value: value <= arg.reach)
    )
    return size(
        when(other_is_complete | neither_is_padded, hashes).otherwise(in_range[0])
    )


def serialize_sketch(hashes: Column, scale: int = SCALE) -> Column:
    """Serialize a sketch as ``<scale>:<hash>,<hash>,...``."""
    return concat(lit(f"{scale}:"), array_join(hashes.cast("array<string>"), ","))
