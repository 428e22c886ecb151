"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute each text's signature: the minimum of each of many universal hash functions over its
   shingles. Texts with identical shingle sets are linked directly and share one representative.
2. Split signatures into bands; texts that match on an entire band share a bucket.
3. Within each bucket, merge texts with sufficiently similar signatures into candidate clusters.
4. Within each cluster, verify links using the Jaccard similarity of the full shingle sets.
5. Compute connected components with alternating large-star and small-star passes.

Buckets and clusters are never capped or sampled. A false negative occurs only when a pair's
signature similarity falls far below its Jaccard similarity; ``MinHash.miss_chance`` bounds that.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    octet_length,
    row_number,
    struct,
)

from tarnhouse.llm.batches import apply_text_udf
from tarnhouse.llm.group_links import Test, link_within_groups
from tarnhouse.llm.words import SHINGLE_WORDS, mix64, shingle_sets
from tarnhouse.operators.components import connected_components
from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.operators.rows import top_per_group
from tarnhouse.storage.scratch import IntermediateTables, materialize

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, buckets array<bigint>"
)

# Sized so that a batch's hash matrix (shingles x hash functions) fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. Texts are linked if their Jaccard similarity reaches ``min_percent``.

    Given enough bands, banding and the signature check each miss a pair exactly at the threshold
    with probability at most ``miss_chance``; more similar pairs are missed far less often.
    ``block_rows`` only controls the processing block size and does not affect the result.
    """

    min_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    bands: int = 64
    band_rows: int = 4
    miss_chance: float = 1e-6
    block_rows: int = 512
    seed: int = 0

    def sure_successes(self, trials: int, hashes_per_trial: int) -> int:
        """Return a binomial lower bound on a linked pair's matching trials, at ``miss_chance``."""
        match_prob = (self.min_percent / 100) ** hashes_per_trial
        if match_prob == 1:
            return trials

        def binomial_pmf(k: int) -> float:
            log_comb = lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
            return exp(
                log_comb + k * log(match_prob) + (trials - k) * log(1 - match_prob)
            )

        return sum(
            cdf <= self.miss_chance
            for cdf in accumulate(map(binomial_pmf, range(trials)))
        )


def find_components(documents: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest id in the connected component, and that document is kept.
    Shingles are ASCII case-insensitive, and a text shorter than the shingle size is one shingle.
    Null texts and texts with no words have no shingles and are never linked. Rows with the same id
    are treated as one document with the union of their links. Rows with a null id are never linked,
    have a null component and are always kept.
    """
    texts = documents.select(col("doc_id").cast("bigint").alias("id"), "text")
    with IntermediateTables() as tables:
        sketches = tables.store(_compute_sketches(texts, settings))
        is_linkable = (col("n_shingles") > 0) & col("id").isNotNull()
        representatives = tables.store(
            _deduplicate_by_digest(sketches.filter(is_linkable))
        )
        rows = tables.replace(sketches, sketches.select("id", "n_shingles", "digest"))
        exact_links = tables.store(
            _link_exact_duplicates(rows.filter(is_linkable), representatives)
        )
        clusters = tables.replace(
            representatives, _find_candidate_clusters(representatives, settings)
        )

        verified_links = link_within_groups(
            _with_shingles(clusters, texts, settings),
            lambda data, offsets: _jaccard_matcher(data, offsets, settings.min_percent),
            settings.block_rows,
            tables,
        )
        components = connected_components(verified_links.unionByName(exact_links))
        labelled = rows.join(components, col("id") == col("node"), "left")
        return materialize(
            labelled.select(
                col("id").alias("doc_id"),
                "n_shingles",
                coalesce("component", "id").alias("component_id"),
                col("component").isNull().alias("kept"),
            )
        )


def keep_one_per_component(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that ``find_components`` marks as kept, with all their columns.

    If several rows share a kept id, keep the longest text, breaking ties lexicographically.
    """
    duplicate_ids = (
        find_components(documents, settings).filter(~col("kept")).select("doc_id")
    )
    keyed = documents.select("doc_id", struct("*").alias("row")).dropna(subset="doc_id")
    order_by = [octet_length("row.text").desc(), "row.text"]
    deduped = top_per_group(
        keyed.join(duplicate_ids, "doc_id", "anti"), ["doc_id"], order_by, 1
    )
    return deduped.select("row.*").union(documents.filter(col("doc_id").isNull()))


def _compute_sketches(texts: DataFrame, settings: MinHash) -> DataFrame:
    """Compute each text's shingle count, digest, MinHash signature and LSH buckets.

    The hash functions multiply by a random odd number modulo 2**64, a universal family.
    Signatures store one byte per min-hash, which is enough to count matches.
    """
    num_hashes = settings.bands * settings.band_rows
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**64, size=num_hashes, dtype=np.uint64
        )
        | 1
    )

    def sketch_texts(batch: pa.Array) -> pa.Array:
        doc_shingles = shingle_sets(batch, settings.shingle_words)
        min_hashes = np.full((len(doc_shingles), num_hashes), 2**64 - 1, np.uint64)
        for doc_min_hashes, shingles in zip(min_hashes, doc_shingles, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(doc_min_hashes, hashes.min(axis=0), out=doc_min_hashes)
        min_hashes = mix64(min_hashes)
        buckets = (
            min_hashes.reshape(len(doc_shingles), settings.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        fields = {
            "n_shingles": [len(shingles) for shingles in doc_shingles],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
            "signature": [row.tobytes() for row in min_hashes.astype(np.uint8)],
            "buckets": list(buckets),
        }
        return pa.record_batch(fields).to_struct_array()

    sketches = texts.select(
        "id", apply_text_udf(sketch_texts, _SKETCH_SCHEMA, col("text")).alias("sketch")
    )
    return sketches.select("id", "sketch.*")


def _deduplicate_by_digest(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [any_value(name).alias(name) for name in ("signature", "buckets")]
    return sketches.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies"), *sketch_aggs
    )


def _link_exact_duplicates(rows: DataFrame, representatives: DataFrame) -> DataFrame:
    duplicate_groups = representatives.filter(col("copies") > 1).select(
        "digest", "copies", col("id").alias("b")
    )
    digests = rows.select("digest", col("id").alias("a"))
    return join_group_aggregates(
        digests, duplicate_groups, ["digest"], "copies"
    ).select("a", "b")


def _find_candidate_clusters(
    representatives: DataFrame, settings: MinHash
) -> DataFrame:
    """Return the ``id`` and cluster (``group``) of each text with a signature similar to another's.

    A linked pair shares several buckets with high probability and only needs to collide in one.
    Each text therefore skips its largest buckets, which boilerplate fills with unrelated texts.
    """
    buckets_to_skip = settings.sure_successes(settings.bands, settings.band_rows) - 1
    min_matches = settings.sure_successes(settings.bands * settings.band_rows, 1)
    bucket_size_window = Window.partitionBy("id").orderBy(desc("count"), "group")
    with IntermediateTables() as tables:
        banded = representatives.select("id", explode("buckets").alias("group"))
        shared_buckets = tables.store(
            banded.groupBy("group").count().filter(col("count") > 1)
        )
        members = (
            join_group_aggregates(banded, shared_buckets, ["group"], "count")
            .withColumn("place", row_number().over(bucket_size_window))
            .filter(col("place") > buckets_to_skip)
            .join(representatives.select("id", col("signature").alias("payload")), "id")
            .select("group", "id", "payload")
        )
        links = link_within_groups(
            members,
            lambda data, offsets: _signature_matcher(data, offsets, min_matches),
            settings.block_rows,
            tables,
        )
        components = connected_components(links)
    ids = explode(array("node", "component")).alias("id")
    return components.select(col("component").alias("group"), ids).distinct()


def _with_shingles(
    clusters: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    def serialize_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in shingle_sets(batch, settings.shingle_words)]
        )

    shingles = apply_text_udf(serialize_shingles, "binary", col("text")).alias(
        "payload"
    )
    return texts.join(clusters, "id").select("group", "id", shingles)


def _signature_matcher(data: np.ndarray, offsets: np.ndarray, min_matches: int) -> Test:
    signatures = data.reshape(len(offsets) - 1, -1)
    return (
        lambda row, candidates: (signatures[candidates] == signatures[row]).sum(axis=1)
        >= min_matches
    )


def _jaccard_matcher(data: np.ndarray, offsets: np.ndarray, min_percent: int) -> Test:
    bounds = offsets // 8
    sizes = np.diff(bounds)
    unique_shingles, codes = np.unique(data.view(np.uint64), return_inverse=True)

    def meets_threshold(row: int, candidates: np.ndarray) -> np.ndarray:
        in_row = np.zeros(len(unique_shingles), bool)
        in_row[codes[bounds[row] : bounds[row + 1]]] = True
        overlap = np.diff(np.searchsorted(np.flatnonzero(in_row[codes]), bounds))[
            candidates
        ]
        return (overlap > 0) & (
            100 * overlap >= min_percent * (sizes[row] + sizes[candidates] - overlap)
        )

    return meets_threshold
