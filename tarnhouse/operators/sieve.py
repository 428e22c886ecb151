"""Bloom filters for pruning rows that cannot match a set of keys, without a shuffle.

A filter is stored as a table of 64-bit words. It has a fixed maximum size, so it can always be
broadcast. There are no false negatives, but the false positive rate grows as the filter fills up,
so matching rows still need an exact comparison.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

from tarnhouse.functions.fingerprints import row_hash
from tarnhouse.operators.sizing import get_shuffle_settings
from tarnhouse.session import SMALL_TASKS, preferring
from tarnhouse.storage.scratch import IntermediateTables

WORDS = 2**19

_HASH, _CAUGHT = "_sieve_hash", "_sieve_caught"


class BloomFilter(NamedTuple):
    """A Bloom filter over the ``keys`` columns, materialized in ``words``; nulls compare equal."""

    keys: Sequence[str]
    words: DataFrame

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a non-null boolean column indicating whether the row's key may be in the filter."""
        hashed = rows.withColumn(_HASH, row_hash(self.keys))
        joined = hashed.join(broadcast(self.words), _word() == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(_bits()).eqNullSafe(_bits())
        return joined.withColumn(name, might_contain).drop(_HASH, "_word", "_bits")

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.mark(rows, _CAUGHT).filter(col(_CAUGHT)).drop(_CAUGHT)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self.mark(rows, _CAUGHT).filter(~col(_CAUGHT)).drop(_CAUGHT)


def build_bloom_filter(
    rows: DataFrame, keys: Sequence[str], intermediates: IntermediateTables
) -> BloomFilter:
    """Build a Bloom filter of the keys in ``rows``, valid for the lifetime of ``intermediates``."""
    return _build_from_hashes(
        rows.select(row_hash(keys).alias(_HASH)), keys, intermediates
    )


def build_duplicate_bloom_filter(
    rows: DataFrame, keys: Sequence[str], intermediates: IntermediateTables
) -> BloomFilter:
    """Build a Bloom filter of the duplicate keys in ``rows``. Only key hashes are shuffled."""
    counts = rows.groupBy(row_hash(keys).alias(_HASH)).count()
    return _build_from_hashes(counts.filter(col("count") > 1), keys, intermediates)


def _build_from_hashes(
    hashes: DataFrame, keys: Sequence[str], intermediates: IntermediateTables
) -> BloomFilter:
    words = hashes.groupBy(_word().alias("_word")).agg(bit_or(_bits()).alias("_bits"))
    with preferring(hashes.sparkSession, SMALL_TASKS | get_shuffle_settings(hashes)):
        return BloomFilter(keys, intermediates.store(words))


def _word() -> Column:
    return col(_HASH).bitwiseAND(WORDS - 1)


def _bits() -> Column:
    """Build a mask from three bit positions, using hash bits that the word index does not use."""
    positions = [
        shiftright(_HASH, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
