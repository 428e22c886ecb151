"""Row hashes and order-independent group fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, isnull, lit, shiftright, xxhash64

# Hashes are summed in limbs of this many bits, so four trillion rows can't overflow a sum.
_LIMB_BITS = 21


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def multiset_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group into a fingerprint that ignores row order but counts duplicates.

    The fingerprint combines the row count with a 126-bit additive hash. It supports map-side
    partial aggregation, so groups can be compared without sorting or collecting their rows.
    """
    limbs = [
        shiftright(hash_value, shift).bitwiseAND(2**_LIMB_BITS - 1)
        for hash_value in (row_hash(columns, seed=1), row_hash(columns, seed=2))
        for shift in (0, _LIMB_BITS, 2 * _LIMB_BITS)
    ]
    return array(count("*"), *map(F.sum, limbs)).cast("string")
