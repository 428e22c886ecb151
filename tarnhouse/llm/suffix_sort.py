"""Suffix sorting with hash-based comparisons.

Polynomial prefix hashes allow any two substrings to be compared in constant time. A binary search
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order, so
a comparison takes logarithmic time however long the match is. Hashes can collide, so the result is
verified against the raw bytes, and the sort is retried with another base if it is wrong.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tarnhouse.llm.batches import run_bounds

MERSENNE_PRIME = 2**31 - 1

_MAX_ATTEMPTS = 100


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (``order``) and each one's LCP with its predecessor (``common``).

    Groups are sorted separately; the first suffix of each group has an LCP of -1.
    """

    order: np.ndarray
    common: np.ndarray

    def longest_match(self) -> np.ndarray:
        """Return each suffix's maximum LCP length with any other suffix in its group."""
        return self._by_suffix(np.maximum(self.common, np.append(self.common[1:], -1)))

    def classes(self, length: int) -> np.ndarray:
        """Return class ids, equal for suffixes in a group with the same first ``length`` bytes."""
        return self._by_suffix(np.cumsum(self.common < length))

    def _by_suffix(self, values_by_rank: np.ndarray) -> np.ndarray:
        values = np.empty_like(values_by_rank)
        values[self.order] = values_by_rank
        return values


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    prime: int = MERSENNE_PRIME,
) -> SuffixArray:
    """Sort the suffixes of ``data`` that begin at ``starts``, truncated to ``lengths`` bytes.

    Suffixes are sorted within each run of equal ``groups``. The result is exact.
    """
    bounds = run_bounds(groups)
    index_in_group = np.arange(len(starts)) - np.repeat(bounds[:-1], np.diff(bounds))
    non_first = np.flatnonzero(index_in_group)
    for base in np.random.default_rng(0).integers(2, prime, _MAX_ATTEMPTS).tolist():
        suffixes = _HashedSuffixes(data, starts, lengths, base, prime)
        order = _mergesort(suffixes, index_in_group)
        previous = order[non_first - 1]
        current = order[non_first]
        pair_lcp = suffixes.common_bytes(previous, current)
        if suffixes.in_order(previous, current, pair_lcp).all():
            lcp = np.full(len(order), -1)
            lcp[non_first] = pair_lcp
            return SuffixArray(order, lcp)
    raise ArithmeticError(
        f"hashes modulo {prime} collided for {_MAX_ATTEMPTS} different bases"
    )


class _HashedSuffixes:
    """Vectorized pairwise suffix comparisons; ``a`` and ``b`` are arrays of suffix indices."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        prime: int,
    ):
        self._starts = starts
        self._lengths = lengths
        self._prime = prime
        self._longest = int(lengths.max(initial=0))
        self._data = np.concatenate([data, np.zeros(self._longest + 1, np.uint8)])
        self._powers = np.ones(len(data) + 1, np.int64)
        num_filled = 1
        while num_filled <= len(data):
            block = self._powers[num_filled : 2 * num_filled]
            block[:] = self._reduced(
                self._powers[: len(block)] * pow(base, num_filled, prime)
            )
            num_filled *= 2
        self._prefix_hashes = np.concatenate([[0], np.cumsum(data * self._powers[:-1])])

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        return values - values // self._prime * self._prime

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute LCP lengths by binary search on hashes; collisions can cause overestimates."""
        max_lcp = np.minimum(self._lengths[a], self._lengths[b])
        a, b = self._starts[a], self._starts[b]
        hashes = self._prefix_hashes
        lcp = np.zeros(len(a), np.int64)
        prefix_a, prefix_b = hashes[a], hashes[b]
        power_a = self._powers[a]
        power_b = self._powers[b]
        for bit in reversed(range(self._longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            hash_a = self._reduced(hashes[a + candidate] - prefix_a) * power_b
            hash_b = self._reduced(hashes[b + candidate] - prefix_b) * power_a
            lcp = np.where(self._reduced(hash_a - hash_b) == 0, candidate, lcp)
        return lcp

    def common_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute exact LCP lengths by comparing every byte."""
        windows = sliding_window_view(self._data, self._longest + 1)
        mismatch = windows[self._starts[a]] != windows[self._starts[b]]
        mismatch[np.arange(len(a)), np.minimum(self._lengths[a], self._lengths[b])] = (
            True
        )
        return mismatch.argmax(axis=1)

    def in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether suffix ``a`` sorts before or equal to ``b``, given their LCP length."""
        is_smaller = (
            self._data[self._starts[a] + lcp] < self._data[self._starts[b] + lcp]
        )
        return (lcp == self._lengths[a]) | ((lcp < self._lengths[b]) & is_smaller)


def _mergesort(suffixes: _HashedSuffixes, places: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort on all groups at once; ``places`` are indices within each group.

    Each suffix in a right run binary-searches the left run for its insertion point, and the left
    run's suffixes fill the remaining slots.
    """
    order, width = np.arange(len(places)), 1
    while width <= places.max(initial=0):
        is_right = (places & width) > 0
        right = np.flatnonzero(is_right)
        to_insert = order[right]
        run_start = right - places[right] % (2 * width)
        low, high = run_start, run_start + width
        for _ in range(width.bit_length()):
            middle = (low + high) // 2
            pivot = order[middle]
            is_after = suffixes.in_order(
                pivot, to_insert, suffixes.common_extension(pivot, to_insert)
            )
            is_after &= low < high
            low = np.where(is_after, middle + 1, low)
            high = np.where(is_after, high, middle)
        # Target positions must stay unique even after a hash collision.
        targets = np.maximum.accumulate(low) + places[right] % width
        merged = np.full(len(order), -1)
        merged[targets] = to_insert
        merged[merged < 0] = order[~is_right]
        order, width = merged, 2 * width
    return order
