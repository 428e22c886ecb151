"""Word tokenization and shingling. Words are delimited by ASCII whitespace."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tarnhouse.llm.batches import duplicate_mask, run_bounds

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all inputs."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words:
    """A batch of texts tokenized into one flat, dictionary-encoded array of words.

    Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``text_of[i]``. Text ``t`` has
    ``counts[t]`` words, starting at offset ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.text_of = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.text_of, minlength=len(texts))
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])

    @cached_property
    def _hashes(self) -> np.ndarray:
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]

    @cached_property
    def _words_left(self) -> np.ndarray:
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    def _window_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word window starting at each word, truncated at the end of its text."""
        hashes = self._hashes.copy()
        for offset in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes[:-offset] += self._hashes[offset:] * (
                self._words_left[:-offset] > offset
            )
        return mix64(hashes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every ``size``-word n-gram within each text."""
        starts = np.flatnonzero(self._words_left >= size)
        return starts, self._window_hashes(size)[starts]

    @cached_property
    def repeated(self) -> np.ndarray:
        """The number of words in each text covered by a shingle that repeats within that text."""
        starts, hashes = self.ngrams(SHINGLE_WORDS)
        duplicate_starts = starts[
            duplicate_mask(hashes + self.text_of[starts].astype(np.uint64))
        ]
        covered = np.zeros(len(self.codes), bool)
        for offset in range(SHINGLE_WORDS):
            covered[duplicate_starts + offset] = True
        return self.totals(covered)

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A non-empty text with fewer than ``size`` words is treated as a single shingle.
        """
        hashes, hash_sets = self._window_hashes(size), []
        for start, end in pairwise(self.bounds.tolist()):
            text_hashes = np.sort(
                hashes[start : min(end, max(start + 1, end - size + 1))]
            )
            hash_sets.append(text_hashes[run_bounds(text_hashes)[:-1]])
        return hash_sets


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Return the 64-bit word shingle hashes of each text after ASCII lowercasing."""
    return Words(pc.ascii_lower(texts)).shingle_sets(size)
