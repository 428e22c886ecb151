"""Text encoding with a pretrained tokenizer, in batches of bounded size."""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tarnhouse.llm.batches import slice_by_budget, byte_sizes, flatten_bytes
from tarnhouse.llm.words import Words

ID_TYPE = np.dtype("<u4")

# Bytes of text per ``Tokenizer`` call. Larger batches have a lower proportion of distinct words.
TEXT_BYTES = 6 * 2**20

# Candidate split points that may preserve tokenization, most permissive first: before any
# whitespace, before a single space, or at a single space that the tokenizer reinserts itself.
_BOUNDARY_PATTERNS = (r"(?<=\w)(?=[ \t\n\r])", r"(?<=\w)(?= \w)", r"(?<=\w) (?=\w)")

# Sample text for detecting whether tokenization depends on context across whitespace.
_PROBE_TEXT = "It's one of the 12 345 cafés in\nNew York,  isn't it?\n\n  Ja\tund 日本 語 x_y \r\n(a) b . c"

# Rare sentinel inserted between words to mark where each word's token ids end.
_SEPARATOR = "\x01"
_WORDS_PER_TEXT = 48
_CACHE_BYTES = 96 * 2**20


class Tokenizer:
    """Wrapper for a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    ``file`` is relative to ``directory``, which defaults to the ``TOKENIZER_DIR`` environment
    variable. Its contents are broadcast, so executors don't need the file. No special tokens,
    truncation or padding are applied; special tokens within a text get the library's default
    handling.

    Texts longer than ``piece_chars`` are split at the next boundary found to preserve tokenization,
    and encoded about ``batch_bytes`` at a time. Text with no such boundary is not split. If the
    tokenizer discards whitespace, texts are split on all of it and each distinct word encoded once.
    """

    def __init__(
        self,
        spark: SparkSession,
        file: str,
        directory: str | None = None,
        piece_chars: int = 2**14,
        batch_bytes: int = 2**17,
    ):
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{file} is neither a .json nor a .model file")
        self._is_json = path.suffix == ".json"
        self._piece_chars = piece_chars
        self._batch_bytes = batch_bytes
        # Python workers reuse broadcast values across tasks, so this is also a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"file": path.read_bytes()})

    @cached_property
    def _encode_batch(self) -> Callable[[list[str]], list]:
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = (
                _json_encoder if self._is_json else _sentencepiece_encoder
            )(cache["file"])
        return cache["encoder"]

    def _encodings(self, texts: Sequence[str]) -> Iterator:
        for batch in slice_by_budget(
            [len(text.encode()) + 1 for text in texts], self._batch_bytes
        ):
            yield from self._encode_batch(texts[batch])

    def _ids(self, texts: Sequence[str]) -> Iterator[list[int]]:
        return (
            encoding.ids if self._is_json else encoding
            for encoding in self._encodings(texts)
        )

    def _keeps_tokens(self, probe_parts: list[str]) -> bool:
        return list(chain.from_iterable(self._ids(probe_parts))) == next(
            self._ids([_PROBE_TEXT])
        )

    @cached_property
    def _boundary(self) -> re.Pattern | None:
        patterns = map(re.compile, _BOUNDARY_PATTERNS)
        return next(
            (p for p in patterns if self._keeps_tokens(p.split(_PROBE_TEXT))), None
        )

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._keeps_tokens(_PROBE_TEXT.split())

    def _pieces(self, texts: pa.Array) -> tuple[list[str], list[int]]:
        """Split texts into a flat list of pieces, and return it with each text's offsets in it."""
        pieces, bounds, pattern = [], [0], self._boundary
        for text in texts.to_pylist():
            start = 0
            while pattern and (
                boundary := pattern.search(text, start + self._piece_chars)
            ):
                pieces.append(text[start : boundary.start()])
                start = boundary.end()
            pieces.append(text[start:])
            bounds.append(len(pieces))
        return pieces, bounds

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if self._drops_white_space:
            words = Words(texts)
            lengths = byte_sizes(self._encode_words(words.distinct)) // ID_TYPE.itemsize
            return pa.array(words.totals(lengths[words.codes]))
        pieces, bounds = self._pieces(texts)
        lengths = np.fromiter(map(len, self._encodings(pieces)), np.int64)
        return pa.array(np.add.reduceat(lengths, bounds[:-1]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as ``ID_TYPE`` into one binary value."""
        if self._drops_white_space:
            words = Words(texts)
            parts = self._encode_words(words.distinct).take(words.codes)
            bounds = words.bounds
        else:
            pieces, bounds = self._pieces(texts)
            parts = self._encode_each(pieces)
        data, offsets = flatten_bytes(parts)
        return _split_at_offsets(data, offsets[bounds]).cast(pa.binary())

    def _encode_each(self, texts: Sequence[str]) -> pa.Array:
        packed = [np.array(ids, ID_TYPE).tobytes() for ids in self._ids(texts)]
        return pa.array(packed, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words via the per-worker cache. Their ids must not depend on context."""
        empty_cache = pa.table({"word": words[:0], "ids": self._encode_each([])})
        cache = self._shared.value.setdefault("words", empty_cache)
        indices = pc.index_in(cache["word"], words)
        cache_hits = indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cache_hits] = False

        new_words = words.filter(is_new)
        batches = slice_by_budget(byte_sizes(new_words), self._piece_chars)
        new_entries = [
            self._encode_new(new_words[batch].to_pylist()) for batch in batches
        ]
        new_entries = pa.table(
            {
                "word": new_words,
                "ids": pa.concat_arrays([*new_entries, self._encode_each([])]),
            }
        )
        if new_words and cache.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._shared.value["words"] = pa.concat_tables([cache, new_entries])
        ids = [
            *cache["ids"].filter(indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.append(cache_hits, np.flatnonzero(is_new)))
        )

    def _encode_new(self, words: list[str]) -> pa.Array:
        """Encode uncached words a few dozen per text, as the library is slowest on single words."""
        texts = [
            f" {_SEPARATOR} ".join([*batch, ""])
            for batch in batched(words, _WORDS_PER_TEXT)
        ]
        separator_ids, *encoded = self._ids([_SEPARATOR, *texts])
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        offsets = np.concatenate([[0], ends - np.arange(len(ends))]) * ID_TYPE.itemsize
        return _split_at_offsets(np.delete(ids, ends), offsets)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _json_encoder(file: bytes) -> Callable[[list[str]], list]:
    # A Spark task has one core, so stop the library from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(tokenizer.encode_batch_fast, add_special_tokens=False)


def _sentencepiece_encoder(file: bytes) -> Callable[[list[str]], list]:
    return partial(
        sentencepiece.SentencePieceProcessor(model_proto=file).encode, num_threads=1
    )
