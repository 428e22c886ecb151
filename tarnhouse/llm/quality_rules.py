"""Document quality filtering with heuristic rules and a model's predicted quality probability."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tarnhouse.llm.batches import apply_text_udf
from tarnhouse.llm.ngram_model import NgramModel
from tarnhouse.llm.words import Words

SYMBOLS = b"#*$%&|<>"

_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds. The first two are base rules, which apply regardless of model score."""

    min_words: int = 10
    max_repeated_percent: int = 20
    min_probability: float = 0.5


def verdict(
    text: Column, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> Column:
    """Return a struct column with the full text's quality metrics and the filter decision.

    - ``n_words``, ``word_chars``: the number of words and the total code points in them;
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a 5-gram that repeats within the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept``: whether it passes the base rules and its ``probability`` meets the threshold.

    A null or empty text has all-zero counts and therefore fails.
    """

    def evaluate_texts(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        encoded = texts.cast(pa.large_binary()).to_pylist()
        probability = model.probabilities(texts, words)
        too_repetitive = (
            100 * words.repeated > thresholds.max_repeated_percent * words.counts
        )
        base_failed = (words.counts < thresholds.min_words) | too_repetitive
        fields = {
            "n_words": words.counts,
            "word_chars": words.totals(
                pc.utf8_length(words.distinct).to_numpy()[words.codes]
            ),
            "n_symbols": [
                len(raw) - len(raw.translate(None, SYMBOLS)) for raw in encoded
            ],
            "n_dup_lines": np.array([_count_duplicate_lines(raw) for raw in encoded]),
            "n_repeat_words": words.repeated,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= thresholds.min_probability),
            "probability": probability,
        }
        return pa.record_batch(fields).to_struct_array()

    return apply_text_udf(evaluate_texts, _VERDICT_SCHEMA, make_valid_utf8(text))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def judge(
    documents: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``verdict`` fields, in one pass without a shuffle.

    Rows are evaluated independently, so null ids and duplicate rows are preserved.
    """
    results = documents.select(
        "doc_id", verdict(col("text"), model, thresholds).alias("verdict")
    )
    return results.select("doc_id", "verdict.*")


def filter_by_quality(
    documents: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that ``judge`` marks as kept, with all their columns."""
    return documents.filter(verdict(col("text"), model, thresholds)["kept"])
