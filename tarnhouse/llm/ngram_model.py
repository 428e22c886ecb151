"""Calibrated logistic regression on hashed word and character n-grams.

Each feature is the square root of a hash bucket's relative frequency in a text, so feature vectors
have unit L2 norm regardless of text length. N-gram counts don't capture repetition within a text,
so one more bucket counts repeated words. Scores are converted to probabilities by Platt scaling on
a held-out set.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tarnhouse.llm.batches import (
    slice_by_budget,
    byte_sizes,
    flatten_bytes,
    apply_text_udf,
    run_bounds,
)
from tarnhouse.llm.words import Words

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
BUCKET_BITS = 18

_REPEATS_BUCKET = 0
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

# Every Nth labelled row is held out for calibration.
_CALIBRATION_STEP = 4
_EPOCHS = 10
_STEPS_PER_EPOCH = 2000
_FIRST_RATE = 4.0
_L2_PENALTY = 1e-5

Example = tuple[np.ndarray, np.ndarray]


class _Features:
    """A CSR feature matrix: the ``buckets`` and ``values`` of text ``t`` start at ``bounds[t]``."""

    def __init__(self, texts: pa.Array, words: Words):
        index_dtype = np.promote_types(
            np.uint32, np.min_scalar_type(len(texts) << BUCKET_BITS)
        )
        row_bounds = np.arange(len(texts) + 1, dtype=index_dtype) << BUCKET_BITS
        row_offsets = row_bounds[:-1]
        indices = np.concatenate(
            [
                *_word_feature_indices(words, row_offsets),
                *_character_feature_indices(texts, row_offsets),
            ]
        )
        indices.sort()
        runs = run_bounds(indices)
        unique_indices = indices[runs[:-1]]
        self.bounds = np.searchsorted(unique_indices, row_bounds)
        self.buckets = unique_indices & (2**BUCKET_BITS - 1)
        totals = np.repeat(np.diff(runs[self.bounds]), np.diff(self.bounds))
        self.values = np.sqrt(np.diff(runs) / totals, dtype=np.float32)

    def examples(self) -> list[Example]:
        """Return each text's sparse feature vector as ``(buckets, values)``."""
        return [(self.buckets[a:b], self.values[a:b]) for a, b in pairwise(self.bounds)]


def _word_feature_indices(words: Words, row_offsets: np.ndarray):
    yield np.repeat(row_offsets + _REPEATS_BUCKET, words.repeated)
    for size in WORD_NGRAMS:
        starts, hashes = words.ngrams(size)
        yield row_offsets[words.text_of[starts]] + (hashes >> 64 - BUCKET_BITS).astype(
            np.uint32
        )


def _character_feature_indices(texts: pa.Array, row_offsets: np.ndarray):
    joined = flatten_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = np.repeat(row_offsets, pc.utf8_length(texts).to_numpy())
    hashes = code_points * _GOLDEN_RATIO_32
    for shift in range(1, max(CHARACTER_NGRAMS)):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[shift:]
        ) * _GOLDEN_RATIO_32
        if shift + 1 in CHARACTER_NGRAMS:
            yield (offsets[shift:] + (hashes >> 32 - BUCKET_BITS))[
                offsets[shift:] == offsets[:-shift]
            ]


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _score_examples(examples: list[Example], weights: np.ndarray) -> np.ndarray:
    return np.array(
        [
            (weights.take(buckets) * values).sum(dtype=float)
            for buckets, values in examples
        ]
    )


@dataclass(frozen=True)
class NgramModel:
    """Per-bucket weights and a bias, both already scaled to give calibrated log odds."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Predict each text's positive-class probability. Empty texts are scored on bias alone."""
        return _sigmoid(
            self.bias
            + _score_examples(_Features(texts, words).examples(), self.weights)
        )

    def probability(self, text: Column) -> Column:
        """Return a column with the positive-class probability of ``text``."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts, Words(texts)))

        return apply_text_udf(score_texts, "double", make_valid_utf8(text))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> NgramModel:
    """Fit a model to documents whose ``doc_id`` is labelled 1 (good) or 0 (bad) in ``label_col``.

    Trains on a reproducible random sample of at most ``max_rows`` untruncated texts totalling at
    most ``max_bytes``. Null ids, null or conflicting labels and empty texts are ignored.
    With fewer than two examples of either class, the model predicts 0.5 for every text.
    """
    sample = _sample_labelled_documents(
        documents, labels, label_col, max_rows, max_bytes, seed
    )
    texts = sample["text"].combine_chunks()
    is_positive = sample["good"].to_numpy()
    if min(is_positive.sum(), (~is_positive).sum()) < 2:
        return NgramModel(np.zeros(2**BUCKET_BITS, np.float32), 0.0)

    examples = []
    for chunk in slice_by_budget(byte_sizes(texts)):
        examples += _Features(texts[chunk], Words(texts[chunk])).examples()
    holdout_idx = np.concatenate(
        [
            np.flatnonzero(mask)[::_CALIBRATION_STEP]
            for mask in (is_positive, ~is_positive)
        ]
    )
    train_idx = np.setdiff1d(np.arange(len(is_positive)), holdout_idx)
    weights = _fit_sgd(
        [examples[row] for row in train_idx], is_positive[train_idx], seed
    )
    slope, bias = _fit_platt_scaling(
        _score_examples([examples[row] for row in holdout_idx], weights),
        is_positive[holdout_idx],
    )
    return NgramModel((slope * weights).astype(np.float32), float(bias))


def _sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    """Collect a training sample, selected on ids and sizes alone to avoid shuffling the texts."""
    consistent_labels = (
        labels.select("doc_id", (col(label_col).cast("int") > 0).alias("good"))
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"), F.max("good").alias("ever_good"))
        .filter(col("good") == col("ever_good"))
    )
    texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    texts = texts.filter(col("text") != "")
    sizes = texts.groupBy("doc_id").agg(
        F.sum(octet_length("text")).alias("bytes"), count("*").alias("rows")
    )
    order_by = [xxhash64("doc_id", lit(seed)), "doc_id"]
    window = Window.orderBy(*order_by)
    within_budget = (F.sum("bytes").over(window) <= max_bytes) & (
        F.sum("rows").over(window) <= max_rows
    )
    sampled_labels = (
        sizes.filter((col("bytes") <= max_bytes) & (col("rows") <= max_rows))
        .join(consistent_labels, "doc_id")
        .orderBy(*order_by)
        .limit(max_rows)
        .select("doc_id", "good", within_budget.alias("fits"))
        .filter("fits")
    )
    sample = texts.join(broadcast(sampled_labels), "doc_id").toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _fit_sgd(examples: list[Example], is_positive: np.ndarray, seed: int) -> np.ndarray:
    """Minimize the L2-regularized log loss by stochastic gradient descent."""
    weights, bias = np.zeros(2**BUCKET_BITS), 0.0
    rng = np.random.default_rng(seed)
    for epoch in range(_EPOCHS):
        learning_rate = _FIRST_RATE * (1 - epoch / _EPOCHS)
        weights *= (1 - learning_rate * _L2_PENALTY) ** _STEPS_PER_EPOCH
        for row in rng.integers(len(examples), size=_STEPS_PER_EPOCH):
            buckets, values = examples[row]
            active_weights = weights.take(buckets)
            step = learning_rate * (
                is_positive[row] - _sigmoid(bias + (active_weights * values).sum())
            )
            weights.put(buckets, active_weights + step * values)
            bias += step / _FIRST_RATE**2
    return weights


def _fit_platt_scaling(scores: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and bias that map scores to log odds, using Newton's method with step halving.

    The targets are smoothed, so the fit stays finite even when the classes are perfectly separable.
    """
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probs = _sigmoid(inputs @ params)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        while loss(params + step) >= loss(params) and np.abs(step).max() > 1e-9:
            step /= 2
        params += step
    return params
