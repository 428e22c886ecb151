"""Site-aware document quality classification using hierarchical empirical Bayes.

Quality is correlated within a site and within its sections. Each host's proportion of good
documents is estimated with the corpus as its prior, and each path's with its host as the prior.
Prior strengths (pseudo-counts) are fitted by the method of moments: low when sites vary widely,
very high when they don't vary at all. Small sites therefore shrink toward the corpus mean, while
large ones are dominated by their own data. The path estimate then replaces the corpus mean in the
document's prior odds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    regexp_extract,
)

from tarnhouse.llm.ngram_model import NgramModel
from tarnhouse.llm.url_filter import parse_host_and_path
from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.storage.scratch import IntermediateTables, materialize

# Bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 1.0, 1e15
_MAX_PROBABILITY = 1 - 1e-9


@dataclass(frozen=True)
class _Priors:
    mean: float
    host_strength: float
    path_strength: float


def parse_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory, for use with ``classify``."""
    host, path = parse_host_and_path(url)
    return host, regexp_extract(path, r"^(/[^/]*/)", 1)


def classify(
    documents: DataFrame,
    model: NgramModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each full text with ``model`` (null as empty), then apply ``combine_site_scores``."""
    text_prob = model.probability(col("text")).alias("text_probability")
    scores = documents.select(
        "doc_id", host.alias("host"), path.alias("path"), text_prob
    )
    return combine_site_scores(scores, threshold)


def combine_site_scores(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adjust each ``doc_id``'s ``text_probability`` using the scores of its ``host`` and ``path``.

    Adds ``host_posterior`` and ``path_posterior`` (the expected proportions of good documents), the
    adjusted ``probability``, and ``kept`` (whether it is at least ``threshold``). Posteriors are
    leave-one-out to avoid double-counting a row's score, so a host's only row keeps its score.

    All rows are counted and returned, including duplicates and null ids. A null host or path forms
    its own group, and a null score defaults to 0.5.
    """
    text_prob = col("text_probability")
    filled_prob = coalesce(text_prob, lit(0.5)).alias("text_probability")
    scores = materialize(scores.select("doc_id", "host", "path", filled_prob))
    with IntermediateTables() as tables:
        path_stats = tables.store(
            scores.groupBy("host", "path").agg(
                count("*").alias("path_rows"),
                F.sum(text_prob).alias("path_good"),
                F.sum(text_prob * text_prob).alias("squares"),
            )
        )
        host_stats = tables.store(_aggregate_by_host(path_stats))
        priors = _estimate_priors(host_stats)
        host_totals = host_stats.select("host", "paths", "host_rows", "host_good")
        site_stats = materialize(
            join_group_aggregates(path_stats, host_totals, ["host"], "paths")
        )

    def posterior(level: str, prior: Column, strength: float) -> Column:
        score_sum = col(f"{level}_good") - text_prob
        num_rows = col(f"{level}_rows") - 1
        return (strength * prior + score_sum) / (strength + num_rows)

    corpus_mean = lit(priors.mean)
    odds = _odds(text_prob) * (_odds(col("path_posterior")) / _odds(corpus_mean))
    return (
        join_group_aggregates(scores, site_stats, ["host", "path"], "path_rows")
        .withColumn(
            "host_posterior", posterior("host", corpus_mean, priors.host_strength)
        )
        .withColumn(
            "path_posterior",
            posterior("path", col("host_posterior"), priors.path_strength),
        )
        # Round so that floating-point summation order can't decide a tie at the threshold.
        .withColumn("probability", F.round(odds / (1 + odds), 9))
        .withColumn("kept", col("probability") >= threshold)
        .select(
            *scores.columns, "host_posterior", "path_posterior", "probability", "kept"
        )
    )


def _odds(probability: Column) -> Column:
    clamped = greatest(
        least(probability, lit(_MAX_PROBABILITY)), lit(1 - _MAX_PROBABILITY)
    )
    return clamped / (1 - clamped)


def _aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    num_rows = col("path_rows").cast("double")
    score_sum = col("path_good")
    return path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        F.sum(num_rows).alias("host_rows"),
        F.sum(score_sum).alias("host_good"),
        F.sum("squares").alias("squares"),
        F.sum(score_sum * score_sum / num_rows).alias("path_squares"),
        (F.sum(num_rows * num_rows) / F.sum(num_rows)).alias("usual_path_rows"),
    )


def _estimate_priors(host_stats: DataFrame) -> _Priors:
    """Estimate the priors with an ANOVA at each level, from one row of totals over all hosts."""
    num_rows = col("host_rows")
    score_sum = col("host_good")
    totals = host_stats.agg(
        count("*").alias("hosts"),
        F.sum(num_rows).alias("rows"),
        F.sum(score_sum).alias("good"),
        F.sum(score_sum * score_sum / num_rows).alias("host_squares"),
        (F.sum(num_rows * num_rows) / F.sum(num_rows)).alias("usual_host_rows"),
        *[
            F.sum(x).alias(x)
            for x in ("paths", "squares", "path_squares", "usual_path_rows")
        ],
    ).first()
    if not totals.hosts:
        return _Priors(0.5, _STRONGEST, _STRONGEST)

    def fit_strength(
        num_groups: int,
        num_parents: int,
        squares: float,
        parent_squares: float,
        weighted_size: float,
    ):
        """Return the ratio of within-group variance to between-group variance within a parent."""
        if num_groups in (num_parents, totals.rows):
            return _STRONGEST
        within = (totals.squares - squares) / (totals.rows - num_groups)
        between = (squares - parent_squares - (num_groups - num_parents) * within) / (
            totals.rows - weighted_size
        )
        return (
            min(max(within / between, _WEAKEST), _STRONGEST)
            if between > 0
            else _STRONGEST
        )

    mean = totals.good / totals.rows
    return _Priors(
        mean,
        fit_strength(
            totals.hosts,
            1,
            totals.host_squares,
            mean * totals.good,
            totals.usual_host_rows,
        ),
        fit_strength(
            totals.paths,
            totals.hosts,
            totals.path_squares,
            totals.host_squares,
            totals.usual_path_rows,
        ),
    )
