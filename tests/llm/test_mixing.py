from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tarnhouse.llm import crosscheck_sql, mixing, queries
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    fetch_sql_rows,
    with_conflicting_columns,
)

SOURCE_DOCUMENT_SCHEMA = {"doc_id": "bigint", "source": "string", "text": "string"}


def assert_near_targets(plan_pdf):
    assert (
        plan_pdf.taken == plan_pdf.copies * plan_pdf["size"]
    ).all() and plan_pdf.copies.between(0, 3).all()
    for _, source_pdf in plan_pdf.groupby("source", dropna=False):
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            <= source_pdf["size"].max() / 2 + 1e-6
        )


def test_corpus_mix_is_within_tolerance_of_source_targets(spark, medium_dir):
    plan_df = queries.source_mix(spark, medium_dir)
    expected_sizes = fetch_sql_rows(
        crosscheck_sql.DOCUMENT_AND_SOURCE_SIZES, medium_dir
    )
    assert_rows_equal(plan_df.select("doc_id", "size", "source_size"), expected_sizes)
    plan_pdf = plan_df.toPandas()
    assert_near_targets(plan_pdf)
    assert plan_pdf.groupby("source").target.first().sum() == pytest.approx(
        plan_pdf["size"].sum()
    )


def test_redistributes_excess_until_no_source_exceeds_cap(table):
    # With a 1,000-word budget, capping "B" pushes "b" over its cap; the remainder is split 2:5.
    sizes = {"B": 10, "a": 400, "b": 30, None: 560}
    rows = [
        (None, source, "word " * 10)
        for source, size in sizes.items()
        for _ in range(size // 10)
    ]
    plan_pdf = queries.build_mix_plan(
        table(SOURCE_DOCUMENT_SCHEMA, *rows, (1, "a", None), (2, "a", ""))
    ).toPandas()
    targets = dict(zip(plan_pdf.source.fillna("null"), plan_pdf.target, strict=True))
    assert targets == pytest.approx(
        {"B": 30, "a": 880 * 2 / 7, "b": 90, "null": 880 * 5 / 7}
    )
    assert len(plan_pdf) == 102
    assert_near_targets(plan_pdf)


@pytest.mark.usefixtures("many_partitions")
def test_weighted_sample_has_fixed_size_and_matches_inclusion_probabilities(table):
    docs_df = table(
        SOURCE_DOCUMENT_SCHEMA,
        *[(doc_id, "only", "five words are in here") for doc_id in range(4000)]
    )
    preference = lit([1.0, 2.0, 3.0, 50.0])[(col("doc_id") % 4).cast("int")]

    def build_plan(df, seed):
        weights = mixing.named_weights({"only": 1})
        return mixing.plan_mix(df, weights, 1.55, preference=preference, seed=seed)

    plan_df = build_plan(docs_df, 0)
    plan_pdf = plan_df.toPandas()
    preference_groups = plan_pdf.groupby(plan_pdf.doc_id % 4)
    assert plan_pdf.copies.sum() == 6200
    assert np.allclose(preference_groups.inclusion.mean(), [0.2, 0.4, 0.6, 1.0])
    assert np.allclose(preference_groups.copies.mean(), [1.2, 1.4, 1.6, 2.0], atol=0.04)
    assert_rows_equal(build_plan(docs_df.repartition(3), 0), collect_rows(plan_df))
    assert (
        build_plan(docs_df, 1)[["doc_id", "copies"]]
        .subtract(plan_df[["doc_id", "copies"]])
        .head()
    )


def test_apply_mix_emits_planned_copies_and_preserves_columns(table):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "b", "x y"),
        (None, None, "p q"),
        (3, "a", None),
    ]
    docs_df = with_conflicting_columns(table(SOURCE_DOCUMENT_SCHEMA, *rows))
    plan_df = mixing.plan_mix(
        docs_df, mixing.named_weights({"a": 3, None: 1}), total_share=2
    )
    assert Counter(collect_rows(mixing.apply_mix(docs_df, plan_df))) == {
        (1, "a", "x y", *CONFLICTING_COLUMNS): 6,
        (None, None, "p q", *CONFLICTING_COLUMNS): 2,
    }


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, None, " ")]])
def test_empty_input_or_blank_texts(table, rows):
    plan_df = queries.build_mix_plan(table(SOURCE_DOCUMENT_SCHEMA, *rows))
    assert_rows_equal(
        plan_df.select("doc_id", "target", "taken"), [(row[0], 0.0, 0) for row in rows]
    )
