import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tarnhouse.llm import (
    crosscheck_sql,
    ngram_model,
    quality_rules,
    queries,
    site_quality,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_noisy_text,
    generate_prose,
    fetch_sql_rows,
    with_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}
SCORE_SCHEMA = {
    "doc_id": "bigint",
    "host": "string",
    "path": "string",
    "text_probability": "double",
}
COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    """Train a model on even document IDs, holding out the odd IDs for evaluation."""
    labels_df = queries.read(spark, medium_dir, "labels").where("doc_id % 2 = 0")
    return ngram_model.train(queries.read(spark, medium_dir), labels_df)


def held_out(spark, data_dir, predictions_df):
    labels_df = queries.read(spark, data_dir, "labels").where("doc_id % 2 = 1")
    return predictions_df.join(labels_df, "doc_id").toPandas()


def test_counts_match_sql(spark, medium_dir):
    counts_df = queries.quality_verdicts(spark, medium_dir).select(*COUNT_COLUMNS)
    assert_rows_equal(
        counts_df, fetch_sql_rows(crosscheck_sql.QUALITY_COUNTS, medium_dir)
    )


def test_counts_match_hand_computed_values(documents, model):
    distinct_words = " ".join(f"w{number}" for number in range(40))
    docs_df = documents(
        None,
        "é😀 <b>\n \né😀 <b>\n \né😀 <b>\r",
        "a a a a a a",
        f"a b c d e {distinct_words} a b c d e",
        f"a b c d e {distinct_words[3:]} a b c d e",
        "a b c d e",
        "A B C D E a b c d e",
    )
    assert collect_rows(quality_rules.judge(docs_df, model).select(*COUNT_COLUMNS)) == [
        (0, 0, 0, 0, 0, 0, True),
        (1, 6, 15, 6, 1, 0, True),
        (2, 6, 6, 0, 0, 6, True),
        (3, 50, 120, 0, 0, 10, False),
        (4, 49, 118, 0, 0, 10, True),
        (5, 5, 5, 0, 0, 0, True),
        (6, 10, 10, 0, 0, 0, False),
    ]


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir, model):
    held_out_pdf = held_out(
        spark, medium_dir, quality_rules.judge(queries.read(spark, medium_dir), model)
    )
    assert not held_out_pdf.kept[held_out_pdf.base_failed].any()
    assert (held_out_pdf.kept == held_out_pdf.quality)[
        ~held_out_pdf.base_failed
    ].mean() > 0.97
    assert abs(held_out_pdf.probability.mean() - held_out_pdf.quality.mean()) < 0.05
    assert ((held_out_pdf.probability - held_out_pdf.quality) ** 2).mean() < 0.04


def test_scores_are_independent_of_partitioning(documents, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 300_000), generate_noisy_text(2, 50)]
    single_partition_df = quality_rules.judge(documents(*texts).coalesce(1), model)
    repartitioned_df = quality_rules.judge(
        documents(*texts).repartition(20, "doc_id"), model
    )
    assert_rows_equal(single_partition_df, collect_rows(repartitioned_df))
    assert [row.n_words for row in single_partition_df.collect()] == [
        len(split_words(text)) for text in texts
    ]


def test_filter_preserves_extra_columns_null_ids_and_duplicates(documents, table):
    train_df = documents(
        *[
            generate_prose(n, 80) if n % 3 else generate_noisy_text(n, 80)
            for n in range(90)
        ]
    )
    trained_model = ngram_model.train(
        train_df, table(LABEL_SCHEMA, *[(n, min(n % 3, 1)) for n in range(90)])
    )
    clean_text = generate_prose(100, 60)
    docs_df = with_conflicting_columns(
        documents(
            (1, clean_text),
            (1, clean_text),
            (None, clean_text),
            (2, generate_noisy_text(101, 60)),
        )
    )
    assert (
        collect_rows(quality_rules.filter_by_quality(docs_df, trained_model))
        == collect_rows(docs_df)[:3]
    )
    assert quality_rules.judge(docs_df.limit(0), trained_model).count() == 0


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, 1), (1, 1), (2, 1)],
        [(0, 0), (0, 1), (1, None), (None, 0), (2, 1), (3, 0)],
    ],
)
def test_uninformative_labels_produce_neutral_model(documents, table, labels):
    docs_df = documents(*[generate_prose(seed, 30) for seed in range(3)], None)
    predictions_df = quality_rules.judge(
        docs_df, ngram_model.train(docs_df, table(LABEL_SCHEMA, *labels))
    )
    assert collect_rows(predictions_df.select("kept", "probability")) == [
        (True, 0.5)
    ] * 3 + [(False, 0.5)]


def test_training_sample_is_bounded_and_deterministic(documents, table):
    docs_df = documents(*[generate_prose(seed, 20) for seed in range(60)])
    labels_df = table(LABEL_SCHEMA, *[(doc_id, doc_id % 2) for doc_id in range(60)])
    assert (
        len(
            ngram_model._sample_labelled_documents(
                docs_df, labels_df, "quality", 10, 10**6, 0
            )
        )
        == 10
    )
    sample = ngram_model._sample_labelled_documents(
        docs_df, labels_df, "quality", 50, 2000, 0
    )
    assert 1500 < sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 2000
    input_dfs = docs_df, docs_df.repartition(5)
    first_model, second_model = (
        ngram_model.train(df, labels_df, max_rows=20) for df in input_dfs
    )
    assert np.array_equal(first_model.weights, second_model.weights)


def test_site_classifier_is_accurate_on_held_out_documents(spark, medium_dir, model):
    docs_df = with_conflicting_columns(queries.read(spark, medium_dir))
    predictions_df = site_quality.classify(docs_df, model, col("source"), col("lang"))
    assert predictions_df.count() == docs_df.count()
    held_out_pdf = held_out(spark, medium_dir, predictions_df)
    assert (held_out_pdf.kept == held_out_pdf.quality).mean() > 0.94


@pytest.mark.usefixtures("many_partitions")
def test_site_scores_improve_accuracy_and_sparse_sites_shrink_to_corpus_prior(table):
    rng, scores, labels = random.Random(0), [], []
    for doc_id in range(6000):
        host = 0 if doc_id % 3 == 0 else rng.randrange(40)
        path = rng.choice("ab")
        labels.append(
            rng.random() < (0.1 if host % 2 or (host, path) == (0, "b") else 0.9)
        )
        text_probability = 1 / (1 + np.exp(-2 * rng.gauss(1 if labels[-1] else -1, 1)))
        scores.append((doc_id, f"h{host}", path, text_probability))
    neutral_docs = [(-1, "h0", "a"), (-2, "h0", "b"), (-3, "h1", "new")]
    neutral_docs += [(-4, "pair", ""), (-5, "one", "")]
    extra_scores = [(*row, 0.5) for row in neutral_docs] + [(-6, "pair", "", 0.99)]
    combined_df = site_quality.combine_site_scores(
        table(SCORE_SCHEMA, *scores, *extra_scores)
    )
    rows_by_id = {row.doc_id: row for row in combined_df.collect()}

    text_only_accuracy = np.mean(
        [(score[3] >= 0.5) == labels[score[0]] for score in scores]
    )
    assert (
        np.mean(
            [rows_by_id[doc_id].kept == label for doc_id, label in enumerate(labels)]
        )
        > text_only_accuracy + 0.05
    )
    assert (
        rows_by_id[-1].probability > 0.65
        and rows_by_id[-2].probability < 0.35
        and not rows_by_id[-3].kept
    )
    assert (
        0.5 < rows_by_id[-4].host_posterior < 0.75 and rows_by_id[-5].probability == 0.5
    )


def test_site_scores_handle_nulls_duplicates_extreme_probabilities_and_empty_input(
    table,
):
    rows = [
        (1, None, None, 1.0),
        (1, None, None, 1.0),
        (None, "a", None, 0.0),
        (2, "b", "x", None),
    ]
    combined_df = site_quality.combine_site_scores(table(SCORE_SCHEMA, *rows))
    assert_rows_equal(
        combined_df.select("doc_id", "kept"),
        [(1, True), (1, True), (None, False), (2, True)],
    )
    assert site_quality.combine_site_scores(table(SCORE_SCHEMA)).count() == 0


def test_parse_site_extracts_host_and_top_level_directory(table):
    urls_df = table(
        {"url": "string"},
        ("http://A.example/en/x/1",),
        ("http://a.example/1",),
        (None,),
    )
    sites_df = urls_df.select(*site_quality.parse_site(col("url")))
    assert collect_rows(sites_df) == [
        ("a.example", "/en/"),
        ("a.example", ""),
        ("", ""),
    ]
