from collections import Counter

import pytest

import corpus_pipeline
from tarnhouse.llm import queries
from tarnhouse.storage.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    find_near_duplicate_components,
    remove_repeated_passages,
    read_rows,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
DOCUMENT_SCHEMA |= {"n_chars": "bigint"}


def iter_stage_results(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark, table, small_dir):
    corpus_rows = read_rows(small_dir)
    edge_case_rows = [
        {"doc_id": 1000 + index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    null_id_row = {
        "text": " ".join(
            reversed(max((row["text"] for row in corpus_rows), key=len).split())
        )
    }
    docs_df = with_conflicting_columns(
        table(
            DOCUMENT_SCHEMA,
            *corpus_rows,
            *corpus_rows[:20],
            *edge_case_rows,
            null_id_row
        )
    )
    *stage_dfs, packed_df = iter_stage_results(spark, docs_df, small_dir)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, passages_removed, mixed = (
        [row[:2] for row in df.collect()] for df in stage_dfs
    )

    labels = {row["doc_id"]: row["quality"] for row in read_rows(small_dir, "labels")}
    assert len(filtered) > 160 and all(labels.get(doc_id, 1) for doc_id, _ in filtered)

    texts_by_id = {doc_id: text for doc_id, text in filtered if doc_id is not None}
    representatives = [
        (doc_id, texts_by_id[doc_id])
        for doc_id, _, _, is_kept in find_near_duplicate_components(texts_by_id)
        if is_kept
    ]
    assert Counter(deduplicated) == Counter(
        representatives + [row for row in filtered if row[0] is None]
    )

    expected_cleaned = [
        (doc_id, cleaned_bytes.decode(errors="ignore"))
        for doc_id, _, _, cleaned_bytes in remove_repeated_passages(deduplicated, 200)
    ]
    assert (
        Counter(passages_removed)
        == Counter(row for row in expected_cleaned if row[1].strip())
        != Counter(deduplicated)
    )
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()

    assert set(mixed) < set(passages_removed) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(
        row.doc_id for row in packed_df.filter("start = 0").collect()
    ) == Counter(doc_id for doc_id, _ in mixed)


def test_all_stages_handle_empty_input(spark, table, small_dir):
    assert [
        df.count()
        for df in iter_stage_results(spark, table(DOCUMENT_SCHEMA), small_dir)
    ] == [0] * 5


def test_pipeline_packs_full_length_sequences(spark, small_dir):
    packed_df = corpus_pipeline.run(spark, small_dir)
    lengths = [
        row[1]
        for row in sorted(packed_df.groupBy("sequence_id").sum("length").collect())
    ]
    total_tokens = (
        queries.document_token_counts(spark, small_dir)
        .groupBy()
        .sum("n_tokens")
        .first()[0]
    )
    assert set(lengths[:-1]) == {4096} and sum(lengths) == pytest.approx(
        0.7 * total_tokens, rel=0.25
    )
