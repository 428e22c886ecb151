import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm import queries, repeated_passages, suffix_sort
from tarnhouse.llm.repeated_passages import remove_repeated_spans, deduplicate_passages
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    remove_repeated_passages,
    read_rows,
    with_conflicting_columns,
)


def check_suffix_array(data: bytes, groups: list[int], **options):
    starts = np.arange(len(data))
    suffix_array = suffix_sort.sort_suffixes(
        np.frombuffer(data, np.uint8),
        starts,
        len(data) - starts,
        np.array(groups),
        **options,
    )
    expected_order = sorted(starts, key=lambda start: (groups[start], data[start:]))
    assert suffix_array.order.tolist() == expected_order
    for a, b, actual_lcp in zip(
        expected_order, expected_order[1:], suffix_array.common[1:], strict=False
    ):
        expected_lcp = len(os.path.commonprefix([data[a:], data[b:]]))
        assert actual_lcp == (expected_lcp if groups[a] == groups[b] else -1)


@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=1, max_size=90).map(bytes),
    st.integers(1, 90),
)
@settings(deadline=None, database=None)
def test_suffixes_sort_lexicographically(data, group_size):
    check_suffix_array(data, [start // group_size for start in range(len(data))])


def test_sort_retries_on_hash_collision(monkeypatch):
    sort_calls = []
    original_mergesort = suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort,
        "_mergesort",
        lambda *args: sort_calls.append(1) or original_mergesort(*args),
    )
    for seed in range(20):
        check_suffix_array(
            bytes(random.Random(seed).choices(b"abc", k=24)), [0] * 24, prime=251
        )
    assert len(sort_calls) > 25


def test_corpus_passage_removal_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir)]
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned_bytes),
            len(spans),
            hashlib.sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, size, spans, cleaned_bytes in remove_repeated_passages(rows, 200)
    ]
    assert_rows_equal(queries.repeated_passage_removal(spark, small_dir), expected)


def test_handles_length_threshold_overlaps_long_texts_and_edge_cases(documents):
    def random_letters(seed, count):
        return "".join(random.Random(seed).choices("abcdefgh", k=count))

    long_text = random_letters(1, 150_000)
    split_passage = random_letters(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{random_letters(3, 199)}{delimiter}" for delimiter in "XY"),
        *(f"{delimiter}{random_letters(4, 200)}{delimiter}" for delimiter in "XY"),
        "z" * 200,
        "y" * 201,
        "start " + "na " * 3000 + "end",
        split_passage[:150],
        split_passage[150:],
        split_passage,
        long_text,
        long_text[2**15 - 100 : 2**15 + 100] + "-" + long_text[-200:],
        random_letters(5, 250) + random_letters(6, 250),
        random_letters(6, 250) + random_letters(5, 250),
    ]
    rows = [
        *enumerate(texts),
        (99, random_letters(7, 400)),
        (99, random_letters(7, 400)),
        (99, random_letters(8, 400)),
    ]
    rows += [
        (None, random_letters(9, 400)),
        (None, split_passage + random_letters(10, 50)),
        (None, None),
    ]
    assert_rows_equal(
        remove_repeated_spans(with_conflicting_columns(documents(*rows))),
        remove_repeated_passages(rows, 200),
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("length", "group_segments"), [(1, 64), (14, 8), (60, 16)])
def test_finds_all_matches_with_skewed_anchors(documents, length, group_segments):
    rng = random.Random(length)
    passage = generate_prose(0, 12)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [
        generate_noise() + passage[: rng.choice([25, 48, 99])] + generate_noise()
        for _ in range(200)
    ]
    rows = list(enumerate(texts + texts[:1] * 100))
    assert_rows_equal(
        remove_repeated_spans(documents(*rows), length, group_segments),
        remove_repeated_passages(rows, length),
    )


def test_periodic_text_is_deduplicated_without_shuffling_every_window(documents):
    rows = [
        *enumerate(
            [f"<{'-' * 99_000}>", "ab " * 30_000, "-" * 200, "=" * 300 + "+" * 300]
        )
    ]
    assert_rows_equal(
        remove_repeated_spans(documents(*rows)), remove_repeated_passages(rows, 200)
    )
    texts_df = documents(*rows).selectExpr(
        "doc_id AS doc", "0 AS checksum", "binary(text) AS bytes"
    )
    assert (
        repeated_passages._compute_anchors(
            repeated_passages._pieces(texts_df, 200), 200, 67
        ).count()
        < 700
    )


def test_deduplication_respects_character_boundaries_and_drops_emptied_rows(documents):
    passage = generate_prose(1, 60)
    duplicate_text = generate_prose(2, 60)
    docs_df = documents(
        f"a {passage}é b",
        f"c-{passage}è d",
        duplicate_text,
        duplicate_text,
        None,
        "",
        "clean",
    )
    deduplicated_df = deduplicate_passages(with_conflicting_columns(docs_df))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [(0, "a  b"), (1, "c- d"), (4, None), (5, ""), (6, "clean")]
    assert_rows_equal(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_empty_input(documents):
    assert (
        collect_rows(remove_repeated_spans(documents()))
        == collect_rows(deduplicate_passages(documents()))
        == []
    )
