import random

import numpy as np
import pytest

from tarnhouse.llm import queries
from tarnhouse.llm.group_links import link_within_groups
from tarnhouse.llm.near_duplicates import (
    MinHash,
    find_components,
    keep_one_per_component,
)
from tarnhouse.storage.scratch import IntermediateTables
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    find_near_duplicate_components,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_corpus_components_match_brute_force(spark, medium_dir):
    expected = find_near_duplicate_components(
        {row["doc_id"]: row["text"] for row in read_rows(medium_dir)}
    )
    assert sum(not is_kept for *_, is_kept in expected) > 80
    assert_rows_equal(queries.near_duplicate_components(spark, medium_dir), expected)


def test_handles_threshold_transitive_matches_casing_and_short_texts(documents):
    long_text = generate_prose(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        # Sharing 75 of 100 shingles meets the similarity threshold; sharing 74 does not.
        *(
            make_numbered_words(0, 104),
            make_numbered_words(0, 79),
            make_numbered_words(200, 304),
            make_numbered_words(200, 278),
        ),
        *(make_numbered_words(start, start + 104) for start in range(1200, 1000, -10)),
        *("Two Words", "two\nwords", "two words more", "É a", "é a"),
        *(long_text, long_text + " tail", long_text[: len(long_text) // 2]),
    ]
    components_df = find_components(with_conflicting_columns(documents(*texts)))
    assert_rows_equal(
        components_df, find_near_duplicate_components(dict(enumerate(texts)))
    )


@pytest.mark.usefixtures("many_partitions")
def test_buckets_and_clusters_spanning_multiple_blocks_stay_connected(documents):
    rng, base_words, texts = random.Random(0), make_numbered_words(0, 90).split(), []
    for doc_id in range(240):
        words = list(base_words)
        for index in rng.sample(range(90), rng.choice([1, 2, 3, 3, 4])):
            words[index] = f"edit{doc_id}"
        texts.append(" ".join(words))
    texts += [text + " more" for text in texts[::9]] + texts[:1] * 130
    components_df = find_components(documents(*texts), MinHash(block_rows=24))
    assert_rows_equal(
        components_df, find_near_duplicate_components(dict(enumerate(texts)))
    )


def test_large_matching_group_yields_about_one_edge_per_member(table):
    schema = {"group": "bigint", "id": "bigint", "payload": "binary"}
    members_df = table(schema, *[(7, member_id, b"x") for member_id in range(3000)])
    with IntermediateTables() as intermediates:
        edges_df = link_within_groups(
            members_df,
            lambda *_: lambda _, candidates: np.ones(len(candidates), bool),
            200,
            intermediates,
        )
        assert edges_df.distinct().count() == 2999 and edges_df.count() < 3500


def test_keeps_one_row_per_component_and_preserves_columns(documents):
    a = generate_prose(1, 80)
    b = generate_prose(2, 80)
    rows = [
        (5, a),
        (5, a),
        (8, a + " x"),
        (9, b),
        (9, "short"),
        (None, a),
        (None, a),
        (3, None),
    ]
    deduplicated_df = keep_one_per_component(
        with_conflicting_columns(documents(*rows, (4, None)))
    )
    expected = [(5, a), (9, b), (None, a), (None, a), (3, None), (4, None)]
    assert_rows_equal(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_empty_input(documents):
    assert collect_rows(find_components(documents())) == []


def test_minhash_match_count_lower_bounds():
    assert MinHash().sure_successes(64, 4) == 5
    assert MinHash().sure_successes(256, 1) == 158
    assert MinHash(min_percent=100).sure_successes(64, 4) == 64
