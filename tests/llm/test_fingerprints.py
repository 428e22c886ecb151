import pytest
from pyspark.sql.functions import array, col, explode, lit, size

from tarnhouse.llm import fingerprints
from tarnhouse.llm.fingerprints import containment, jaccard_similarity, sketch
from tests.compare import collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    get_shingles,
    with_conflicting_columns,
)

PAIR_SCHEMA = {"a": "string", "b": "string"}


def test_similarity_metrics_are_exact_without_downsampling(table):
    a = generate_prose(1, 200) + " " + generate_prose(2, 100)
    b = generate_prose(2, 100).upper() + " " + generate_prose(1, 150)
    sketch_a = sketch(col("a"), 1)
    sketch_b = sketch(col("b"), 1)
    row = (
        table(PAIR_SCHEMA, (a, b))
        .select(jaccard_similarity(sketch_a, sketch_b), containment(sketch_a, sketch_b))
        .first()
    )
    shingles_a = get_shingles(a)
    shingles_b = get_shingles(b)
    assert tuple(row) == (
        len(shingles_a & shingles_b) / len(shingles_a | shingles_b),
        len(shingles_a & shingles_b) / len(shingles_a),
    )


def test_containment_detects_excerpt_in_long_text(table):
    chapter = generate_prose(1, 2000)
    book = f"{generate_prose(2, 100_000)} {chapter} {generate_prose(3, 100_000)}"
    candidates = (
        chapter,
        f"{chapter} {generate_prose(4, 2000)}",
        generate_prose(5, 2000),
    )
    pairs_df = table(PAIR_SCHEMA, *[(candidate, book) for candidate in candidates])
    sketch_a = sketch(col("a"))
    sketch_b = sketch(col("b"))
    metrics = (
        containment(sketch_a, sketch_b),
        jaccard_similarity(sketch_a, sketch_b),
        size(sketch_b),
    )
    full_overlap, half_overlap, no_overlap = pairs_df.select(*metrics).collect()
    assert full_overlap[0] == 1 and full_overlap[1] < 0.02 and no_overlap[0] == 0
    assert half_overlap[0] == pytest.approx(0.5, abs=0.07)
    assert full_overlap[2] == pytest.approx(202_000 / 8, rel=0.03)


def test_sketches_merge_and_downsample_exactly(table):
    words = generate_prose(1, 1000).split()
    pair_df = table(PAIR_SCHEMA, (" ".join(words[:600]), " ".join(words[500:])))
    full_text = lit(" ".join(words))
    merged = fingerprints.merge_sketches(sketch(col("a")), sketch(col("b")))
    downsampled = fingerprints.downsample_sketch(merged, 32)
    row = pair_df.select(
        merged, sketch(full_text), downsampled, sketch(full_text, 32)
    ).first()
    assert row[0] == row[1] and row[2] == row[3] and 0 < len(row[2]) < len(row[0])

    chunks_df = pair_df.select(
        lit(1).alias("doc_id"), explode(array("a", "b")).alias("text")
    )
    grouped_df = fingerprints.merge_sketches_by_group(
        fingerprints.fingerprint(chunks_df), ["doc_id"]
    )
    assert sorted(hash_row.hash for hash_row in grouped_df.collect()) == row[1]


def test_fingerprint_handles_edge_cases_and_empty_input(documents):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100)]
    docs_df = with_conflicting_columns(documents(*[(None, text) for text in texts * 2]))
    sketch_col = col("sketch")
    columns = [
        fingerprints.serialize_sketch(sketch_col),
        jaccard_similarity(sketch_col, sketch_col),
        containment(sketch_col, sketch_col),
    ]
    actual = collect_rows(fingerprints.fingerprint(docs_df).select(*columns))
    assert actual[: len(texts)] == actual[len(texts) :]
    assert actual[0] == ("8:", 1.0, None) and actual[-1][1:] == (1.0, 1.0)
    assert collect_rows(fingerprints.fingerprint(documents())) == []


def test_different_short_texts_have_different_fingerprints(documents):
    texts = {generate_prose(seed, 1 + seed % 12) for seed in range(120)} | {""}
    sketches_df = fingerprints.fingerprint(documents(*enumerate(texts)))
    assert len(
        set(
            collect_rows(
                sketches_df.select(fingerprints.serialize_sketch(col("sketch")))
            )
        )
    ) == len(texts)


def test_short_texts_are_compared_exactly(table):
    pairs = [("one", "two"), ("one", "ONE"), ("one", "")]
    for word_count in range(1, 60):
        text = generate_prose(word_count, word_count)
        pairs += [
            (text, generate_prose(100 + word_count, word_count)),
            (text, f"{text} {generate_prose(0, 4)}"),
        ]
    sketch_a = sketch(col("a"))
    sketch_b = sketch(col("b"))
    actual_df = table(PAIR_SCHEMA, *pairs).select(
        "a",
        "b",
        jaccard_similarity(sketch_a, sketch_b),
        containment(sketch_a, sketch_b),
    )
    for a, b, *metrics in actual_df.collect():
        shingles_a = get_shingles(a)
        shingles_b = get_shingles(b)
        assert metrics == [
            len(shingles_a & shingles_b) / len(shingles_a | shingles_b),
            len(shingles_a & shingles_b) / len(shingles_a),
        ]


def test_short_and_long_texts_are_compared_at_same_sampling_rate(table):
    excerpt = generate_prose(1, 60)
    pair_df = table(PAIR_SCHEMA, (excerpt, f"{excerpt} {generate_prose(2, 900)}"))
    sketch_a = sketch(col("a"))
    sketch_b = sketch(col("b"))
    metrics = (
        containment(sketch_a, sketch_b),
        containment(sketch_b, sketch_a),
        jaccard_similarity(sketch_a, sketch_b),
    )
    row = pair_df.select(sketch(col("a"), 1), sketch(col("b"), 1), *metrics).first()
    sample_a, sample_b = (
        {value for value in hashes if value < 2**63 // 8} for hashes in row[:2]
    )
    assert row[2:] == (
        1.0,
        len(sample_a) / len(sample_b),
        len(sample_a) / len(sample_b),
    )


def test_short_text_sketches_merge_and_downsample_exactly(table):
    rows = []
    for length, split_index in ((12, 3), (100, 50), (300, 10), (2000, 10)):
        words = generate_prose(length, length).split()
        rows.append(
            (
                " ".join(words[: split_index + 4]),
                " ".join(words[split_index:]),
                " ".join(words),
            )
        )
    texts_df = table(PAIR_SCHEMA | {"both": "string"}, *rows)
    sketch_a = sketch(col("a"))
    sketch_b = sketch(col("b"))
    full_text = col("both")
    chunk_sketches_df = texts_df.select(
        full_text, explode(array(sketch_a, sketch_b)).alias("sketch")
    )
    grouped_rows = fingerprints.merge_sketches_by_group(
        chunk_sketches_df, ["both"]
    ).collect()
    merged = fingerprints.merge_sketches(sketch_a, sketch_b)
    downsampled = fingerprints.downsample_sketch(merged, 32)
    for row in texts_df.select(
        merged, sketch(full_text), downsampled, sketch(full_text, 32), full_text
    ).collect():
        assert row[0] == row[1] and row[2] == row[3] != []
        assert (
            sorted(
                hash_row.hash for hash_row in grouped_rows if hash_row.both == row.both
            )
            == row[1]
        )
