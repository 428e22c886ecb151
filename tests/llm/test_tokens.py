import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm import packing, queries
from tarnhouse.llm.batches import slice_by_budget
from tarnhouse.llm.token_counts import count_tokens
from tarnhouse.llm.tokenizing import Tokenizer
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [*" \n\t\r\x01\x0b\x1c\x85\u00a0\u0301'sa1.Σé▁_😀"]
FRAGMENTS += ["  ", "the ", "<|endoftext|>", "</s>"]


def load_reference_encoder(file: str):
    """Return a function that encodes unsplit text directly with the tokenizer's library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_in(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_splitting_at_every_boundary_preserves_tokens(spark, file):
    tokenizer = Tokenizer(spark, file, piece_chars=1, batch_bytes=16)
    reference_encode = load_reference_encoder(file)
    assert len(tokenizer._pieces(pa.array(["one two three"]))[0]) == 3

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
        )
    )
    @settings(deadline=None, database=None, max_examples=200)
    def assert_matches_reference(texts):
        expected = [reference_encode(text) for text in texts]
        assert tokenizer.count(pa.array(texts)).to_pylist() == list(map(len, expected))
        assert (
            list(map(ids_in, tokenizer.encode(pa.array(texts)).to_pylist())) == expected
        )

    assert_matches_reference()


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_token_counts_handle_edge_cases(spark, documents, file):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 30_000), "x" * 40_000]),
        (None, "a b"),
        (None, "a b"),
    ]
    tokenizer = Tokenizer(spark, file)
    reference_encode = load_reference_encoder(file)
    counts = [
        (doc_id, len((text or "").encode()), len(reference_encode(text)))
        for doc_id, text in rows
    ]
    actual = count_tokens(
        with_conflicting_columns(documents(*rows)), tokenizer, limit=2
    )
    assert_rows_equal(actual, [(*row, row[2] > 2) for row in counts])
    assert collect_rows(count_tokens(documents(), tokenizer)) == []


def test_stored_document_token_counts_match_reference(spark, small_dir):
    reference_encode = load_reference_encoder(queries.TOKENIZER_FILE)
    expected = [
        (row["doc_id"], len(reference_encode(row["text"])))
        for row in read_rows(small_dir)
    ]
    assert_rows_equal(
        queries.document_token_counts(spark, small_dir)[["doc_id", "n_tokens"]],
        expected,
    )


def test_batches_are_filled_up_to_budget():
    assert list(slice_by_budget([4, 6, 1, 25, 0, 10], 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, small_dir
):
    reference_encode = load_reference_encoder(queries.TOKENIZER_FILE)
    ids_by_doc = {
        row["doc_id"]: [*reference_encode(row["text"]), 2]
        for row in read_rows(small_dir)
    }
    chunks = queries.pack_documents(queries.read(spark, small_dir).repartition(7))
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for chunk in chunks.orderBy("sequence_id", "offset").collect():
        expected_ids = ids_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert ids_in(chunk.ids) == expected_ids and chunk.doc_tokens == len(
            ids_by_doc[chunk.doc_id]
        )
        assert chunk.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
        assert chunk.start == doc_offsets[chunk.doc_id]
        assert chunk.offset == sequence_offsets[chunk.sequence_id]
        doc_offsets[chunk.doc_id] += chunk.length
        sequence_offsets[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert list(sequence_offsets) == list(range(len(sequence_offsets)))
    assert set(list(sequence_offsets.values())[:-1]) == {4096}


@pytest.mark.parametrize("file", TOKENIZER_FILES[:2])
def test_sequences_contain_all_documents_in_order(spark, documents, file):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 20_000)]),
        (None, "a b"),
        (None, "a b"),
    ]
    reference_encode = load_reference_encoder(file)
    expected = [token for _, text in rows for token in [*reference_encode(text), 7]]
    chunks = packing.pack(
        with_conflicting_columns(documents(*rows)), Tokenizer(spark, file), 7, 100
    )
    sequences = (
        packing.assemble_sequences(chunks, 0, 100).orderBy("sequence_id").collect()
    )
    assert [
        token for row in sequences for token in ids_in(row.ids)[: row.n_tokens]
    ] == expected
    assert [tuple(boundary) for boundary in sequences[0].boundaries[:2]] == [
        (0, 0, 0, 1),
        (1, 1, 0, 1),
    ]


@pytest.mark.parametrize(
    ("rows", "last"), [(0, None), (8, [7] * 8), (10, [7, 7]), (11, [7] * 3 + [9] * 5)]
)
def test_only_the_last_sequence_is_padded(spark, documents, rows, last):
    chunks = packing.pack(
        documents(*[None] * rows), Tokenizer(spark, TOKENIZER_FILES[0]), 7, 8
    )
    sequences = (
        packing.assemble_sequences(chunks, 9, 8).orderBy("sequence_id").collect()
    )
    assert (ids_in(sequences[-1].ids) if sequences else None) == last
