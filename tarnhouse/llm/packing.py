"""Pack documents into training sequences: concatenate all tokens, then split at a fixed length.

The first pass tokenizes the texts and stores their token ids with partition-local offsets. A prefix
sum over the partition totals converts those to global offsets, and the second pass splits at
sequence boundaries. No tokens are shuffled, and only the final sequence can need padding.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tarnhouse.llm.batches import slice_by_budget, byte_sizes
from tarnhouse.llm.tokenizing import ID_TYPE, TEXT_BYTES, Tokenizer
from tarnhouse.operators.rows import create_local_df
from tarnhouse.storage.scratch import materialize

SEQUENCE_TOKENS = 4096


def pack(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    seq_len: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and return one row per segment.

    A document has ``doc_tokens`` tokens: those of its text, followed by ``eos_id``. A segment holds
    ``length`` of them beginning at ``start``, stored in ``ids`` as little-endian 32-bit integers,
    and is placed at ``offset`` in sequence ``sequence_id``. Every token belongs to exactly one
    segment, and there are no gaps.

    Documents are packed in input partition and row order. Every row is packed, including duplicates
    and rows with a null id; a null or empty text produces only ``eos_id``.
    """
    if seq_len < 1:
        raise ValueError("a sequence must hold at least one token")
    encoded = materialize(_encode_documents(documents, tokenizer))
    with_offsets = encoded.join(
        broadcast(_compute_partition_offsets(encoded)), "part"
    ).select(
        "doc_id",
        "doc_tokens",
        (col("part_start") + col("local_start")).alias("first"),
        concat("ids", lit(_token_id_to_bytes(eos_id))).alias("ids"),
    )

    doc_start = col("first")
    doc_end = col("first") + col("doc_tokens")
    seq_id_bounds = (
        call_function("div", pos, lit(seq_len)) for pos in (doc_start, doc_end - 1)
    )
    seq_start = col("sequence_id") * seq_len
    segment_start = greatest(doc_start, seq_start)
    start = segment_start - doc_start
    length = least(doc_end, seq_start + seq_len) - segment_start
    bytes_per_token = ID_TYPE.itemsize
    return with_offsets.withColumn(
        "sequence_id", explode(sequence(*seq_id_bounds))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        col("ids")
        .substr(start * bytes_per_token + 1, length * bytes_per_token)
        .alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - seq_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, seq_len: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Merge segments into one row per ``sequence_id`` with ``n_tokens``, ``ids``, ``boundaries``.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    segment = struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") > 1, seq_len - col("n_tokens")).otherwise(0)
    padding = lit(_token_id_to_bytes(pad_id) * seq_len)
    padding = substring(padding, 1, (pad_length * ID_TYPE.itemsize).cast("int"))
    ids = aggregate("pieces", lit(b""), lambda acc, x: concat(acc, x.ids))
    boundaries = transform("pieces", lambda x: x.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(ids, padding).alias("ids"),
        boundaries.alias("boundaries"),
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return np.array([token_id], ID_TYPE).tobytes()


def _encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each text into ``ids`` and record its ``local_start`` within partition ``part``."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            for chunk in slice_by_budget(byte_sizes(batch["text"]), TEXT_BYTES):
                ids = tokenizer.encode(batch["text"][chunk])
                token_counts = byte_sizes(ids) // ID_TYPE.itemsize + 1
                end_offsets = offset + np.cumsum(token_counts)
                offset = end_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "part": np.full(len(ids), partition_id, np.int32),
                        "local_start": end_offsets - token_counts,
                        "doc_tokens": token_counts,
                        "ids": ids,
                    }
                )

    text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    schema = (
        "doc_id bigint, part int, local_start bigint, doc_tokens bigint, ids binary"
    )
    texts = documents.select(col("doc_id").cast("bigint"), text)
    return texts.mapInArrow(encode_partition, schema)


def _compute_partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return each partition's starting token offset, collecting only one row per partition."""
    totals = sorted(encoded.groupBy("part").agg(F.sum("doc_tokens")).collect())
    offsets, offset = [], 0
    for partition_id, token_count in totals:
        offsets.append((partition_id, offset))
        offset += token_count
    return create_local_df(
        encoded.sparkSession, offsets, {"part": "int", "part_start": "bigint"}
    )
