"""Per-document token counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length

from tarnhouse.llm.batches import apply_text_udf
from tarnhouse.llm.tokenizing import TEXT_BYTES, Tokenizer


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, limit: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes``, ``n_tokens`` and ``over_limit`` flag.

    Runs in one pass with no shuffle. Texts are encoded in batches of similar byte size, long texts
    in pieces, and only the counts are returned from Python. Splitting does not change the counts.
    Null text is treated as empty; null ids and duplicate rows are preserved.
    """
    token_count = apply_text_udf(
        tokenizer.count, "bigint", make_valid_utf8("text"), TEXT_BYTES
    )
    counts = documents.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        token_count.alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
