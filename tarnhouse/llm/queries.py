"""Queries that run the text operators with production settings on tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from tarnhouse.llm import (
    mixing,
    near_duplicates,
    ngram_model,
    packing,
    quality_rules,
    repeated_passages,
    site_quality,
    token_counts,
    url_filter,
)
from tarnhouse.llm.tokenizing import Tokenizer

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Allow/block rules keyed by host (including its subdomains) and path prefix.
SITE_RULES = {
    ("com", "/"): url_filter.ALLOW,
    ("example.com", "/en/"): url_filter.BLOCK,
    ("www.example.com", "/en/"): url_filter.ALLOW,
    ("net", "/es/"): url_filter.BLOCK,
    ("net", "/fr/"): url_filter.BLOCK,
}


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> ngram_model.NgramModel:
    """Train the n-gram quality model on the labelled documents in ``data_dir``."""
    return ngram_model.train(read(spark, data_dir), read(spark, data_dir, "labels"))


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a mix the same size as the input, with ``SOURCE_WEIGHTS`` assigned round-robin."""
    return mixing.plan_mix(documents, mixing.round_robin_weights(SOURCE_WEIGHTS))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences, returning each segment with its ``ids`` and their checksum."""
    tokenizer = Tokenizer(documents.sparkSession, TOKENIZER_FILE)
    segments = packing.pack(documents, tokenizer, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, quality probability and filter decision."""
    return quality_rules.judge(
        read(spark, data_dir), train_quality_model(spark, data_dir)
    )


def quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, given its text and site.

    These documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    model = train_quality_model(spark, data_dir)
    return site_quality.classify(
        read(spark, data_dir), model, col("source"), col("lang")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix, with its source's size and target."""
    plan = build_mix_plan(read(spark, data_dir))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return near_duplicates.find_components(read(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removed repeated spans and a hash of the remaining text."""
    deduped = repeated_passages.remove_repeated_spans(read(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or terms."""
    return url_filter.judge(read(spark, data_dir, "pages"), SITE_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the training sequences."""
    return pack_documents(read(spark, data_dir)).drop("ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts."""
    return token_counts.count_tokens(
        read(spark, data_dir), Tokenizer(spark, TOKENIZER_FILE)
    )
