"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the documents from the previous stage, and the input table
directory. All stages except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tarnhouse.llm import (
    mixing,
    near_duplicates,
    quality_rules,
    queries,
    repeated_passages,
)
from tarnhouse.session import build_session
from tarnhouse.storage.scratch import IntermediateTables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules trained on the labels in ``sf_dir``. Drop rows with null text."""
    return quality_rules.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or no ID are not clustered."""
    return near_duplicates.keep_one_per_component(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left empty, and recompute ``n_chars``."""
    deduplicated_docs = repeated_passages.deduplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_docs
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_docs.withColumn("n_chars", coalesce(text_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Drop rows with no words."""
    return mixing.apply_mix(docs, queries.build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return packed sequence segments with IDs."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    (_, first_stage), *remaining_stages = STAGES
    with IntermediateTables() as intermediates:
        docs = intermediates.store(
            first_stage(spark, queries.read(spark, sf_dir), sf_dir)
        )
        for _, stage in remaining_stages:
            docs = intermediates.replace(docs, stage(spark, docs, sf_dir))
        return intermediates.keep(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
