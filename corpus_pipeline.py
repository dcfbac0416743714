"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All
stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.llm import queries
from tallywick.llm.line_dedup import drop_repeated_lines
from tallywick.llm.mixing import mix_sources, round_robin_weights
from tallywick.llm.near_dedup import drop_near_duplicates
from tallywick.llm.staging import materialize_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below the minimum."""
    return docs.filter(
        queries.quality_score(spark, docs, sf_dir) >= queries.MIN_QUALITY_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words."""
    return mix_sources(docs, round_robin_weights(queries.SOURCE_WEIGHTS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack each chunk, with its ids, into a training sequence."""
    return queries.build_packed_chunks(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
