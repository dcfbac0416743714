"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.llm import quality_classifier
from tallywick.llm.columns import null_to_empty
from tallywick.llm.embedding_dedup import find_near_duplicate_vectors
from tallywick.llm.language_id import fit_language_profiles
from tallywick.llm.line_dedup import dedup_lines
from tallywick.llm.mixing import plan_mix, round_robin_weights
from tallywick.llm.near_dedup import find_near_duplicate_groups
from tallywick.llm.packing import pack_documents
from tallywick.llm.quality_rules import evaluate_quality
from tallywick.llm.sharding import record_size, write_shards
from tallywick.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tallywick.session import new_run_dir

COSINE_THRESHOLD = 0.93
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 16
TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
# Advertising, adult, gambling and spam sites.
BLOCKED_DOMAINS = [
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a decimal string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def quality_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Train a classifier on the labelled ``docs``, holding out fold 0 of 5, and return its score."""
    labels = read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    return quality_classifier.train(
        docs, labels.selectExpr("doc_id", "quality AS label")
    ).score()


def build_packed_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_NAME), EOS_TOKEN_ID
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links at cosine >= 0.93, and its connected component."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(spark, docs, data_dir)
    scored = docs.select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals, rule votes and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document with source weights of 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether to keep it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with fold 2 of 4 held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(4) == 2
    prediction = fit_language_profiles(docs.filter(~held_out)).identify()
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, applying the URL rules and then the domain blocklist."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.tvf.inline(
        F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    )
    domains = spark.tvf.explode(F.lit(BLOCKED_DOMAINS))
    verdicts = apply_url_rules(
        pages, rules.toDF("verdict", "host", "path"), domains.toDF("host")
    )
    return verdicts.drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    chunks = build_packed_chunks(read_table(spark, data_dir, "documents"))
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed, and their count."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards of equal row counts and describe the written rows."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, new_run_dir(spark, "shards"), NUM_SHARDS).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
