"""Corpus jobs over a folder of tables: each reads ``documents`` or ``pages`` whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.llm import (exact_dedup, fill_in_middle, jaccard_join, license_scan, lm_scoring, repetition, shard_packing,
                            source_mix, toxicity, va_clusters, warc, wavelet, window_packing)

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The slot of every document in a mixture that lifts small sources."""
    return source_mix.mix_sources(_table(spark, sf_dir, "documents"))


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens as read back from the token shard files."""
    manifest = wavelet.write_token_shards(_table(spark, sf_dir, "documents"), tokenizer_file())
    return wavelet.read_token_shards(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays."""
    return exact_dedup.exact_groups(_table(spark, sf_dir, "documents"))


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's repetition measures and verdict."""
    return repetition.repetition_rules(_table(spark, sf_dir, "documents"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of near equal size."""
    placed = shard_packing.assign_shards(_table(spark, sf_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def packed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document in training windows of 4096 tokens."""
    pieces = window_packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record as read back from the WARC archives."""
    manifest = warc.write_archives(_table(spark, sf_dir, "pages"))
    return warc.read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learned without the held-out quarter of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    documents = _table(spark, sf_dir, "documents")
    lexicon = toxicity.learn_lexicon(documents, _table(spark, sf_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates by five-word shingles."""
    return jaccard_join.similar_documents(_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's score by a model that has not seen the held-out fifth."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    documents = _table(spark, sf_dir, "documents")
    model, vocabulary = lm_scoring.train(documents.where(~held_out))
    scored = lm_scoring.score_texts(documents, model, vocabulary)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's license phrases and notices."""
    return license_scan.license_labels(_table(spark, sf_dir, "documents"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable vector's cluster among sixteen."""
    return va_clusters.cluster_vectors(_table(spark, sf_dir, "embeddings"))


def middles_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged to have its middle last, as digests of the new text and of the original rebuilt from it."""
    return fill_in_middle.with_originals(fill_in_middle.fill_in_middle(_table(spark, sf_dir, "documents")))
