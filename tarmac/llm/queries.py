"""The corpus jobs over the tables of a data folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (capture_archive, decontaminate, license_scan, line_quality, mixing, packing,
                        repeated_text, secret_scan, simhash, toxicity)
from tarmac.llm.common import held_out, stored, table
from tarmac.session import scratch_dir


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_groups(table(spark, data_dir, "documents"), shingle=3, max_bits=3).select(
        F.col("id").alias("doc_id"), simhash.print_text(F.col("print")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mixture(table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "shards")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of each."""
    found = decontaminate.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"))


def _scored(scores: DataFrame, threshold: float, *more: str) -> DataFrame:
    return scores.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), *more)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good, learned from labelled documents."""
    docs = table(spark, data_dir, "documents")
    model = line_quality.train(docs, table(spark, data_dir, "labels"))
    return _scored(line_quality.score_quality(docs, model), 0.3)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, with the labelled examples nearest to it."""
    docs = table(spark, data_dir, "documents")
    index = toxicity.train(docs, table(spark, data_dir, "labels"))
    return _scored(toxicity.score_toxicity(docs, index), 0.5, "evidence")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and index their captures by URL key and time."""
    return capture_archive.capture_index(
        table(spark, data_dir, "pages"), scratch_dir(spark, "archives"), crawled="2025-01-01T00:00:00Z", least_bytes=0)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long tokens and values of credentials' names, with the probability that each is a real credential.

    Values are masked; at most a quarter of one is shown. Findings outside the held-out fifth train the forest.
    """
    found = stored(secret_scan.find_candidates(table(spark, data_dir, "documents"), path=F.col("source")), "findings")
    labelled = found.where(~held_out(F.col("id"))).withColumn("label", secret_scan.assigned_credentials(found))
    return secret_scan.score_findings(found, labelled).select(
        F.col("id").alias("doc_id"), "start", F.length("value").alias("length"),
        F.concat(F.expr("left(value, least(4, length(value) div 4))"), F.lit("...")).alias("masked"), F.sha2("value", 256).alias("value_sha256"),
        "score", (F.col("score") >= 0.5).alias("is_secret"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once."""
    found = repeated_text.remove_repeats(table(spark, data_dir, "documents"), length=400, keep_first=False)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", gone.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document goes in training sequences of 4096 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the one TOKENIZER_DIR names.
    """
    vocabulary = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), vocabulary, end_id=1, capacity=4096)
    placed = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(placed, capacity=4096)
