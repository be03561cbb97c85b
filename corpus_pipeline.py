"""From raw documents to a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``,
with the same columns; the last one returns the mix, a row per copy drawn. ``run``
writes every stage's result to the shared scratch area before the next one starts,
so a lost executor repeats only the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import decontaminate, exact_dedup, line_quality, mixing, simhash
from tarmac.llm.common import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line classifier finds bad."""
    model = line_quality.train(docs, table(spark, data_dir, "labels"))
    return line_quality.drop_low_quality(docs, model, threshold=0.3)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, max_bits=3)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("benchmark leaks", uncontaminated_documents),
    ("mixture", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
