"""From raw documents to token ids: a cleaning pipeline over the corpus operators.

Every stage works on what the one before it kept and wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import decontamination, jobs, line_quality, pairwise_quality, sentencepiece_codec, simhash_groups
from cadenza.session import materialized


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and cut boilerplate lines from the others."""
    cleaned = line_quality.clean(docs)
    return jobs.with_length(cleaned) if "n_chars" in docs.columns else cleaned


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the cut learned from all quality labels."""
    ranking = pairwise_quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return pairwise_quality.keep_good(docs, ranking)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_groups.keep_one(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining document."""
    docs = docs.select("doc_id", "lang", "source", "text")
    return sentencepiece_codec.encode(docs, jobs.model_path()).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("SentencePiece encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each one written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), "corpus")
    return docs
