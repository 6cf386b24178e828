"""The corpus operators as jobs over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (byte_sharding, decontamination, hard_negatives, language_id, lattice_likelihood, line_quality, pairwise_quality,
                         sentencepiece_codec, simhash_groups, template_extraction, token_counts, url_templates, whitening)
from cadenza.llm.texts import crc32_remainder, whole_text
from cadenza.llm.vectors import usable

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SHARDS = 40
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def model_path(name: str = MODEL) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set anew from the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode(docs, model_path(), restored_col="restored").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "restored")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    return line_quality.judge(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "cut_chars")


def quality_ranking(docs: DataFrame, labels: DataFrame) -> pairwise_quality.Ranking:
    """Fit on labelled documents outside the held-out third."""
    return pairwise_quality.fit(docs, labels.where(crc32_remainder("doc_id", 3) != 1))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.  A third of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    scored = pairwise_quality.score(docs, quality_ranking(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", F.coalesce(crc32_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = decontamination.inspect(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id in its group."""
    return simhash_groups.group(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds the token limit."""
    counted = token_counts.with_token_counts(_table(spark, folder, "documents"), model_path())
    return counted.select("doc_id", F.octet_length(whole_text("text")).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of each page is allowed or blocked, and by which rule."""
    return url_templates.judge(_table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot in it for every document; all shards have about the same number of bytes."""
    return byte_sharding.assign_shards(_table(spark, folder, "documents"), SHARDS).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return template_extraction.extract(_table(spark, folder, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from all but a held-out seventh of the ids."""
    docs = _table(spark, folder, "documents")
    training = F.coalesce(crc32_remainder("doc_id", 7) != 2, F.lit(True))
    return lattice_likelihood.score(docs, model_path(), training).select(
        F.col("id").alias("doc_id"), F.coalesce(crc32_remainder("id", 7) == 2, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every embedding, a row for each of the 32 leading components.

    Vectors are taken in steps of 1/64, as whole numbers.  An entry of 2 ** 46 or more can't be
    held exactly, so its row is left out, as is a row without a vector of numbers.  ``deviation``
    is null where it doesn't fit in 64 bits.
    """
    given = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    held = usable(given, "vector").where(F.forall("vector", lambda x: F.abs(x) < 2.0 ** 46))
    steps = held.select("vec_id", F.transform("vector", lambda x: F.floor(x * 64) + 1000000).alias("steps"))
    fitted, gap = whitening.fit(steps, "steps", 32)
    if not len(fitted.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    sums = F.array(*[F.lit(fitted.n * int(b) + int(e)).cast("long") for b, e in zip(fitted.base, fitted.excess)])
    gaps = F.zip_with("steps", sums, lambda x, total: F.try_subtract(F.try_multiply(F.lit(fitted.n), x), total))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda done, x: F.try_add(done, F.try_multiply(x, x)))
    explained = F.array(*[F.lit(float(e / fitted.total)) for e in fitted.variances])
    placed = whitening.whitened(steps.withColumn("deviation", deviation), fitted, "steps")
    return (placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(gap).alias("identity_error")))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, on vectors in steps of 1/256.

    Labels of every seventh row are moved on by one, as if mislabelled.
    """
    given = _table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = usable(given, "embedding").select("vec_id", moved.alias("label"), steps.alias("steps"))
    return hard_negatives.mine(rows, F.col("vec_id") % 50 == 0, "vec_id", "steps", "label")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.  A third of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(crc32_remainder("doc_id", 3) != 1))
    held_out = F.coalesce(crc32_remainder("doc_id", 3) == 1, F.lit(False))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
