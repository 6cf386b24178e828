"""Benchmark decontamination: find passages of benchmark items in training documents.

Items are cut into windows of ten words.  Their hashes are broadcast, every window of every
document is looked up, and a hit counts only if its words are really equal.  The plan has
DataFrame functions only; a document's words stay in their row until a hit is confirmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.texts import ascii_lower, free_name, whole_text
from cadenza.session import materialized

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
#: Windows that are broadcast at once.  A larger benchmark is looked up in several passes.
BROADCAST_WINDOWS = 500_000


def _words(text_col: str) -> Column:
    """Runs of digits, a-z and non-ASCII characters, after lower-casing A-Z."""
    return F.array_remove(F.split(ascii_lower(whole_text(text_col)), BETWEEN_WORDS), "")


def _count_words(text_col: str) -> Column:
    """As many as ``_words`` has, without lower-casing them."""
    return F.size(F.array_remove(F.split(whole_text(text_col), BETWEEN_ANY_CASE), ""))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(gram_hash, size, gram, item)``: the distinct windows of each item.

    An item shorter than a window is one window of its own length; one without words has none.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), _words(text_col).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    grams = items.select("item", "size", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.col("size")))).alias("gram"))
    return grams.select(F.xxhash64("gram").alias("gram_hash"), "size", "gram", "item").distinct()


def find_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """``(id, text_hash, at, size, item)``: each place where a window of an item occurs in a document.

    ``at`` counts words from one.
    """
    windows = materialized(benchmark_windows(benchmark), "benchmark-windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # 1 to 10
    passes = -(-windows.count() // broadcast_windows)
    worded = docs.select(F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("text_hash"),
                         _words(text_col).alias("words"))
    hits = docs.sparkSession.createDataFrame([], worded.select(
        "id", "text_hash", F.lit(0).alias("at"), F.lit(0).alias("size"), F.lit("").alias("item")).schema)
    for size in sizes:
        # a text with fewer words has one place, whose window is too short to match
        places = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
        placed = worded.select("*", F.explode(places).alias("at"))
        gram = F.slice("words", F.col("at"), size)
        for k in range(passes):
            part = windows.where((F.col("size") == size) & (F.pmod("gram_hash", F.lit(passes)) == k))
            # a range, as an equality would make the words a part of the join's hash key
            same = (F.xxhash64(gram) == part["gram_hash"]) & gram.between(part["gram"], part["gram"])
            hits = hits.unionByName(placed.join(F.broadcast(part), same).select("id", "text_hash", "at", "size", "item"))
    return hits


def inspect(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """One row per document: ``id, text_hash, n_words, n_hit, items, spans``.

    ``n_hit`` counts the words inside any hit, ``items`` are the ids of the items found, sorted as
    strings, and ``spans`` the merged word ranges (from, to; counted from one).  A null text has
    no words, and repeated rows get a row each.
    """
    hits = find_hits(docs, benchmark, id_col, text_col, broadcast_windows)
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("at", "size")), lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1)))))
    found = hits.groupBy("id", "text_hash").agg(covered.alias("covered"), F.sort_array(F.collect_set("item")).alias("items"))
    found = found.select(F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash"), "items", "covered")
    counted = docs.select(F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("text_hash"),
                          _count_words(text_col).cast("long").alias("n_words"))
    none = F.array().cast("array<int>")
    covered = F.coalesce("covered", none)
    firsts = F.filter(covered, lambda x, i: (i == 0) | (F.get(covered, i - 1) != x - 1))
    lasts = F.filter(covered, lambda x, i: (i == F.size(covered) - 1) | (F.get(covered, i + 1) != x + 1))
    return (counted.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_text_hash")), "left")
            .select("id", "text_hash", "n_words", F.size(covered).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.arrays_zip(firsts.alias("from"), lasts.alias("to")).alias("spans")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a window of any benchmark item.

    A null text holds none.  Repeated rows stay or go together.
    """
    own_id, own_hash = free_name(docs, "id"), free_name(docs, "text_hash")
    hit = materialized(find_hits(docs, benchmark, id_col, text_col).select("id", "text_hash").distinct(), "contaminated")
    hit = hit.toDF(own_id, own_hash)
    match = F.col(id_col).eqNullSafe(F.col(own_id)) & (F.xxhash64(whole_text(text_col)) == F.col(own_hash))
    return docs.join(hit, match, "left_anti")
