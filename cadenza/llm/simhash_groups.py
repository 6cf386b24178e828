"""Groups of near-duplicate texts by SimHash, found with covering locality-sensitive hashing.

A fingerprint has 64 bits; two texts are linked if theirs differ in at most three.  Covering
hashing makes sure that no such pair is missed: every bit gets one of the 15 non-zero vectors
of length four over {0, 1}, and for each of the 15 vectors v there is a mask of the bits whose
vector has an odd inner product with v.  Up to three differing bits span at most three
dimensions, so some v is orthogonal to all of them, and its mask hides every difference: the
pair agrees on that mask and meets in that table.

Copies share a fingerprint, so only distinct fingerprints are compared.  A bucket with too many
of them is split by covering its free bits with 15 further masks, which keeps the guarantee;
each split leaves about half of the bits free, so the size of a bucket is bounded by their
number, whatever the data.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.graph import connected_components
from cadenza.session import materialized

BITS = 64
RADIUS = 3
#: Distinct fingerprints that are compared with each other in one task.
CROWDED = 8000
CHUNK = 100_000


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without words.

    A-Z are lower-cased; words are parted by ASCII white space.  A bit is set if it is set in
    over half of the shingles' XXH64 values.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, n, CHUNK):
        part = found[start:min(n, start + CHUNK) + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(found) >= shingle else [found]
        hashes = np.array([digest(join(g), seed) for g in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def covering_masks(bits: list[int], radius: int = RADIUS) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` of them are all left out by some mask."""
    vectors = range(1, 2 ** (radius + 1))
    label = {bit: vectors[i % len(vectors)] for i, bit in enumerate(bits)}
    return [sum(1 << bit for bit in bits if (label[bit] & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _split(mask: int) -> list[int]:
    """The masks that split a bucket of ``mask``: it, with each mask that covers its free bits."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return sorted({mask | extra for extra in covering_masks(free)})


def spanning_links(values: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``radius`` would, one less than members."""
    left, links = np.sort(values).view(np.uint64), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                links += [(int(at.view(np.int64)), int(x)) for x in left[near].view(np.int64)]
                queue += list(left[near])
                left = left[~near]
    return links


def near_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(src, dst)`` links that connect all distinct ``fp`` values within the radius."""
    @F.pandas_udf("array<struct<src:long,dst:long>>")
    def linked(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"src": a, "dst": b} for a, b in spanning_links(np.asarray(g, dtype=np.int64))] for g in groups])

    crowded = max(crowded, 2 ** 7)  # up to seven free bits can be left that no mask covers
    masks = covering_masks(list(range(BITS)))
    table = prints.select("fp", F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks])).alias("mask"))
    found = None
    while True:
        keyed = table.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = materialized(keyed.groupBy("mask", "key").count().where("count > 1"), "simhash-buckets")
        met = keyed.join(sizes, ["mask", "key"])
        links = (met.where(F.col("count") <= crowded).groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
                 .select(F.inline(linked("fps"))))
        found = links if found is None else found.unionByName(links)
        if sizes.where(F.col("count") > crowded).isEmpty():
            return found.distinct()
        splits = [(_signed(m), [_signed(x) for x in _split(m)]) for m in masks]
        masks = sorted({x for m in masks for x in _split(m)})
        finer = F.broadcast(prints.sparkSession.createDataFrame(splits, "mask long, finer array<long>"))
        table = (met.where(F.col("count") > crowded).join(finer, "mask")
                 .select("fp", F.explode("finer").alias("mask")).distinct())


def group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fp, component)`` per document: its fingerprint and the smallest id reachable over links.

    Texts without words have fingerprint 0 and are linked like any others.  Repeated rows get a
    row each; null ids name no group unless it has no other id.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    marked = materialized(docs.select(F.col(id_col).alias("id"), prints(F.col(text_col)).alias("fp")), "simhash")
    distinct = materialized(marked.groupBy("fp").agg(F.min("id").alias("first")), "simhash-distinct")
    links = materialized(near_links(distinct.select("fp")), "simhash-links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    parts = connected_components(nodes, links).withColumnRenamed("node", "fp")
    joined = distinct.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    firsts = materialized(joined.groupBy("component").agg(F.min("first").alias("smallest")), "simhash-firsts")
    named = materialized(joined.join(firsts, "component").select("fp", F.col("smallest").alias("component")), "simhash-names")
    return marked.join(named, "fp").select("id", "fp", "component")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group: the one with the smallest id, with all its columns.

    Null ids come last, and a hash of the text decides between equal ids.  Of rows with the same id
    and text, one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    grouped = group(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text")
    kept = grouped.where("id = component").select(F.col("id").alias("key")).distinct()
    return (docs.select(key.alias("key"), F.struct("*").alias("doc")).join(kept, "key", "left_semi")
            .dropDuplicates(["key"]).select("doc.*"))
