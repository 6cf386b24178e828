"""Suggestions for misspelt names in link requests.

Two names are at most two edits apart only if deleting up to two characters from each can
give the same text.  Every name is therefore turned into hashes of all texts it gives that way,
and only names that share a hash are compared.  A chance hash match costs one comparison.

There are about a hundred times as many hashes as stored names.  A small bitmap of the hashes of
missing names tells which of them can match, so that the others are dropped where they arise.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadenza.operators.integrity import union_all
from cadenza.session import materialized

#: Most edits between a name and its suggestions.
NEAR = 2
#: The table and column that each side of a request names.
SIDES = {("artist_album", "from"): ("artists", "name"), ("artist_album", "to"): ("albums", "title"),
         ("compilation_track", "from"): ("compilations", "title"), ("compilation_track", "to"): ("tracks", "title")}
#: Hashes worked out at once.
CHUNK = 2 ** 20
#: Bits in one slice of a bitmap of hashes, and most bits in all of it (32 MB).
SLICE, MOST_BITS = 2 ** 20, 2 ** 28


@F.pandas_udf(StringType())
def comparable(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC and lower case, with single spaces between words and none around them."""
    return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split()))


def shortened(names: list[str], seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each name with none, one and two characters deleted, as ``(positions in names, hashes)``.

    The hash of a text is the sum of its characters times powers of an odd number, so prefix sums
    give it for any deletion.  Names with equal ``seeds`` only can have equal hashes, chance aside.
    """
    power, back = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2 ** 64)
    by_size: dict[int, list[int]] = {}
    for at, name in enumerate(names):
        by_size.setdefault(len(name), []).append(at)
    for size, places in by_size.items():
        first, second = np.triu_indices(size, 1)
        powers = np.array([pow(power, k + 1, 2 ** 64) for k in range(size)], dtype=np.uint64)
        step = max(1, CHUNK // max(1, len(first)))
        for at in range(0, len(places), step):
            own = np.array(places[at:at + step])
            codes = np.array([[ord(c) for c in names[i]] for i in own], dtype=np.uint64).reshape(len(own), size)
            sums = []  # over all characters before a position, moved forward by 0, 1 and 2 places
            for _ in range(NEAR + 1):
                sums.append(np.hstack([np.zeros((len(own), 1), np.uint64), np.cumsum(codes * powers, axis=1)]))
                powers = powers * np.uint64(back)
            powers = powers * np.uint64(pow(power, NEAR + 1, 2 ** 64))
            one, end = np.arange(size), size
            found = np.hstack([sums[0][:, end:], sums[0][:, one] + sums[1][:, end:] - sums[1][:, one + 1],
                               sums[0][:, first] + sums[1][:, second] - sums[1][:, first + 1]
                               + sums[2][:, end:] - sums[2][:, second + 1]])
            mixed = (found ^ seeds[own, None]) * np.uint64(power)
            yield np.repeat(own, mixed.shape[1]), mixed.ravel().view(np.int64)


def hash_bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap with two bits set for each value of the column ``hash``; see :func:`may_hold`."""
    size = min(MOST_BITS, max(SLICE, 2 ** (16 * hashes.count()).bit_length()))
    places = F.explode(F.array(*[F.shiftrightunsigned("hash", n).bitwiseAND(F.lit(size - 1)) for n in (36, 8)])).alias("place")

    def filled(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SLICE, dtype=bool)
        bits[group["place"].to_numpy() % SLICE] = True
        return pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bitmap = np.zeros((size // SLICE, SLICE // 8), dtype=np.uint8)
    slices = hashes.select(places).distinct().groupBy(F.floor(F.col("place") / SLICE).alias("slice"))
    for row in slices.applyInPandas(filled, "slice long, bits binary").toLocalIterator():
        bitmap[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.ravel()


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes can be among those of the bitmap: all that are, and a few others."""
    def test(at: np.ndarray, shift: int) -> np.ndarray:
        place = (at.view(np.uint64) >> np.uint64(shift)) & np.uint64(8 * len(bitmap) - 1)
        return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    found = test(hashes, 36)
    found[found] = test(hashes[found], 8)
    return found


def name_hashes(names: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """``hash, name_key`` for every hash of the names in ``table_name, plain, name_key``.

    With a bitmap ``among``, hashes that it can't hold are left out.
    """
    bitmap = None if among is None else names.sparkSession.sparkContext.broadcast(among)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seeds = pd.util.hash_array(batch["table_name"].to_numpy(dtype=object), categorize=True)
            keys = batch["name_key"].to_numpy()
            for at, hashes in shortened(list(batch["plain"]), seeds):
                if bitmap is not None:
                    held = may_hold(bitmap.value, hashes)
                    at, hashes = at[held], hashes[held]
                yield pd.DataFrame({"hash": hashes, "name_key": keys[at]})

    return names.select("table_name", "plain", "name_key").mapInPandas(hashed, "hash long, name_key long")


def suggest_link_names(named_links: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The closest stored names for each requested name that no row has: ``request_id, side, suggestion, distance``.

    Names are compared by :func:`comparable`; all at the smallest distance are given, if that is
    at most ``NEAR``.  Names that compare as empty are neither looked up nor suggested.  The work
    for a name grows with the square of its length, and with the number of names at that distance.
    """
    stored = union_all([tables[t].select(F.lit(t).alias("table_name"), F.col(c).alias("name"))
                        for t, c in SIDES.values()]).where(F.col("name").isNotNull()).distinct()
    asked = union_all([named_links.where(F.col("link") == link).select(
        "request_id", F.lit(side).alias("side"), F.lit(table).alias("table_name"), F.col(f"{side}_name").alias("name"))
        for (link, side), (table, _) in SIDES.items()]).where(F.col("name").isNotNull())
    missing = _with_keys(asked.join(stored, ["table_name", "name"], "left_anti"), "missing-names")

    # Only names about as long as a missing one can be near it.
    sizes = missing.select("table_name", F.explode(F.sequence(F.char_length("plain") - NEAR, F.char_length("plain") + NEAR))
                           .alias("size")).distinct()
    known = _with_keys(stored, "stored-names")
    close = known.select("table_name", "plain", "name_key").distinct().join(
        F.broadcast(sizes), [known["table_name"] == sizes["table_name"], F.char_length("plain") == sizes["size"]], "left_semi")
    wanted = materialized(name_hashes(missing.select("table_name", "plain", "name_key").distinct()).distinct(), "name-hashes")
    pairs = (name_hashes(close, hash_bitmap(wanted)).withColumnRenamed("name_key", "known_key").join(wanted, "hash")
             .select("name_key", "known_key").distinct())

    distance = F.levenshtein("plain", "known_plain", NEAR)
    plain = missing.select("table_name", "plain", "name_key").distinct()
    near = (pairs.join(plain, "name_key")
            .join(known.select(F.col("name_key").alias("known_key"), F.col("table_name").alias("known_table"),
                               F.col("plain").alias("known_plain"), F.col("name").alias("suggestion")), "known_key")
            .where((F.col("table_name") == F.col("known_table")) & (distance >= 0))
            .select("table_name", "plain", "suggestion", distance.alias("distance")))
    near = materialized(near, "near-names")
    least = near.groupBy("table_name", "plain").agg(F.min("distance").alias("distance"))
    return (missing.join(least, ["table_name", "plain"]).join(near, ["table_name", "plain", "distance"])
            .select("request_id", "side", "suggestion", "distance"))


def _with_keys(names: DataFrame, label: str) -> DataFrame:
    """Names with their comparable form and a hash of it; those that compare as empty are left out."""
    plain = names.withColumn("plain", comparable("name")).where(F.col("plain") != "")
    return materialized(plain.withColumn("name_key", F.xxhash64("table_name", "plain")), label)
