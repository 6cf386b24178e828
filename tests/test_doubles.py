"""Doubled artists on invented rows, and against a comparison of all pairs."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from cadenza.plans.doubles import alike_entries, doubled_artists, halves, pair_shares
from tests.test_suggestions import edits, plain


def grouped(spark, artists, albums):
    """Entities of ``{id: name}`` whose albums are ``{id: [(year, title), ...]}``."""
    entries = [(a, 1000 * a + k, year, title) for a, own in albums.items() for k, (year, title) in enumerate(own)]
    found = doubled_artists(spark.createDataFrame(list(artists.items()), "id long, name string"),
                            spark.createDataFrame([e[1:] for e in entries], "id long, release_year int, title string"),
                            spark.createDataFrame([e[:2] for e in entries], "artist_id long, album_id long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(artists)
    return dict(rows)


def test_names_and_albums_decide(spark):
    one, two = [(1999, "First Light"), (2001, "Second")], [(2010, "Other"), (None, "Untitled")]
    artists = {5: "Ana Bell", 6: "BELL ANA", 7: "Aa Bell", 8: "Ana Bell", 9: "Ana Bell", 10: None, 11: "", 12: "Ana Ball", 13: "Zed", 14: "Nobody", 15: "Nobody"}
    albums = {5: one, 6: one, 7: [(1999, "first ligh"), (2001, "SECOND")], 8: two, 9: two[1:], 10: one, 11: one,
              12: [(1999, "First Light"), (2002, "Second"), (2003, "Third")], 13: one}
    found = grouped(spark, artists, albums)
    assert found == {5: 5, 6: 5, 7: 5, 8: 8, 9: 8, 10: 10, 11: 11, 12: 12, 13: 13, 14: 14, 15: 15}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)

    def slip(text):  # a misspelling made up for the test
        at = rng.randrange(len(text) + 1)
        return text[:at] + rng.choice(["", "x", "é"]) + text[at + rng.randrange(2):]

    artists, albums = {}, {}
    for i in range(1, 120):
        old = rng.choice(list(artists)) if i > 20 else None
        artists[i] = slip(artists[old]) if old else " ".join("".join(rng.choices("abc", k=3)) for _ in range(2))
        albums[i] = [(y, slip(t)) for y, t in albums[old]] if old else [(2000 + rng.randrange(3), "".join(rng.choices("xyz", k=5))) for _ in range(3)]

    def alike(a, b):
        (p, q), (s, t) = (plain(artists[a]), plain(artists[b])), ({(y, plain(x)) for y, x in albums[i]} for i in (a, b))
        names = edits(p, q) <= 1 or edits(" ".join(sorted(p.split())), " ".join(sorted(q.split()))) <= 1
        agree = sum(any(y == z and edits(x, w) <= 1 for z, w in t) for y, x in s)
        return names and agree >= max(len(s), len(t)) / 2

    entity = {i: i for i in artists}
    for a, b in combinations(artists, 2):
        if alike(a, b) and entity[a] != entity[b]:
            low, high = sorted((entity[a], entity[b]))
            entity = {i: low if e == high else e for i, e in entity.items()}
    assert grouped(spark, artists, albums) == entity and len(set(entity.values())) < len(artists)


def test_texts_one_edit_apart_share_a_half(spark):
    texts = ["a", "ab", "abc", "abcd", "abcde"]
    near = [(t, t[:k] + new + t[k + cut:]) for t in texts for k in range(len(t)) for new in ("", "x") for cut in (0, 1)]
    pairs = spark.createDataFrame([p for p in near if all(p)], "a string, b string")
    assert pairs.where(~F.arrays_overlap(halves(F.col("a")), halves(F.col("b")))).collect() == []


def test_shares_of_pairs(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)], "artist_id long, entity long")
    known = spark.createDataFrame([(1, 2), (4, 5)], "artist_id long, double_id long")
    assert tuple(pair_shares(groups, known).first()) == (0.5, 1 / 3)


def test_entries_are_shuffled_once_to_be_compared(spark):
    rows = spark.createDataFrame([(1, "ann lee", "ann lee", 2000, "first", 1), (2, "an lee", "an lee", 2000, "firs", 1),
                                  (3, "an lee", "an lee", 2001, "firs", 1)],
                                 "artist_id bigint, plain string, words string, year int, title string, n bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = alike_entries(rows, 0.5)
        assert [tuple(r) for r in found.collect()] == [(1, 2)]
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
