"""Suggested names against a comparison of every requested name with every stored one."""

import random
import unicodedata

import pytest

from cadenza.plans.suggestions import hash_bitmap, name_hashes, suggest_link_names
from cadenza.sources.catalogue import Catalogue
from tests.compare import data_dir

SIDES = [("artist_album", "from_name", "artists", "name"), ("artist_album", "to_name", "albums", "title"),
         ("compilation_track", "from_name", "compilations", "title"), ("compilation_track", "to_name", "tracks", "title")]


def plain(name):
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def edits(a, b, most=2):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        if min(row) > most:
            return most + 1
    return row[-1]


def all_pairs(requests, stored):
    found = set()
    for link, side, table, _ in SIDES:
        names = stored[table]
        forms = {}
        for name in names:
            if plain(name):
                forms.setdefault(plain(name), []).append(name)
        for request, kind, *sides in requests:
            name = sides[side == "to_name"]
            if kind != link or name is None or name in names or not plain(name):
                continue
            near = [(edits(plain(name), form), form) for form in forms if abs(len(form) - len(plain(name))) <= 2]
            least = min((d for d, _ in near), default=3)
            found |= {(request, side.removesuffix("_name"), n, d) for d, form in near if d == least <= 2 for n in forms[form]}
    return found


def misspelt(rng, name):
    """Up to three random edits: made up for the test."""
    letters = list(name)
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(letters) + 1)
        letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "й", "é", " ", "A"])
    return "".join(letters)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_suggestions_equal_all_pairs(spark, sf):
    cat, rng = Catalogue(spark, data_dir(sf)), random.Random(11)
    tables = {t: cat.table(t) for _, _, t, _ in SIDES}
    stored = {t: {r[0] for r in tables[t].select(c).distinct().collect()} - {None} for _, _, t, c in SIDES}
    requests = [tuple(r) for r in cat.named_links.select("request_id", "link", "from_name", "to_name").collect()]
    for i in range(60):
        link = rng.choice(["artist_album", "compilation_track"])
        from_table, to_table = (t for k, _, t, _ in SIDES if k == link)
        requests.append((10 ** 6 + i, link, misspelt(rng, rng.choice(sorted(stored[from_table]))),
                         misspelt(rng, rng.choice(sorted(stored[to_table])))))
    asked = spark.createDataFrame(requests, "request_id long, link string, from_name string, to_name string")
    got = [tuple(r) for r in suggest_link_names(asked, tables).collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == all_pairs(requests, stored)


def test_forms_that_compare_as_equal(spark):
    names = spark.createDataFrame([(1, "Café  Noir "), (2, "CAFÉ NOIR"), (3, " "), (4, None), (2, "CAFÉ NOIR"), (5, "Ab")], "id long, name string")
    empty = names.limit(0)
    titles = empty.withColumnRenamed("name", "title")
    tables = {"artists": names, "albums": titles, "compilations": titles, "tracks": titles}
    asked = spark.createDataFrame([(1, "artist_album", "café noir", "x"), (2, "artist_album", "  ", None), (3, "artist_album", "q", None),
                                   (4, "artist_album", "Ab", None), (5, "artist_album", "Café Noirs", "")],
                                  "request_id long, link string, from_name string, to_name string")
    got = {tuple(r) for r in suggest_link_names(asked, tables).collect()}
    both = ("Café  Noir ", "CAFÉ NOIR")
    assert got == {(1, "from", n, 0) for n in both} | {(5, "from", n, 1) for n in both} | {(3, "from", "Ab", 2)}


def test_hashes_that_no_missing_name_has_are_dropped_at_once(spark):
    names = spark.range(300).selectExpr("'artists' as table_name", "substring(sha2(cast(id as string), 256), 1, 20) as plain", "id as name_key")
    wanted = name_hashes(names.where("name_key < 3")).select("hash").distinct()
    every, left = name_hashes(names), name_hashes(names, hash_bitmap(wanted))
    assert left.join(wanted, "hash").count() == every.join(wanted, "hash").count() > 0
    assert left.count() < every.count() / 50
