"""Estimates stay within their stated errors of the exact answers."""

import collections

import pandas as pd

from cadenza.operators.sketches import frequent_items
from cadenza.plans import estimates
from cadenza.sources.catalogue import Catalogue
from tests.compare import data_dir


def test_distinct_artists_per_genre(spark):
    root = data_dir("sf0.01")
    ag = pd.read_parquet(f"{root}/artist_genres.parquet").dropna(subset=["genre_id"])
    want = ag.dropna(subset=["artist_id"]).groupby("genre_id")["artist_id"].nunique().to_dict()
    want.update({g: 0 for g in set(ag["genre_id"]) - set(want)})
    got = {r[0]: r[1] for r in estimates.approx_distinct_artists_per_genre(Catalogue(spark, root).artist_genres)
           .collect()}
    assert set(got) == set(want)
    for g, w in want.items():
        assert got[g] == w if w < 100 else abs(got[g] - w) <= 0.05 * w


def test_distinct_emails(spark):
    root = data_dir("sf0.01")
    emails = pd.read_parquet(f"{root}/contacts.parquet")["email"].dropna()
    want = emails.str.strip().str.lower().nunique()
    got = estimates.approx_distinct_emails(Catalogue(spark, root).contacts).first()[0]
    assert abs(got - want) <= 0.02 * want


def test_frequent_items_bounds_on_skewed_values(spark):
    # invented values: one value holds a third of the rows, a few are common, the rest rare
    values = ["hot"] * 30000 + [f"common{i}" for i in range(20) for _ in range(300)] + [f"r{i}" for i in range(54000)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(6)
    n = len(values)
    got = {r["item"]: r["estimate"] for r in frequent_items(df, "v", support=0.002, error=0.0005).collect()}
    exact = collections.Counter(values)
    for item, f in exact.items():
        if f >= 0.002 * n:
            assert item in got and abs(got[item] - f) <= 0.0005 * n
    assert all(exact[i] >= 0.0015 * n for i in got)


def test_duration_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    cat = Catalogue(spark, root)
    rows = estimates.approx_duration_quantiles_per_genre(cat.tracks, cat.artist_albums, cat.artist_genres).collect()
    from cadenza.plans.catalogue_stats import track_genres, track_lengths
    reach = track_genres(cat.tracks, cat.artist_albums, cat.artist_genres).join(track_lengths(cat.tracks), "track_id")
    lengths = collections.defaultdict(list)
    for r in reach.filter("length IS NOT NULL").collect():
        lengths[r["genre_id"]].append(r["length"])
    for r in rows:
        vals = sorted(lengths[r["genre_id"]])
        n = len(vals)
        assert r["tracks"] == n
        for q, v in ((0.5, r["p50_seconds"]), (0.9, r["p90_seconds"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_frequent_titles_bounds_on_tracks(spark):
    root = data_dir("sf0.01")
    titles = pd.read_parquet(f"{root}/tracks.parquet")["title"].dropna()
    exact = titles.value_counts()
    n = len(titles)
    got = {r["title"]: r["approx_rows"] for r in estimates.approx_frequent_titles(Catalogue(spark, root).tracks).collect()}
    assert all(t in got for t, f in exact.items() if f >= 0.0001 * n)
    assert all(exact[t] >= 0.00005 * n for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.00001 * n for t in got)
