"""Artist networks: who works with whom, through albums and compilations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.graph import bfs_hops, connected_components, star_edges
from cadenza.plans.catalogue_stats import album_artists, compilation_albums
from cadenza.session import materialized

HOT_ARTIST_ID = 2
#: Pairs of artists on a compilation that one task counts, so that they fit in its memory.
MEETINGS = 2 ** 21


def artist_collaboration_clusters(artist_albums: DataFrame) -> DataFrame:
    """Every artist with its cluster (smallest artist id connected through shared albums) and size."""
    nodes = artist_albums.filter(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("node")).distinct()
    edges = star_edges(artist_albums, "artist_id", "album_id")
    comp = connected_components(nodes, edges)
    # written first, so that the largest cluster can be split over tasks when it meets its size
    sizes = materialized(comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster-sizes")
    return comp.join(sizes, "component").select(F.col("node").alias("artist_id"),
                                                F.col("component").alias("cluster"), "cluster_size")


def artist_hops(artist_albums: DataFrame, start: int = HOT_ARTIST_ID) -> DataFrame:
    """Fewest shared-album steps from ``start`` to each reachable artist (0 for the start)."""
    found = bfs_hops(artist_albums, "artist_id", "album_id", start)
    return found.select("artist_id", F.col("hops").cast("int").alias("hops"))


def compilation_artists(artist_albums: DataFrame, tracks: DataFrame, compilation_tracks: DataFrame) -> DataFrame:
    """Distinct ``(compilation_id, artist_id)`` with a linked track from the artist's album."""
    return (compilation_albums(compilation_tracks, tracks).select("compilation_id", "album_id").distinct()
            .join(album_artists(artist_albums), "album_id").select("compilation_id", "artist_id").distinct())


def artist_pairs_on_compilations(artist_albums: DataFrame, tracks: DataFrame,
                                 compilation_tracks: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of artists sharing compilations, with the number they share.

    The pairs are the result itself; they are formed from distinct (compilation, artist)
    rows, so repeated tracks or links never multiply them.
    """
    ca = compilation_artists(artist_albums, tracks, compilation_tracks)
    a = ca.select("compilation_id", F.col("artist_id").alias("artist_a"))
    b = ca.select("compilation_id", F.col("artist_id").alias("artist_b"))
    return (a.join(b, "compilation_id").filter(F.col("artist_a") < F.col("artist_b"))
            .groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("compilations")))


ARTIST_PAIRS_ON_COMPILATIONS_SQL = """
WITH ca AS (SELECT DISTINCT ct.compilation_id, aa.artist_id FROM compilation_tracks ct
            JOIN tracks t ON t.id = ct.track_id JOIN artist_albums aa ON aa.album_id = t.album_id
            WHERE ct.compilation_id IS NOT NULL AND aa.artist_id IS NOT NULL)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS compilations
FROM ca a JOIN ca b ON a.compilation_id = b.compilation_id AND a.artist_id < b.artist_id
GROUP BY 1, 2
"""

def artist_similarity(artist_genres: DataFrame, artist_albums: DataFrame, tracks: DataFrame,
                      compilation_tracks: DataFrame) -> DataFrame:
    """For each artist, those it shares compilations with, ranked by shared genres, then compilations.

    Genres go along with the artists of a compilation, so that pairs need no join to get them.
    An artist's rank list is not sorted as a whole: its rows are counted per pair of scores first,
    and only those counts are summed in order, so an artist with very many partners is no burden.
    """
    genres = (artist_genres.filter(F.col("artist_id").isNotNull()).groupBy("artist_id")
              .agg(F.collect_set("genre_id").alias("genres")))
    on = materialized(compilation_artists(artist_albums, tracks, compilation_tracks).join(genres, "artist_id", "left"),
                      "compilation-artists")
    meetings = on.groupBy("compilation_id").count().agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0] or 0
    on = on.repartition(1 + int(meetings / MEETINGS), "compilation_id")
    a = on.select("compilation_id", F.col("artist_id").alias("artist_a"), F.col("genres").alias("_a"))
    b = on.select("compilation_id", F.col("artist_id").alias("artist_b"), F.col("genres").alias("_b"))
    shared = F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), F.size(F.array_intersect("_a", "_b"))).otherwise(0)
    scored = (a.join(b, "compilation_id").filter(F.col("artist_a") < F.col("artist_b")).groupBy("artist_a", "artist_b")
              .agg(F.max(shared).cast("bigint").alias("shared_genres"), F.count(F.lit(1)).alias("shared_compilations")))
    both_ways = F.explode(F.array(
        F.struct(F.col("artist_a").alias("artist_id"), F.col("artist_b").alias("similar_id")),
        F.struct(F.col("artist_b").alias("artist_id"), F.col("artist_a").alias("similar_id"))))
    scores = ["shared_genres", "shared_compilations"]
    rows = materialized(scored.select(both_ways.alias("pair"), *scores).select("pair.*", *scores), "similar-artists")
    better = (Window.partitionBy("artist_id").orderBy(*[F.desc(c) for c in scores])
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = materialized(rows.groupBy("artist_id", *scores).agg(F.count(F.lit(1)).alias("_n"))
                         .select("artist_id", *scores, (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).alias("rank")),
                         "similar-artist-ranks")
    return rows.join(ranks, ["artist_id", *scores]).select("artist_id", "similar_id", *scores, "rank")


ARTIST_SIMILARITY_SQL = """
WITH ca AS (SELECT DISTINCT ct.compilation_id AS c, aa.artist_id AS a FROM compilation_tracks ct
            JOIN tracks t ON t.id = ct.track_id JOIN artist_albums aa ON aa.album_id = t.album_id
            WHERE ct.compilation_id IS NOT NULL AND aa.artist_id IS NOT NULL),
g AS (SELECT DISTINCT artist_id AS a, genre_id AS g FROM artist_genres WHERE genre_id IS NOT NULL),
p AS (SELECT x.a AS a, y.a AS b, count(*) AS n FROM ca x JOIN ca y ON x.c = y.c AND x.a <> y.a GROUP BY 1, 2),
s AS (SELECT p.a, p.b, p.n, count(h.g) AS shared FROM p LEFT JOIN g ON g.a = p.a
      LEFT JOIN g h ON h.a = p.b AND h.g = g.g GROUP BY 1, 2, 3)
SELECT a AS artist_id, b AS similar_id, shared AS shared_genres, n AS shared_compilations,
       rank() OVER (PARTITION BY a ORDER BY shared DESC, n DESC) AS rank FROM s
"""

ARTIST_HOPS_SQL = """
WITH RECURSIVE aa AS (SELECT DISTINCT artist_id, album_id FROM artist_albums WHERE artist_id IS NOT NULL),
nb AS (SELECT DISTINCT x.artist_id AS a, y.artist_id AS b FROM aa x JOIN aa y ON x.album_id = y.album_id
       WHERE x.album_id IS NOT NULL),
walk(artist_id, hops) AS (
  SELECT DISTINCT artist_id, 0 FROM aa WHERE artist_id = 2
  UNION
  SELECT nb.b, walk.hops + 1 FROM walk JOIN nb ON nb.a = walk.artist_id WHERE walk.hops < 64)
SELECT artist_id, min(hops)::INTEGER AS hops FROM walk GROUP BY artist_id
"""


def suggest_genres(artists: DataFrame, artist_genres: DataFrame, artist_albums: DataFrame, tracks: DataFrame,
                   compilation_tracks: DataFrame, top: int = 3, compilation_weight: float = 0.5,
                   prior_weight: float = 1.0) -> DataFrame:
    """Genre suggestions for artists without genre links, from the artists they work with.

    Each album (and compilation) gets a genre profile: for every genre, the number of
    genre-linked artists on it carrying that genre.  An artist's votes for a genre are the
    sum of the profiles of its albums plus ``compilation_weight`` times those of its
    compilations.  The score is the artist's share of votes for the genre plus
    ``prior_weight`` times the genre's share of all genre links, so an artist with few or
    no co-artists still gets the common genres.  Profiles are aggregated per album first,
    so an album with many artists costs one row per genre, never one per artist pair.

    Returns ``artist_id, genre_id, score, album_votes, compilation_votes, rank`` for the
    ``top`` genres of each artist (ties by smaller genre id).
    """
    linked = (artist_genres.filter(F.col("artist_id").isNotNull() & F.col("genre_id").isNotNull())
              .select("artist_id", "genre_id").distinct())
    targets = (artists.filter(F.col("id").isNotNull()).select(F.col("id").alias("artist_id")).distinct()
               .join(linked.select("artist_id"), "artist_id", "left_anti"))
    on_album = album_artists(artist_albums)
    album_profile = (on_album.join(linked, "artist_id").groupBy("album_id", "genre_id")
                     .agg(F.count(F.lit(1)).alias("_w")))
    album_votes = (on_album.join(targets, "artist_id").join(album_profile, "album_id")
                   .groupBy("artist_id", "genre_id").agg(F.sum("_w").alias("album_votes")))
    on_comp = compilation_artists(artist_albums, tracks, compilation_tracks)
    comp_profile = (on_comp.join(linked, "artist_id").groupBy("compilation_id", "genre_id")
                    .agg(F.count(F.lit(1)).alias("_w")))
    comp_votes = (on_comp.join(targets, "artist_id").join(comp_profile, "compilation_id")
                  .groupBy("artist_id", "genre_id").agg(F.sum("_w").alias("compilation_votes")))
    votes = album_votes.join(comp_votes, ["artist_id", "genre_id"], "full").select(
        "artist_id", "genre_id",
        F.coalesce("album_votes", F.lit(0)).cast("bigint").alias("album_votes"),
        F.coalesce("compilation_votes", F.lit(0)).cast("bigint").alias("compilation_votes"))
    raw = F.col("album_votes") + F.lit(compilation_weight) * F.col("compilation_votes")
    per_artist = Window.partitionBy("artist_id")
    # At most one row per genre per artist reaches these windows, so each partition is small.
    votes = votes.withColumn("_share", raw / F.sum(raw).over(per_artist))
    # Genre popularity: one row per genre, joined by the planner's size check.
    popularity = linked.groupBy("genre_id").agg(F.count(F.lit(1)).alias("_links"))
    popularity = popularity.select("genre_id", (F.col("_links") / linked.agg(F.count(F.lit(1))).scalar())
                                   .alias("_prior"))
    common = (popularity.orderBy(F.desc("_prior"), "genre_id").limit(top)
              .agg(F.collect_list("genre_id")).scalar())
    fallback = targets.select("artist_id", F.explode(common).alias("genre_id"))
    candidates = votes.select("artist_id", "genre_id").unionByName(fallback).distinct()
    scored = (candidates.join(votes, ["artist_id", "genre_id"], "left").join(popularity, "genre_id", "left")
              .select("artist_id", "genre_id",
                      F.coalesce("album_votes", F.lit(0)).cast("bigint").alias("album_votes"),
                      F.coalesce("compilation_votes", F.lit(0)).cast("bigint").alias("compilation_votes"),
                      (F.coalesce("_share", F.lit(0.0)) + F.lit(prior_weight) * F.coalesce("_prior", F.lit(0.0)))
                      .alias("score")))
    w = Window.partitionBy("artist_id").orderBy(F.desc("score"), F.asc("genre_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("artist_id", "genre_id", "score", "album_votes", "compilation_votes", "rank"))


ARTIST_COLLABORATION_CLUSTERS_SQL = """
WITH RECURSIVE aa AS (SELECT DISTINCT artist_id, album_id FROM artist_albums WHERE artist_id IS NOT NULL),
nb AS (SELECT DISTINCT x.artist_id AS a, y.artist_id AS b FROM aa x JOIN aa y ON x.album_id = y.album_id
       WHERE x.album_id IS NOT NULL AND x.artist_id <> y.artist_id),
reach(a, b) AS (
  SELECT DISTINCT artist_id, artist_id FROM aa
  UNION
  SELECT reach.a, nb.b FROM reach JOIN nb ON nb.a = reach.b),
lab AS (SELECT a AS artist_id, min(b) AS cluster FROM reach GROUP BY a)
SELECT artist_id, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM lab
"""
