"""Catalogue maintenance jobs: cascading deletes, exports, link resolution, report runs."""

from __future__ import annotations

import traceback
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.durations import parse_duration
from cadenza.functions.ids import assign_ids
from cadenza.functions.text import cut_to_limit, email_key, over_limit
from cadenza.operators.cascade import cascade_delete, survivors
from cadenza.operators.relations import spread_join
from cadenza.session import materialized
from cadenza.sources.tables import bulk_append, create_table
from cadenza.specs import CATALOGUE, NAME_LIMIT

HOT_ARTIST = "Velmar Quisto"


def _counts_after_write(spark: SparkSession, tables: dict[str, DataFrame], out: str, names) -> DataFrame:
    parts = []
    for name in names:
        before = tables[name].agg(F.count(F.lit(1)).alias("rows_before"))
        after = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1))).scalar()
        parts.append(before.select(F.lit(name).alias("table_name"), "rows_before",
                                   (F.col("rows_before") - after).alias("rows_removed"),
                                   after.alias("rows_after")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def delete_with_dependants(spark: SparkSession, tables: dict[str, DataFrame], root: str, predicate,
                           out: str, names) -> DataFrame:
    """Remove matching ``root`` rows and their dependants, write survivors of ``names`` to ``out``.

    Inputs are never overwritten.  Returns per-table row counts before and after.
    """
    flagged = cascade_delete(tables, CATALOGUE, root, predicate)
    for name in names:
        kept = survivors(flagged[name]) if name in flagged else tables[name]
        kept.write.mode("errorifexists").parquet(f"{out}/{name}")
    return _counts_after_write(spark, tables, out, names)


def cascade_delete_albums(spark, tables, out: str, before_year: int = 1960) -> DataFrame:
    """Albums released before ``before_year`` with their artist links, tracks and compilation links."""
    names = ["albums", "artist_albums", "tracks", "compilation_tracks"]
    return delete_with_dependants(spark, tables, "albums", F.col("release_year") < F.lit(before_year), out, names)


def cascade_delete_artists(spark, tables, out: str, name: str = HOT_ARTIST) -> DataFrame:
    """Every artist with this exact name, with their genre and album links."""
    names = ["artists", "artist_genres", "artist_albums"]
    flagged = cascade_delete({k: tables[k] for k in ("artists", "artist_genres", "artist_albums")},
                             {k: CATALOGUE[k] for k in ("artists", "artist_genres", "artist_albums")},
                             "artists", F.col("name") == F.lit(name))
    for n in names:
        survivors(flagged[n]).write.mode("errorifexists").parquet(f"{out}/{n}")
    return _counts_after_write(spark, tables, out, names)


EXPORT_SCHEMA = ("track_id bigint, track_title string, duration_seconds bigint, album_id bigint, "
                 "album_title string, artist_id bigint, artist_name string, release_year int")
EXPORT_COLUMNS = ["track_id", "track_title", "duration_seconds", "album_id", "album_title", "release_year",
                  "artist_id", "artist_name"]


def track_paths(tracks: DataFrame, albums: DataFrame, artist_albums: DataFrame, artists: DataFrame) -> DataFrame:
    """One wide row per (track, album, artist link, artist) combination.

    Albums and their artists are joined and written first, so that tracks take one join, in which
    those of a large album are spread over tasks.
    """
    t = tracks.select(F.col("id").alias("track_id"), F.col("title").alias("track_title"),
                      parse_duration("duration").alias("duration_seconds"), "album_id")
    a = albums.select(F.col("id").alias("album_id"), F.col("title").alias("album_title"), "release_year")
    aa = artist_albums.select("album_id", "artist_id")
    ar = artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    credits = materialized(aa.join(ar, "artist_id").join(a, "album_id"), "album-credits")
    return spread_join(t, credits, "album_id").select(*EXPORT_COLUMNS)


def export_track_paths(spark, tables, out: str, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Write the flattened paths partitioned by release year and return what was written.

    No shuffle by year before the write: each task writes the years it holds, so a year
    holding a large share of rows is still written by many tasks.
    """
    paths = track_paths(tables["tracks"], tables["albums"], tables["artist_albums"], tables["artists"])
    (paths.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("release_year").parquet(out))
    return spark.read.schema(EXPORT_SCHEMA).parquet(out).select(*EXPORT_COLUMNS)


EXPORT_TRACK_PATHS_SQL = r"""
SELECT t.id AS track_id, t.title AS track_title,
       CASE WHEN regexp_matches(t.duration, '^\s*([0-9]+):([0-5][0-9]):([0-5][0-9])\s*$') THEN
         CAST(regexp_extract(t.duration, '^\s*([0-9]+):([0-5][0-9]):([0-5][0-9])\s*$', 1) AS BIGINT) * 3600 +
         CAST(regexp_extract(t.duration, '^\s*([0-9]+):([0-5][0-9]):([0-5][0-9])\s*$', 2) AS BIGINT) * 60 +
         CAST(regexp_extract(t.duration, '^\s*([0-9]+):([0-5][0-9]):([0-5][0-9])\s*$', 3) AS BIGINT) END
         AS duration_seconds,
       a.id AS album_id, a.title AS album_title, a.release_year, ar.id AS artist_id, ar.name AS artist_name
FROM tracks t JOIN albums a ON a.id = t.album_id JOIN artist_albums aa ON aa.album_id = a.id
JOIN artists ar ON ar.id = aa.artist_id
"""


def _candidates(df: DataFrame, name_col: str) -> DataFrame:
    return (df.filter(F.col(name_col).isNotNull()).groupBy(F.col(name_col).alias("_name"))
            .agg(F.countDistinct("id").alias("_n"), F.min("id").alias("_one")))


def resolve_named_links(named_links: DataFrame, artists: DataFrame, albums: DataFrame,
                        compilations: DataFrame, tracks: DataFrame) -> DataFrame:
    """Id pairs for link requests given by exact names: ``request_id, link, from_id, to_id, status``.

    Each name table is reduced to one row per name (candidate count and the id) before it
    meets the requests, so a name shared by many rows costs one row.
    """
    sides = {"artist_album": (_candidates(artists, "name"), _candidates(albums, "title")),
             "compilation_track": (_candidates(compilations, "title"), _candidates(tracks, "title"))}
    parts = []
    for link, (src, dst) in sides.items():
        req = named_links.filter(F.col("link") == F.lit(link))
        f = src.select(F.col("_name").alias("from_name"), F.col("_n").alias("_fn"), F.col("_one").alias("_fid"))
        t = dst.select(F.col("_name").alias("to_name"), F.col("_n").alias("_tn"), F.col("_one").alias("_tid"))
        parts.append(req.join(f, "from_name", "left").join(t, "to_name", "left"))
    joined = reduce(lambda a, b: a.unionByName(b), parts)
    fn, tn = F.coalesce("_fn", F.lit(0)), F.coalesce("_tn", F.lit(0))
    status = (F.when((fn >= 2) | (tn >= 2), F.lit("ambiguous"))
              .when((fn == 0) | (tn == 0), F.lit("missing")).otherwise(F.lit("resolved")))
    return joined.select("request_id", "link", F.when(fn == 1, F.col("_fid")).alias("from_id"),
                         F.when(tn == 1, F.col("_tid")).alias("to_id"), status.alias("status"))


def append_resolved_links(resolved: DataFrame, out: str) -> None:
    """Write resolved pairs as new link rows and the unresolved requests aside."""
    ok = resolved.filter(F.col("status") == "resolved")
    (ok.filter(F.col("link") == "artist_album").select(F.col("from_id").alias("artist_id"),
                                                       F.col("to_id").alias("album_id"))
     .write.mode("append").parquet(f"{out}/artist_albums"))
    (ok.filter(F.col("link") == "compilation_track").select(F.col("from_id").alias("compilation_id"),
                                                            F.col("to_id").alias("track_id"))
     .write.mode("append").parquet(f"{out}/compilation_tracks"))
    resolved.filter(F.col("status") != "resolved").write.mode("append").parquet(f"{out}/unresolved")


#: Link table and its two columns for each kind of link request.
LINK_TARGETS = {"artist_album": ("artist_albums", "artist_id", "album_id"),
                "compilation_track": ("compilation_tracks", "compilation_id", "track_id")}


def append_named_links(resolved: DataFrame, stored: dict[str, DataFrame], out: str) -> DataFrame:
    """Append the pairs of ``resolved`` requests that no link table in ``stored`` holds yet.

    The first request for a pair gets it appended under ``out``; later ones find that it exists.
    Refused requests are written aside.  Returns ``request_id, from_id, to_id, outcome``.
    """
    pair = ["link", "from_id", "to_id"]
    asked = (resolved.filter(F.col("status") == "resolved").groupBy(*pair)
             .agg(F.min("request_id").alias("request_id")))
    held = reduce(lambda a, b: a.unionByName(b), [
        stored[table].select(F.lit(link).alias("link"), F.col(src).alias("from_id"), F.col(dst).alias("to_id"))
        for link, (table, src, dst) in LINK_TARGETS.items()])
    new = materialized(asked.join(held, pair, "left_anti"), "new-links")
    outcome = (F.when(F.col("status") != "resolved", F.col("status"))
               .when(F.col("_new"), F.lit("appended")).otherwise(F.lit("exists")))
    judged = materialized(
        resolved.join(new.select("request_id", F.lit(True).alias("_new")), "request_id", "left")
        .select("request_id", "from_id", "to_id", outcome.alias("outcome")), "link-outcomes")
    for link, (table, src, dst) in LINK_TARGETS.items():
        rows = new.filter(F.col("link") == link).select(F.col("from_id").alias(src), F.col("to_id").alias(dst))
        bulk_append(rows, CATALOGUE[table], f"{out}/{table}")
    judged.filter(F.col("outcome") != "appended").write.mode("append").parquet(f"{out}/refused")
    return judged


#: Tables that link requests name, their name column, and the requests and side that name them.
NAMED_TABLES = {"artists": ("name", "artist_album", "from_name"),
                "albums": ("title", "artist_album", "to_name"),
                "compilations": ("title", "compilation_track", "from_name")}


def missing_names(named_links: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, name)`` of artists, albums and compilations that requests name but no table has.

    Names are compared without case and white space around them.  Ids go on from the largest
    stored one, in the order of the first request for each name.
    """
    parts = []
    for table, (column, link, side) in NAMED_TABLES.items():
        asked = named_links.filter((F.col("link") == link) & (email_key(side) != "") & ~over_limit(side, NAME_LIMIT))
        first = (asked.groupBy(email_key(side).alias("_key"))
                 .agg(F.min(F.struct("request_id", cut_to_limit(side, NAME_LIMIT).alias("name"))).alias("_first")))
        known = stored[table].filter(F.col(column).isNotNull()).select(email_key(column).alias("_key")).distinct()
        new = materialized(first.join(known, "_key", "left_anti").select("_first.*"), "new-names")
        after = stored[table].agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
        parts.append(assign_ids(new, "request_id", start=after).select(F.lit(table).alias("table_name"), "id", "name"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def register_names(names: DataFrame, out: str) -> None:
    """Insert rows that give only id and name into the tables under ``out``, which are created if absent."""
    for table, (column, _, _) in NAMED_TABLES.items():
        create_table(names.sparkSession, CATALOGUE[table], f"{out}/{table}")
        rows = names.filter(F.col("table_name") == table).select("id", F.col("name").alias(column))
        bulk_append(rows, CATALOGUE[table], f"{out}/{table}")


RESOLVE_NAMED_LINKS_SQL = """
WITH ar AS (SELECT name AS n, count(DISTINCT id) AS c, min(id) AS i FROM artists WHERE name IS NOT NULL GROUP BY name),
al AS (SELECT title AS n, count(DISTINCT id) AS c, min(id) AS i FROM albums WHERE title IS NOT NULL GROUP BY title),
co AS (SELECT title AS n, count(DISTINCT id) AS c, min(id) AS i FROM compilations WHERE title IS NOT NULL GROUP BY title),
tr AS (SELECT title AS n, count(DISTINCT id) AS c, min(id) AS i FROM tracks WHERE title IS NOT NULL GROUP BY title),
j AS (
  SELECT r.request_id, coalesce(f.c, 0) AS fc, f.i AS fi, coalesce(t.c, 0) AS tc, t.i AS ti
  FROM named_links r LEFT JOIN ar f ON f.n = r.from_name LEFT JOIN al t ON t.n = r.to_name
  WHERE r.link = 'artist_album'
  UNION ALL
  SELECT r.request_id, coalesce(f.c, 0), f.i, coalesce(t.c, 0), t.i
  FROM named_links r LEFT JOIN co f ON f.n = r.from_name LEFT JOIN tr t ON t.n = r.to_name
  WHERE r.link = 'compilation_track')
SELECT request_id, CASE WHEN fc = 1 THEN fi END AS from_id, CASE WHEN tc = 1 THEN ti END AS to_id,
       CASE WHEN fc >= 2 OR tc >= 2 THEN 'ambiguous' WHEN fc = 0 OR tc = 0 THEN 'missing' ELSE 'resolved' END AS status
FROM j
"""


def run_reports(spark: SparkSession, reports: dict, out: str) -> DataFrame:
    """Run each ``name -> () -> DataFrame`` report, write it to ``out/<name>``, count what was written.

    A failing report does not stop the others; failures are written to ``out/_failures``
    and get a NULL row count.
    """
    def run(name, build):
        try:
            build().write.mode("errorifexists").parquet(f"{out}/{name}")
            return name, None
        except Exception:
            return name, traceback.format_exc()

    # Reports are independent jobs, so they run concurrently.
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(lambda item: run(*item), reports.items()))
    counts, failures = [], []
    for name, error in results:
        if error is None:
            counts.append(spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("report"), "row_count"))
        else:
            failures.append((name, error))
            counts.append(spark.createDataFrame([(name, None)], "report string, row_count bigint"))
    if failures:
        spark.createDataFrame(failures, "report string, error string").write.mode("overwrite").parquet(
            f"{out}/_failures")
    return reduce(lambda a, b: a.unionByName(b), counts)


CASCADE_DELETE_ALBUMS_SQL = """
WITH ra AS (SELECT DISTINCT id FROM albums WHERE release_year < 1960),
rt AS (SELECT DISTINCT id FROM tracks WHERE album_id IN (SELECT id FROM ra)),
c AS (
  SELECT 'albums' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE release_year < 1960) AS rows_removed
  FROM albums
  UNION ALL SELECT 'artist_albums', count(*), count(*) FILTER (WHERE album_id IN (SELECT id FROM ra)) FROM artist_albums
  UNION ALL SELECT 'tracks', count(*), count(*) FILTER (WHERE album_id IN (SELECT id FROM ra)) FROM tracks
  UNION ALL SELECT 'compilation_tracks', count(*), count(*) FILTER (WHERE track_id IN (SELECT id FROM rt))
  FROM compilation_tracks)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM c
"""

CASCADE_DELETE_ARTISTS_SQL = """
WITH ra AS (SELECT DISTINCT id FROM artists WHERE name = 'Velmar Quisto'),
c AS (
  SELECT 'artists' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE name = 'Velmar Quisto') AS rows_removed
  FROM artists
  UNION ALL SELECT 'artist_genres', count(*), count(*) FILTER (WHERE artist_id IN (SELECT id FROM ra)) FROM artist_genres
  UNION ALL SELECT 'artist_albums', count(*), count(*) FILTER (WHERE artist_id IN (SELECT id FROM ra)) FROM artist_albums)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM c
"""

# The tracks table exactly as stored: what a lossless copy must give back.
TRACKS_AS_STORED_SQL = "SELECT id, title, duration, album_id, batch FROM tracks"
