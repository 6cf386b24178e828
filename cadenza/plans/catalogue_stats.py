"""Aggregate views of the catalogue: per album, artist, genre, compilation and year.

Paths through the many-to-many links are reduced to distinct key pairs at every step
(track to album, album to artist, album to genre) before they are joined, so a popular
album or artist contributes one row per pair rather than one per track row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.durations import duration_seconds_sql, parse_duration
from cadenza.functions.text import matched_terms
from cadenza.operators.relations import top_with_ties, without_match
from cadenza.session import materialized

SECS = duration_seconds_sql("duration")


# ---------------------------------------------------------------- shared path pieces

def timed_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks with ``seconds`` parsed from their duration text."""
    return tracks.withColumn("seconds", parse_duration("duration"))


def track_lengths(tracks: DataFrame) -> DataFrame:
    """One row per track id: ``track_id, length`` = largest parsed value among its rows."""
    return (tracks.select(F.col("id").alias("track_id"), parse_duration("duration").alias("s"))
            .groupBy("track_id").agg(F.max("s").alias("length")))


def track_albums(tracks: DataFrame) -> DataFrame:
    """Distinct non-NULL ``(track_id, album_id)`` pairs."""
    return (tracks.filter(F.col("id").isNotNull() & F.col("album_id").isNotNull())
            .select(F.col("id").alias("track_id"), "album_id").distinct())


def album_artists(artist_albums: DataFrame) -> DataFrame:
    """Distinct non-NULL ``(album_id, artist_id)`` pairs."""
    return (artist_albums.filter(F.col("artist_id").isNotNull() & F.col("album_id").isNotNull())
            .select("album_id", "artist_id").distinct())


def album_genres(artist_albums: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Distinct ``(album_id, genre_id)`` reached through the album's artists."""
    ag = (artist_genres.filter(F.col("artist_id").isNotNull() & F.col("genre_id").isNotNull())
          .select("artist_id", "genre_id").distinct())
    return album_artists(artist_albums).join(ag, "artist_id").select("album_id", "genre_id").distinct()


def track_genres(tracks: DataFrame, artist_albums: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Distinct ``(genre_id, track_id)`` for every track id reaching a genre."""
    return (track_albums(tracks).join(album_genres(artist_albums, artist_genres), "album_id")
            .select("genre_id", "track_id").distinct())


def tracks_reached(tracks: DataFrame, reach: DataFrame, by: list[str]) -> DataFrame:
    """Number of distinct track ids per value of ``by``, as ``tracks``; ``reach`` has distinct rows of ``album_id`` and ``by``.

    A track on one album meets each value once, so such tracks are only counted.  Those on several
    albums are made distinct.
    """
    placed = materialized(tracks.filter(F.col("id").isNotNull() & F.col("album_id").isNotNull()).groupBy(F.col("id").alias("track_id"))
                          .agg(F.min("album_id").alias("album_id"), F.max("album_id").alias("_last")), "track-albums")
    once = placed.filter("album_id = _last").join(reach, "album_id").groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    several = placed.filter("album_id <> _last").select("track_id")
    again = (track_albums(tracks.join(several, F.col("id") == F.col("track_id"), "left_semi")).join(reach, "album_id")
             .select(*by, "track_id").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("_n")))
    return once.unionByName(again).groupBy(*by).agg(F.sum("_n").alias("tracks"))


def compilation_track_ids(compilation_tracks: DataFrame) -> DataFrame:
    """Distinct non-NULL ``(compilation_id, track_id)`` pairs."""
    return (compilation_tracks.filter(F.col("compilation_id").isNotNull() & F.col("track_id").isNotNull())
            .select("compilation_id", "track_id").distinct())


# ---------------------------------------------------------------- per album

def album_duration_totals(tracks: DataFrame) -> DataFrame:
    """Per non-NULL album id: stored rows, parsed rows, total, shortest and longest seconds."""
    t = timed_tracks(tracks).filter(F.col("album_id").isNotNull())
    return t.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("track_rows"), F.count("seconds").alias("parsed_rows"),
        F.sum("seconds").cast("bigint").alias("total_seconds"),
        F.min("seconds").alias("min_seconds"), F.max("seconds").alias("max_seconds"))


ALBUM_DURATION_TOTALS_SQL = f"""
SELECT album_id, count(*) AS track_rows, count({SECS}) AS parsed_rows,
       sum({SECS})::BIGINT AS total_seconds, min({SECS}) AS min_seconds, max({SECS}) AS max_seconds
FROM tracks WHERE album_id IS NOT NULL GROUP BY album_id
"""


def albums_without_tracks(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Albums that no track refers to."""
    return without_match(albums, "id", tracks, "album_id").select("id", "title", "release_year")


ALBUMS_WITHOUT_TRACKS_SQL = """
SELECT id, title, release_year FROM albums a
WHERE NOT EXISTS (SELECT 1 FROM tracks t WHERE t.album_id = a.id)
"""


def longest_track_per_album(tracks: DataFrame) -> DataFrame:
    """Per album, every stored row whose parsed length equals the album's longest.

    The per-album maximum is a grouped aggregate joined back on (album, length), so an
    album holding a large share of tracks is spread over the join by length.
    """
    t = (timed_tracks(tracks).filter(F.col("album_id").isNotNull() & F.col("seconds").isNotNull())
         .select("album_id", F.col("id").alias("track_id"), "title", F.col("seconds").alias("duration_seconds")))
    top = t.groupBy("album_id").agg(F.max("duration_seconds").alias("duration_seconds"))
    return t.join(top, ["album_id", "duration_seconds"]).select(
        "album_id", "track_id", "title", "duration_seconds")


LONGEST_TRACK_PER_ALBUM_SQL = f"""
WITH t AS (SELECT album_id, id AS track_id, title, {SECS} AS duration_seconds FROM tracks
           WHERE album_id IS NOT NULL AND {SECS} IS NOT NULL)
SELECT album_id, track_id, title, duration_seconds FROM t
WHERE duration_seconds = (SELECT max(duration_seconds) FROM t t2 WHERE t2.album_id = t.album_id)
"""


def top_albums_by_tracks(tracks: DataFrame, albums: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` albums with most track rows, every album tied with the k-th kept."""
    counts = (tracks.filter(F.col("album_id").isNotNull()).groupBy("album_id")
              .agg(F.count(F.lit(1)).alias("track_rows")))
    top = top_with_ties(counts, "track_rows", k)
    titles = albums.groupBy(F.col("id").alias("album_id")).agg(F.min("title").alias("title"))
    return (top.join(titles, "album_id", "left").select("album_id", "track_rows", "title")
            .orderBy(F.desc("track_rows")))


TOP_ALBUMS_BY_TRACKS_SQL = """
WITH c AS (SELECT album_id, count(*) AS track_rows FROM tracks WHERE album_id IS NOT NULL GROUP BY album_id),
m AS (SELECT min(track_rows) AS m FROM (SELECT track_rows FROM c ORDER BY track_rows DESC LIMIT 10))
SELECT c.album_id, c.track_rows, (SELECT min(title) FROM albums a WHERE a.id = c.album_id) AS title
FROM c, m WHERE c.track_rows >= m.m ORDER BY c.track_rows DESC
"""


def tracks_longer_than_album_average(tracks: DataFrame) -> DataFrame:
    """Stored rows strictly longer than the mean parsed length of their album."""
    t = (timed_tracks(tracks).filter(F.col("album_id").isNotNull() & F.col("seconds").isNotNull())
         .select("id", "album_id", F.col("seconds").alias("duration_seconds")))
    avg = t.groupBy("album_id").agg(
        (F.sum("duration_seconds").cast("double") / F.count(F.lit(1))).alias("album_avg_seconds"))
    avg = materialized(avg, "album-averages")  # the tracks of one album can be split over tasks then
    return (t.join(avg, "album_id").filter(F.col("duration_seconds") > F.col("album_avg_seconds"))
            .select("id", "album_id", "duration_seconds", "album_avg_seconds"))


TRACKS_LONGER_THAN_ALBUM_AVERAGE_SQL = f"""
WITH t AS (SELECT id, album_id, {SECS} AS duration_seconds FROM tracks
           WHERE album_id IS NOT NULL AND {SECS} IS NOT NULL),
a AS (SELECT album_id, avg(duration_seconds)::DOUBLE AS album_avg_seconds FROM t GROUP BY album_id)
SELECT t.id, t.album_id, t.duration_seconds, a.album_avg_seconds FROM t JOIN a USING (album_id)
WHERE t.duration_seconds > a.album_avg_seconds
"""


# ---------------------------------------------------------------- per track / title

def track_duration_values(tracks: DataFrame) -> DataFrame:
    """Every row's duration as seconds and minutes, with a flag for text that parses."""
    s = parse_duration("duration")
    return tracks.select("id", "batch", s.alias("duration_seconds"),
                         (s.cast("double") / 60.0).alias("duration_minutes"),
                         s.isNotNull().alias("valid"))


TRACK_DURATION_VALUES_SQL = f"""
SELECT id, batch, {SECS} AS duration_seconds, ({SECS} / 60.0)::DOUBLE AS duration_minutes,
       {SECS} IS NOT NULL AS valid FROM tracks
"""


def track_duration_histogram(tracks: DataFrame) -> DataFrame:
    """Parsed rows per whole minute of length."""
    s = parse_duration("duration")
    return (tracks.select(F.floor(s / 60).cast("bigint").alias("minute")).filter(F.col("minute").isNotNull())
            .groupBy("minute").agg(F.count(F.lit(1)).alias("track_rows")))


TRACK_DURATION_HISTOGRAM_SQL = f"""
SELECT ({SECS} // 60)::BIGINT AS minute, count(*) AS track_rows FROM tracks
WHERE {SECS} IS NOT NULL GROUP BY 1
"""


def repeated_track_titles(tracks: DataFrame) -> DataFrame:
    """Titles used on two or more distinct albums."""
    per = (tracks.filter(F.col("title").isNotNull() & F.col("album_id").isNotNull())
           .groupBy("title", "album_id").agg(F.count(F.lit(1)).alias("_n")))
    return (per.groupBy("title").agg(F.count(F.lit(1)).alias("albums"), F.sum("_n").cast("bigint").alias("track_rows"))
            .filter(F.col("albums") >= 2))


REPEATED_TRACK_TITLES_SQL = """
SELECT title, count(DISTINCT album_id) AS albums, count(*) AS track_rows FROM tracks
WHERE title IS NOT NULL AND album_id IS NOT NULL GROUP BY title HAVING count(DISTINCT album_id) >= 2
"""


KEYWORDS = ("ночь", "home", "café")


def title_keyword_search(tracks: DataFrame, terms=KEYWORDS) -> DataFrame:
    """Rows whose title contains any term ignoring case, with the sorted matching terms."""
    m = matched_terms("title", terms)
    return (tracks.filter(F.col("title").isNotNull()).select("id", "title", m.alias("matched"))
            .filter(F.size("matched") > 0))


TITLE_KEYWORD_SEARCH_SQL = """
SELECT id, title, list_sort(list_filter(['café', 'home', 'ночь'], lambda x: contains(lower(title), x))) AS matched
FROM tracks WHERE title IS NOT NULL
  AND len(list_filter(['café', 'home', 'ночь'], lambda x: contains(lower(title), x))) > 0
"""


def tracks_not_on_compilations(tracks: DataFrame, compilation_tracks: DataFrame) -> DataFrame:
    """Tracks whose id is on no compilation (NULL links never exclude anything)."""
    return without_match(tracks, "id", compilation_tracks, "track_id").select("id", "title")


TRACKS_NOT_ON_COMPILATIONS_SQL = """
SELECT id, title FROM tracks t
WHERE NOT EXISTS (SELECT 1 FROM compilation_tracks ct WHERE ct.track_id = t.id)
"""


def tracks_per_release_year(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """(track, album) pairs and distinct albums per album release year (NULL year is one row)."""
    per_album = (tracks.filter(F.col("album_id").isNotNull()).groupBy("album_id")
                 .agg(F.count(F.lit(1)).alias("_n")))
    pairs = albums.select("id", "release_year").join(per_album, F.col("id") == F.col("album_id"))
    return pairs.groupBy("release_year").agg(F.sum("_n").cast("bigint").alias("track_rows"),
                                             F.countDistinct("id").alias("albums"))


TRACKS_PER_RELEASE_YEAR_SQL = """
SELECT a.release_year, count(*) AS track_rows, count(DISTINCT a.id) AS albums
FROM tracks t JOIN albums a ON t.album_id = a.id GROUP BY a.release_year
"""


# ---------------------------------------------------------------- per artist

def artists_without_genre(artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Artists with no genre link at all."""
    return without_match(artists, "id", artist_genres, "artist_id").select("id", "name")


ARTISTS_WITHOUT_GENRE_SQL = """
SELECT id, name FROM artists a WHERE NOT EXISTS (SELECT 1 FROM artist_genres g WHERE g.artist_id = a.id)
"""


def multi_genre_artists(artist_genres: DataFrame) -> DataFrame:
    """Artists linked to two or more distinct genres, with those genre ids ascending."""
    pairs = (artist_genres.filter(F.col("artist_id").isNotNull() & F.col("genre_id").isNotNull())
             .select("artist_id", "genre_id").distinct())
    return (pairs.groupBy("artist_id").agg(F.count(F.lit(1)).alias("genres"),
                                           F.array_sort(F.collect_list("genre_id")).alias("genre_ids"))
            .filter(F.col("genres") >= 2))


MULTI_GENRE_ARTISTS_SQL = """
SELECT artist_id, count(DISTINCT genre_id) AS genres, list_sort(list(DISTINCT genre_id)) AS genre_ids
FROM artist_genres WHERE genre_id IS NOT NULL AND artist_id IS NOT NULL
GROUP BY artist_id HAVING count(DISTINCT genre_id) >= 2
"""


def artist_debut_years(artist_albums: DataFrame, albums: DataFrame) -> DataFrame:
    """Number of artists per year of their earliest album."""
    album_year = (albums.filter(F.col("release_year").isNotNull()).groupBy(F.col("id").alias("album_id"))
                  .agg(F.min("release_year").alias("year")))
    debut = (album_artists(artist_albums).join(album_year, "album_id")
             .groupBy("artist_id").agg(F.min("year").alias("release_year")))
    return debut.groupBy("release_year").agg(F.count(F.lit(1)).alias("artists"))


ARTIST_DEBUT_YEARS_SQL = """
WITH d AS (SELECT aa.artist_id, min(a.release_year) AS y FROM artist_albums aa JOIN albums a ON a.id = aa.album_id
           WHERE aa.artist_id IS NOT NULL AND a.release_year IS NOT NULL GROUP BY aa.artist_id)
SELECT y AS release_year, count(*) AS artists FROM d GROUP BY y
"""


def artist_catalogue_summary(artists: DataFrame, artist_albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per artist id: distinct albums, track rows on them and their parsed playing time."""
    per_album = (timed_tracks(tracks).filter(F.col("album_id").isNotNull()).groupBy("album_id")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.sum("seconds").alias("_secs")))
    per_artist = (album_artists(artist_albums).join(per_album, "album_id", "left")
                  .groupBy("artist_id").agg(F.count(F.lit(1)).alias("_albums"),
                                            F.sum("_rows").alias("_rows"), F.sum("_secs").alias("_secs")))
    ids = artists.filter(F.col("id").isNotNull()).select(F.col("id").alias("artist_id")).distinct()
    return ids.join(per_artist, "artist_id", "left").select(
        "artist_id", F.coalesce("_albums", F.lit(0)).cast("bigint").alias("albums"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("track_rows"),
        F.coalesce("_secs", F.lit(0)).cast("bigint").alias("total_seconds"))


ARTIST_CATALOGUE_SUMMARY_SQL = f"""
WITH aa AS (SELECT DISTINCT artist_id, album_id FROM artist_albums WHERE album_id IS NOT NULL),
t AS (SELECT album_id, count(*) AS n, sum({SECS}) AS s FROM tracks WHERE album_id IS NOT NULL GROUP BY album_id),
per AS (SELECT aa.artist_id, count(*) AS albums, coalesce(sum(t.n), 0) AS rows_, coalesce(sum(t.s), 0) AS secs
        FROM aa LEFT JOIN t USING (album_id) GROUP BY aa.artist_id)
SELECT a.id AS artist_id, coalesce(per.albums, 0)::BIGINT AS albums, coalesce(per.rows_, 0)::BIGINT AS track_rows,
       coalesce(per.secs, 0)::BIGINT AS total_seconds
FROM (SELECT DISTINCT id FROM artists) a LEFT JOIN per ON per.artist_id = a.id
"""


# ---------------------------------------------------------------- per genre

def distinct_artists_per_genre(genres: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Distinct artists per genre name, most first; names without artists count 0."""
    pairs = (artist_genres.filter(F.col("artist_id").isNotNull() & F.col("genre_id").isNotNull())
             .select("genre_id", "artist_id").distinct())
    named = genres.select(F.col("id").alias("genre_id"), "name").distinct()
    per_name = (named.join(pairs, "genre_id").select("name", "artist_id").distinct()
                .groupBy("name").agg(F.count(F.lit(1)).alias("_n")))
    names = named.select("name").distinct()
    return (names.join(per_name, "name", "left")
            .select(F.col("name").alias("genre"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("artists"))
            .orderBy(F.desc("artists")))


DISTINCT_ARTISTS_PER_GENRE_SQL = """
SELECT g.name AS genre, count(DISTINCT ag.artist_id) AS artists
FROM genres g LEFT JOIN artist_genres ag ON ag.genre_id = g.id GROUP BY g.name ORDER BY artists DESC
"""


def genre_duration_stats(genres: DataFrame, tracks: DataFrame, artist_albums: DataFrame,
                         artist_genres: DataFrame) -> DataFrame:
    """Per genres row: distinct timed tracks reaching it and their mean, shortest and longest length."""
    lengths = track_lengths(tracks).filter(F.col("length").isNotNull())
    reach = track_genres(tracks, artist_albums, artist_genres).join(lengths, "track_id")
    stats = reach.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col("length").cast("double")).alias("avg_seconds"),
        F.min("length").alias("min_seconds"), F.max("length").alias("max_seconds"))
    return (genres.select(F.col("id").alias("genre_id"), "name").join(stats, "genre_id", "left")
            .select("genre_id", "name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("tracks"),
                    "avg_seconds", "min_seconds", "max_seconds"))


_TRACK_GENRE_CTE = f"""
len AS (SELECT id AS track_id, max({SECS}) AS length FROM tracks GROUP BY id),
tg AS (SELECT DISTINCT ag.genre_id, t.id AS track_id FROM tracks t
       JOIN artist_albums aa ON aa.album_id = t.album_id JOIN artist_genres ag ON ag.artist_id = aa.artist_id
       WHERE ag.genre_id IS NOT NULL AND t.id IS NOT NULL)
"""

GENRE_DURATION_STATS_SQL = f"""
WITH {_TRACK_GENRE_CTE},
s AS (SELECT tg.genre_id, count(*) AS n, avg(len.length)::DOUBLE AS avg_seconds, min(len.length) AS min_seconds,
             max(len.length) AS max_seconds
      FROM tg JOIN len USING (track_id) WHERE len.length IS NOT NULL GROUP BY tg.genre_id)
SELECT g.id AS genre_id, g.name, coalesce(s.n, 0)::BIGINT AS tracks, s.avg_seconds, s.min_seconds, s.max_seconds
FROM genres g LEFT JOIN s ON s.genre_id = g.id
"""


def longest_track_per_genre(tracks: DataFrame, artist_albums: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Per genre, the reaching track ids whose length equals the genre's longest."""
    lengths = track_lengths(tracks).filter(F.col("length").isNotNull())
    reach = track_genres(tracks, artist_albums, artist_genres).join(lengths, "track_id")
    top = reach.groupBy("genre_id").agg(F.max("length").alias("length"))
    return reach.join(top, ["genre_id", "length"]).select(
        "genre_id", "track_id", F.col("length").alias("duration_seconds"))


LONGEST_TRACK_PER_GENRE_SQL = f"""
WITH {_TRACK_GENRE_CTE},
r AS (SELECT tg.genre_id, tg.track_id, len.length FROM tg JOIN len USING (track_id) WHERE len.length IS NOT NULL)
SELECT genre_id, track_id, length AS duration_seconds FROM r
WHERE length = (SELECT max(length) FROM r r2 WHERE r2.genre_id = r.genre_id)
"""


def genre_year_track_counts(tracks: DataFrame, albums: DataFrame, artist_albums: DataFrame,
                            artist_genres: DataFrame) -> DataFrame:
    """Distinct track ids per genre and album release year.

    Years and genres are joined per album and written first; tracks then take one join, in which
    those of a large album can be split over tasks.
    """
    years = albums.filter(F.col("release_year").isNotNull()).select(
        F.col("id").alias("album_id"), "release_year").distinct()
    ag = materialized(album_genres(artist_albums, artist_genres).join(years, "album_id"), "album-genre-years")
    return tracks_reached(tracks, ag, ["genre_id", "release_year"])


GENRE_YEAR_TRACK_COUNTS_SQL = """
SELECT ag.genre_id, a.release_year, count(DISTINCT t.id) AS tracks
FROM tracks t JOIN albums a ON a.id = t.album_id JOIN artist_albums aa ON aa.album_id = t.album_id
JOIN artist_genres ag ON ag.artist_id = aa.artist_id
WHERE ag.genre_id IS NOT NULL AND a.release_year IS NOT NULL AND t.id IS NOT NULL
GROUP BY ag.genre_id, a.release_year
"""


# ---------------------------------------------------------------- per compilation

def empty_compilations(compilations: DataFrame, compilation_tracks: DataFrame) -> DataFrame:
    """Compilations with no track links (links to missing tracks still count)."""
    return without_match(compilations, "id", compilation_tracks, "compilation_id").select(
        "id", "title", "release_year")


EMPTY_COMPILATIONS_SQL = """
SELECT id, title, release_year FROM compilations c
WHERE NOT EXISTS (SELECT 1 FROM compilation_tracks ct WHERE ct.compilation_id = c.id)
"""


def compilation_duration_totals(compilation_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per compilation: distinct linked tracks, those with a length and their total seconds."""
    links = compilation_track_ids(compilation_tracks)
    joined = links.join(track_lengths(tracks), "track_id", "left")
    ids = compilation_tracks.filter(F.col("compilation_id").isNotNull()).select("compilation_id").distinct()
    per = joined.groupBy("compilation_id").agg(
        F.count(F.lit(1)).alias("_t"), F.count("length").alias("_tt"), F.sum("length").alias("_s"))
    return ids.join(per, "compilation_id", "left").select(
        "compilation_id", F.coalesce("_t", F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce("_tt", F.lit(0)).cast("bigint").alias("timed_tracks"),
        F.coalesce("_s", F.lit(0)).cast("bigint").alias("total_seconds"))


COMPILATION_DURATION_TOTALS_SQL = f"""
WITH len AS (SELECT id AS track_id, max({SECS}) AS length FROM tracks GROUP BY id),
l AS (SELECT DISTINCT compilation_id, track_id FROM compilation_tracks WHERE track_id IS NOT NULL),
per AS (SELECT l.compilation_id, count(*) AS t, count(len.length) AS tt, sum(len.length) AS s
        FROM l LEFT JOIN len USING (track_id) GROUP BY l.compilation_id)
SELECT c.compilation_id, coalesce(per.t, 0)::BIGINT AS tracks, coalesce(per.tt, 0)::BIGINT AS timed_tracks,
       coalesce(per.s, 0)::BIGINT AS total_seconds
FROM (SELECT DISTINCT compilation_id FROM compilation_tracks WHERE compilation_id IS NOT NULL) c
LEFT JOIN per USING (compilation_id)
"""


def compilation_albums(compilation_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Distinct ``(compilation_id, album_id, track_id)`` reached through linked tracks."""
    return compilation_track_ids(compilation_tracks).join(track_albums(tracks), "track_id")


def compilation_artist_counts(compilations: DataFrame, compilation_tracks: DataFrame, tracks: DataFrame,
                              artist_albums: DataFrame) -> DataFrame:
    """Per compilation id: distinct tracks linked and distinct artists of those tracks' albums."""
    links = compilation_track_ids(compilation_tracks)
    n_tracks = links.groupBy("compilation_id").agg(F.count(F.lit(1)).alias("_t"))
    comp_album = compilation_albums(compilation_tracks, tracks).select("compilation_id", "album_id").distinct()
    n_artists = (comp_album.join(album_artists(artist_albums), "album_id")
                 .select("compilation_id", "artist_id").distinct()
                 .groupBy("compilation_id").agg(F.count(F.lit(1)).alias("_a")))
    ids = compilations.filter(F.col("id").isNotNull()).select(F.col("id").alias("compilation_id")).distinct()
    return (ids.join(n_tracks, "compilation_id", "left").join(n_artists, "compilation_id", "left")
            .select("compilation_id", F.coalesce("_t", F.lit(0)).cast("bigint").alias("tracks"),
                    F.coalesce("_a", F.lit(0)).cast("bigint").alias("artists")))


COMPILATION_ARTIST_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT compilation_id, track_id FROM compilation_tracks WHERE track_id IS NOT NULL),
nt AS (SELECT compilation_id, count(*) AS t FROM l GROUP BY compilation_id),
na AS (SELECT l.compilation_id, count(DISTINCT aa.artist_id) AS a FROM l JOIN tracks t ON t.id = l.track_id
       JOIN artist_albums aa ON aa.album_id = t.album_id WHERE aa.artist_id IS NOT NULL GROUP BY l.compilation_id)
SELECT c.id AS compilation_id, coalesce(nt.t, 0)::BIGINT AS tracks, coalesce(na.a, 0)::BIGINT AS artists
FROM (SELECT DISTINCT id FROM compilations) c LEFT JOIN nt ON nt.compilation_id = c.id
LEFT JOIN na ON na.compilation_id = c.id
"""


def compilations_per_artist(artist_albums: DataFrame, tracks: DataFrame,
                            compilation_tracks: DataFrame) -> DataFrame:
    """Every (artist, compilation) joined by a track path, with the distinct tracks on such paths."""
    rows = (compilation_albums(compilation_tracks, tracks).join(album_artists(artist_albums), "album_id")
            .select("artist_id", "compilation_id", "track_id").distinct())
    return rows.groupBy("artist_id", "compilation_id").agg(F.count(F.lit(1)).alias("tracks"))


COMPILATIONS_PER_ARTIST_SQL = """
SELECT aa.artist_id, ct.compilation_id, count(DISTINCT t.id) AS tracks
FROM artist_albums aa JOIN tracks t ON t.album_id = aa.album_id JOIN compilation_tracks ct ON ct.track_id = t.id
WHERE aa.artist_id IS NOT NULL AND ct.compilation_id IS NOT NULL
GROUP BY aa.artist_id, ct.compilation_id
"""


def genre_mix_of_compilations(compilation_tracks: DataFrame, tracks: DataFrame, artist_albums: DataFrame,
                              artist_genres: DataFrame) -> DataFrame:
    """Per compilation and genre: distinct linked tracks whose album artists carry the genre."""
    rows = (compilation_albums(compilation_tracks, tracks)
            .join(album_genres(artist_albums, artist_genres), "album_id")
            .select("compilation_id", "genre_id", "track_id").distinct())
    return rows.groupBy("compilation_id", "genre_id").agg(F.count(F.lit(1)).alias("tracks"))


GENRE_MIX_OF_COMPILATIONS_SQL = """
SELECT ct.compilation_id, ag.genre_id, count(DISTINCT t.id) AS tracks
FROM compilation_tracks ct JOIN tracks t ON t.id = ct.track_id JOIN artist_albums aa ON aa.album_id = t.album_id
JOIN artist_genres ag ON ag.artist_id = aa.artist_id
WHERE ct.compilation_id IS NOT NULL AND ag.genre_id IS NOT NULL
GROUP BY ct.compilation_id, ag.genre_id
"""


# ---------------------------------------------------------------- over time

def genre_decade_profile(tracks: DataFrame, albums: DataFrame, artist_albums: DataFrame,
                         artist_genres: DataFrame) -> DataFrame:
    """Per genre and release decade: distinct tracks and distinct artists reaching the genre.

    A track counts for a decade through an album row with that decade's year; an artist
    counts when one of its genre-carrying albums has that decade's year.
    """
    decades = (albums.filter(F.col("release_year").isNotNull())
               .select(F.col("id").alias("album_id"), (F.floor(F.col("release_year") / 10) * 10).cast("int")
                       .alias("decade")).distinct())
    ag = (artist_genres.filter(F.col("artist_id").isNotNull() & F.col("genre_id").isNotNull())
          .select("artist_id", "genre_id").distinct())
    album_artist_genre = album_artists(artist_albums).join(ag, "artist_id").join(decades, "album_id")
    artists = (album_artist_genre.select("genre_id", "decade", "artist_id").distinct()
               .groupBy("genre_id", "decade").agg(F.count(F.lit(1)).alias("artists")))
    album_decades = materialized(album_artist_genre.select("album_id", "genre_id", "decade").distinct(), "album-genre-decades")
    tracks_per = tracks_reached(tracks, album_decades, ["genre_id", "decade"])
    return (artists.join(tracks_per, ["genre_id", "decade"], "left")
            .select("genre_id", "decade", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"), "artists"))


GENRE_DECADE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT id AS album_id, (floor(release_year / 10) * 10)::INTEGER AS decade FROM albums
           WHERE release_year IS NOT NULL),
aag AS (SELECT DISTINCT aa.album_id, ag.genre_id, aa.artist_id, d.decade FROM artist_albums aa
        JOIN artist_genres ag ON ag.artist_id = aa.artist_id JOIN d ON d.album_id = aa.album_id
        WHERE ag.genre_id IS NOT NULL AND aa.artist_id IS NOT NULL),
a AS (SELECT genre_id, decade, count(DISTINCT artist_id) AS artists FROM aag GROUP BY 1, 2),
t AS (SELECT aag.genre_id, aag.decade, count(DISTINCT tr.id) AS tracks FROM tracks tr
      JOIN aag ON aag.album_id = tr.album_id WHERE tr.id IS NOT NULL GROUP BY 1, 2)
SELECT a.genre_id, a.decade, coalesce(t.tracks, 0)::BIGINT AS tracks, a.artists
FROM a LEFT JOIN t USING (genre_id, decade)
"""


def artist_release_span(artist_albums: DataFrame, albums: DataFrame) -> DataFrame:
    """Per artist with dated albums: first and last release year and distinct years released in."""
    years = (albums.filter(F.col("release_year").isNotNull())
             .select(F.col("id").alias("album_id"), "release_year").distinct())
    active = album_artists(artist_albums).join(years, "album_id").select("artist_id", "release_year").distinct()
    return active.groupBy("artist_id").agg(
        F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"),
        F.count(F.lit(1)).alias("active_years"))


ARTIST_RELEASE_SPAN_SQL = """
SELECT aa.artist_id, min(a.release_year) AS first_year, max(a.release_year) AS last_year,
       count(DISTINCT a.release_year) AS active_years
FROM artist_albums aa JOIN albums a ON a.id = aa.album_id
WHERE aa.artist_id IS NOT NULL AND a.release_year IS NOT NULL GROUP BY aa.artist_id
"""
