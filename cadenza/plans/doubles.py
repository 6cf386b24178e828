"""Artists that were entered more than once under differently spelt names.

Two entries are taken for one artist if their names differ by one character at most, whatever the
letter case and the order of words, and at least half of their albums agree: the same release year
and titles one character apart at most.

If two texts are one edit apart, they share their first or their second half.  Only entries are
compared that share a half of a name, a half of a title and the year of that album.  Entries with
equal names and equal albums are put together first, so that very many copies give no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.graph import connected_components
from cadenza.plans.suggestions import comparable
from cadenza.session import materialized

#: Least share of the albums of both entries that must agree.
AGREEING = 0.5


def halves(text: Column) -> Column:
    """Texts of which two strings at most one edit apart have one in common."""
    sizes = F.array_distinct(F.array(F.floor(F.char_length(text) / 2), F.floor((F.char_length(text) - 1) / 2)))
    starts = F.transform(sizes, lambda n: F.concat(F.lit("<"), F.substring(text, F.lit(1), F.greatest(n, F.lit(0)).cast("int"))))
    ends = F.transform(sizes, lambda n: F.concat(F.lit(">"), F.right(text, F.greatest(n, F.lit(0)).cast("int"))))
    return F.array_distinct(F.concat(starts, ends))


def _described(artists: DataFrame, albums: DataFrame, artist_albums: DataFrame) -> DataFrame:
    """``artist_id, plain, words, year, title`` for each album of an artist that has a name."""
    plain = comparable("name")
    names = (artists.select(F.col("id").alias("artist_id"), plain.alias("plain")).where("plain <> ''")
             .withColumn("words", F.array_join(F.array_sort(F.split("plain", " ")), " ")))
    titles = albums.select(F.col("id").alias("album_id"), F.coalesce("release_year", F.lit(0)).alias("year"), comparable("title").alias("title"))
    return (artist_albums.join(titles.where("title <> ''"), "album_id").join(names, "artist_id")
            .select("artist_id", "plain", "words", "year", "title").distinct())


def alike_entries(rows: DataFrame, agreeing: float) -> DataFrame:
    """``src, dst`` of entries taken for one artist; ``rows`` has the albums of each entry and their number ``n``."""
    # Keys are shuffled as one number.  Both sides of the join are the same, so they are worked out and shuffled once.
    keyed = (rows.withColumn("name_half", F.explode(F.array_union(halves(F.col("plain")), halves(F.col("words")))))
             .withColumn("title_half", F.explode(halves(F.col("title"))))
             .select(F.xxhash64("year", "name_half", "title_half").alias("key"), "artist_id", "plain", "words", "year", "title", "n"))

    def apart(column: str) -> Column:
        return F.levenshtein(f"l.{column}", f"r.{column}", 1)

    near = (F.col("l.year") == F.col("r.year")) & (apart("title") >= 0) & ((apart("plain") >= 0) | (apart("words") >= 0))
    agreed = (keyed.alias("l").join(keyed.alias("r"), F.col("l.key") == F.col("r.key"))
              .where((F.col("l.artist_id") < F.col("r.artist_id")) & near)
              .select("l.artist_id", F.col("r.artist_id").alias("other_artist_id"), "l.n", F.col("r.n").alias("other_n"), "l.year", "l.title").distinct()
              .groupBy("artist_id", "other_artist_id", "n", "other_n").count())
    return agreed.where(F.col("count") >= agreeing * F.greatest("n", "other_n")).select(
        F.col("artist_id").alias("src"), F.col("other_artist_id").alias("dst"))


def doubled_artists(artists: DataFrame, albums: DataFrame, artist_albums: DataFrame, agreeing: float = AGREEING) -> DataFrame:
    """``artist_id, entity`` for each artist id: the smallest id of all entries of that artist.

    An entry without a name or without albums is an artist of its own.
    """
    rows = materialized(_described(artists, albums, artist_albums), "artist-albums")
    album = F.xxhash64("year", "title").cast("decimal(38,0)")
    entries = rows.groupBy("artist_id", "plain").agg(F.count("*").alias("n"), F.sum(album).alias("albums"))
    first = entries.groupBy("plain", "n", "albums").agg(F.min("artist_id").alias("first"))
    entries = materialized(entries.join(first, ["plain", "n", "albums"]).select("artist_id", "first", "n"), "artist-entries")
    sizes = entries.where("artist_id = first").select("artist_id", "n")

    alike = alike_entries(rows.join(sizes, "artist_id"), agreeing)
    copies = entries.where("artist_id <> first").select(F.col("artist_id").alias("src"), F.col("first").alias("dst"))
    groups = connected_components(artists.select(F.col("id").alias("node")), alike.unionByName(copies))
    return groups.select(F.col("node").alias("artist_id"), F.col("component").alias("entity"))


def pair_shares(groups: DataFrame, known: DataFrame) -> DataFrame:
    """How well groups fit the doubles that are known: ``found``, ``right``.

    ``known`` has the distinct pairs ``artist_id, double_id``.  ``found`` is the share of them that
    is in one group, ``right`` the share of all pairs within groups that is known.
    """
    entity = groups.select(F.col("artist_id").alias("double_id"), F.col("entity").alias("other"))
    hits = known.join(groups, "artist_id").join(entity, "double_id").where("entity = other").agg(F.count("*").alias("hits"))
    sizes = groups.groupBy("entity").count().agg(F.coalesce(F.sum(F.expr("count * (count - 1) div 2")), F.lit(0)).alias("pairs"))
    hit, pairs, planted = hits.first()[0], sizes.first()[0], known.count()
    return groups.sparkSession.createDataFrame([(hit / planted if planted else None, hit / pairs if pairs else None)],
                                               "found double, right double")
