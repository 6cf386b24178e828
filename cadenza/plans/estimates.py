"""Cheap estimates over very large catalogue tables, each within a stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import email_key
from cadenza.operators.sketches import approx_distinct_per_group, frequent_items
from cadenza.plans.catalogue_stats import track_genres, track_lengths


def approx_distinct_artists_per_genre(artist_genres: DataFrame) -> DataFrame:
    """Distinct artists per genre id within 5% (exact below 100)."""
    est = approx_distinct_per_group(artist_genres, "genre_id", "artist_id", rsd=0.01, exact_below=200)
    return est.select("genre_id", F.col("estimate").alias("approx_artists"))


APPROX_DISTINCT_ARTISTS_PER_GENRE_SQL = """
SELECT genre_id, count(DISTINCT artist_id) AS approx_artists FROM artist_genres
WHERE genre_id IS NOT NULL GROUP BY genre_id
"""


def approx_distinct_emails(contacts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct addresses ignoring case and surrounding white space, within 2%."""
    keys = contacts.filter(F.col("email").isNotNull()).select(email_key("email").alias("k"))
    return keys.agg(F.approx_count_distinct("k", rsd).cast("bigint").alias("approx_emails"))


APPROX_DISTINCT_EMAILS_SQL = r"""
SELECT count(DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS approx_emails FROM contacts
"""


def approx_duration_quantiles_per_genre(tracks: DataFrame, artist_albums: DataFrame, artist_genres: DataFrame,
                                        accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of the lengths of distinct tracks reaching each genre.

    ``percentile_approx`` keeps a mergeable quantile summary per genre (partial
    aggregation), with rank error about ``n / accuracy``.
    """
    lengths = track_lengths(tracks).filter(F.col("length").isNotNull())
    reach = track_genres(tracks, artist_albums, artist_genres).join(lengths, "track_id")
    q = F.percentile_approx("length", [0.5, 0.9], accuracy)
    return (reach.groupBy("genre_id").agg(F.count(F.lit(1)).alias("tracks"), q.alias("_q"))
            .select("genre_id", "tracks", F.col("_q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p90_seconds")))


def approx_frequent_titles(tracks: DataFrame, support: float = 0.0001, error: float = 0.00001) -> DataFrame:
    """Titles held by at least ``support`` of the titled rows, counts within ``error * N``."""
    found = frequent_items(tracks.filter(F.col("title").isNotNull()), "title", support, error)
    return found.select(F.col("item").alias("title"), F.col("estimate").cast("bigint").alias("approx_rows"))
