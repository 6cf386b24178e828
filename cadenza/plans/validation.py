"""Row-level validation of tracks, judged alone (no key or reference checks)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.durations import duration_seconds_sql, parse_duration
from cadenza.functions.text import over_limit
from cadenza.specs import NAME_LIMIT


def validate_tracks(tracks: DataFrame) -> DataFrame:
    """Adds ``valid``, ``reason`` (not_null, max_length, duration; first failing) and ``duration_seconds``."""
    secs = parse_duration("duration")
    reason = (F.when(F.col("title").isNull() | F.col("duration").isNull(), F.lit("not_null"))
              .when(over_limit("title", NAME_LIMIT), F.lit("max_length"))
              .when(secs.isNull(), F.lit("duration")))
    return (tracks.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("duration_seconds", F.when(F.col("reason").isNull(), secs)))


TRACK_VALIDATION_SQL = f"""
SELECT id, batch, reason IS NULL AS valid, reason, CASE WHEN reason IS NULL THEN s END AS duration_seconds
FROM (SELECT id, batch, {duration_seconds_sql('duration')} AS s,
             CASE WHEN title IS NULL OR duration IS NULL THEN 'not_null'
                  WHEN length(rtrim(title, ' ')) > 100 THEN 'max_length'
                  WHEN {duration_seconds_sql('duration')} IS NULL THEN 'duration' END AS reason
      FROM tracks)
"""
