"""Track lengths typed as ``H:MM:SS`` text.

A duration parses when, after surrounding white space is trimmed, it is one or more hour
digits, two minute digits and two second digits with minutes and seconds in 00-59.  Its
value is ``3600*H + 60*M + S`` seconds; hours above 23 are fine.  Everything stays a
native expression so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.text import as_column

# H:MM:SS with optional surrounding white space; groups are hours, minutes, seconds.
DURATION_PATTERN = r"^\s*([0-9]+):([0-5][0-9]):([0-5][0-9])\s*$"

# The same rule for DuckDB, used by the SQL statements that state what queries return.
DURATION_PATTERN_SQL = r"^\s*([0-9]+):([0-5][0-9]):([0-5][0-9])\s*$"


def duration_seconds_sql(col: str) -> str:
    """DuckDB expression giving the seconds of duration text, NULL when it does not parse."""
    pat = DURATION_PATTERN_SQL
    return (f"(CASE WHEN regexp_matches({col}, '{pat}') THEN "
            f"CAST(regexp_extract({col}, '{pat}', 1) AS BIGINT) * 3600 + "
            f"CAST(regexp_extract({col}, '{pat}', 2) AS BIGINT) * 60 + "
            f"CAST(regexp_extract({col}, '{pat}', 3) AS BIGINT) END)")


# White space trimmed around a duration: the characters the pattern's \s stands for.
WHITE_SPACE = " \t\n\x0b\x0c\r"
TRIMMED_PATTERN = r"^[0-9]+:[0-5][0-9]:[0-5][0-9]\z"
# The same with so few digits of hours that a bigint always holds the seconds.
PLAIN_PATTERN = r"^[0-9]{1,12}:[0-5][0-9]:[0-5][0-9]\z"


def _trimmed(col) -> Column:
    return F.trim(as_column(col), F.lit(WHITE_SPACE))


def duration_parses(col) -> Column:
    """True when the text is a readable duration, False otherwise (NULL included)."""
    return F.coalesce(_trimmed(col).rlike(TRIMMED_PATTERN), F.lit(False))


def _seconds(text: Column) -> Column:
    """Seconds of text that matches ``TRIMMED_PATTERN``."""
    hours = text.substr(F.lit(1), F.char_length(text) - 6).try_cast("bigint")
    # more hours than a bigint of seconds holds are unreadable
    return F.try_add(F.try_multiply(hours, F.lit(3600)),
                     text.substr(-5, 2).try_cast("bigint") * 60 + text.substr(-2, 2).try_cast("bigint"))


def parse_duration(col) -> Column:
    """Seconds of ``H:MM:SS`` text as bigint, NULL when the text does not parse.

    Only text that doesn't match as it is gets trimmed.  The fields are cut out by their places.
    """
    c, t = as_column(col), _trimmed(col)
    return F.when(c.rlike(TRIMMED_PATTERN), _seconds(c)).when(t.rlike(TRIMMED_PATTERN), _seconds(t))


def unreadable_duration(col) -> Column:
    """True for text that :func:`parse_duration` can't read; False for NULL.

    Text in the plain form is known to be readable without being parsed.
    """
    c = as_column(col)
    return c.isNotNull() & ~c.rlike(PLAIN_PATTERN) & parse_duration(c).isNull()


def duration_interval(seconds) -> Column:
    """An interval day-to-second value for a number of seconds."""
    return F.make_dt_interval(secs=as_column(seconds).cast("decimal(18,6)"))


def duration_seconds(interval) -> Column:
    """Total seconds of an interval, fractions kept (``EXTRACT(EPOCH FROM ...)``)."""
    return as_column(interval).cast("interval day to second").cast("decimal(24,6)")


def duration_minutes(seconds) -> Column:
    """Seconds divided by 60 as a double, not rounded."""
    return as_column(seconds).cast("double") / F.lit(60.0)
