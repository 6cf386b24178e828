"""Text rules: length limits, separators and case-insensitive substring search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def stored_length(col) -> Column:
    """Characters (code points) after trailing spaces are dropped, as a length limit counts."""
    return F.char_length(F.rtrim(as_column(col)))


def over_limit(col, limit: int) -> Column:
    """True when a non-NULL value is longer than ``limit`` after trailing spaces are dropped."""
    return F.coalesce(stored_length(col) > F.lit(limit), F.lit(False))


def cut_to_limit(col, limit: int) -> Column:
    """Cut a value that is too long only because of trailing spaces down to the limit."""
    c = as_column(col)
    return F.when(F.char_length(c) > F.lit(limit), F.substring(c, 1, limit)).otherwise(c)


def as_stored(col, limit: int) -> Column:
    """The value as a table with this limit keeps it; one that it refuses stays whole."""
    c = as_column(col)
    return F.when(over_limit(c, limit), c).otherwise(cut_to_limit(c, limit))


def strip_white(col) -> Column:
    """Remove surrounding white space (any Unicode white space)."""
    return F.regexp_replace(as_column(col), r"(?U)^\s+|\s+$", "")


def email_key(col) -> Column:
    """Address compared without case or surrounding white space."""
    return F.lower(strip_white(col))


def has_none_of(col, separators) -> Column:
    """True when the text contains none of the given characters (NULL for NULL text)."""
    c = as_column(col)
    cond = F.lit(True)
    for s in separators:
        cond = cond & ~c.contains(s)
    return cond


def contains_any_ci(col, terms) -> Column:
    """Case-insensitive substring match against any term (Unicode lower-casing)."""
    low = F.lower(as_column(col))
    cond = F.lit(False)
    for t in terms:
        cond = cond | low.contains(t.lower())
    return cond


def matched_terms(col, terms) -> Column:
    """Sorted distinct terms occurring in the text, ignoring case."""
    low = F.lower(as_column(col))
    arr = F.array(*[F.lit(t) for t in sorted(set(terms))])
    return F.filter(arr, lambda t: low.contains(F.lower(t)))
