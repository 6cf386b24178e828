"""Projections, filters and predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import as_column, contains_any_ci, has_none_of


def project_alias(df: DataFrame, columns: dict[str, str] | list[str]) -> DataFrame:
    """Select columns, renaming ``{source: alias}`` pairs."""
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact match on a number or on case-sensitive text."""
    return df.filter(F.col(col) == F.lit(value))


def filter_min_value(df: DataFrame, col, threshold) -> DataFrame:
    """Rows whose value is at least ``threshold`` (NULL values are left out)."""
    return df.filter(as_column(col) >= F.lit(threshold))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range; NULL values are left out."""
    return df.filter(F.col(col).between(F.lit(lo), F.lit(hi)))


def filter_single_word(df: DataFrame, col: str, separators=(" ", "-", "'")) -> DataFrame:
    """Non-NULL text containing none of the separator characters."""
    return df.filter(F.col(col).isNotNull() & has_none_of(col, separators))


def search_keywords(df: DataFrame, col: str, terms) -> DataFrame:
    """Case-insensitive substring search for any of ``terms``."""
    return df.filter(F.col(col).isNotNull() & contains_any_ci(col, terms))


def rows_at_max(df: DataFrame, col) -> DataFrame:
    """All rows whose value equals the column's maximum (ties kept).

    The maximum is an uncorrelated scalar subquery: one partial/final aggregate feeding
    a filter, so nothing is gathered into one task.
    """
    c = as_column(col)
    top = df.agg(F.max(c)).scalar()
    return df.filter(c == top)


def filter_min_duration(df: DataFrame, col: str, threshold: str) -> DataFrame:
    """Rows whose ``H:MM:SS`` text lasts at least the ``H:MM:SS`` threshold."""
    from cadenza.functions.durations import parse_duration
    limit = sum(int(p) * m for p, m in zip(threshold.split(":"), (3600, 60, 1)))
    return df.filter(parse_duration(col) >= F.lit(limit))
