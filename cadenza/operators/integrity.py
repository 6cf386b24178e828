"""Constraint checks run as distributed jobs.

Parquet tables enforce no keys, lengths or references, so each declared rule is a query
that returns the offending rows.  Every check groups or joins on the constrained key;
none gathers a key's rows into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import over_limit, stored_length
from cadenza.operators.relations import spread_join
from cadenza.session import materialized


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, cols, keep: list[str] | None = None) -> DataFrame:
    """One row per row and required column that is NULL: ``keep..., column_name``.

    An empty string is a value and passes.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.select(*(keep or []), F.explode(missing).alias("column_name"))


def check_max_length(df: DataFrame, limits: dict[str, int], keep: list[str] | None = None) -> DataFrame:
    """One row per value longer than its limit after trailing spaces are dropped."""
    too_long = F.array_compact(F.array(*[
        F.when(over_limit(c, n), F.struct(F.lit(c).alias("column_name"), stored_length(c).cast("int").alias("length")))
        for c, n in limits.items()]))
    return df.select(*(keep or []), F.inline(too_long))


def check_primary_key(df: DataFrame, cols: list[str], existing: DataFrame | None = None) -> DataFrame:
    """Key groups that have a NULL part or more than one row (also counting ``existing``).

    Returns ``cols..., occurrences, violation`` where violation is 'null' or 'repeated'
    ('null' wins).  NULL parts group together.
    """
    rows = df.select(*cols)
    if existing is not None:
        rows = rows.unionByName(existing.select(*cols))
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return (counted.filter(has_null | (F.col("occurrences") > 1))
            .withColumn("violation", F.when(has_null, F.lit("null")).otherwise(F.lit("repeated"))))


def check_unique(df: DataFrame, cols: list[str], id_col: str | None = None,
                 existing: DataFrame | None = None) -> DataFrame:
    """Natural keys held by two or more rows; keys with a NULL part never conflict.

    Returns ``cols..., occurrences[, distinct_ids]``.  Counting happens in two grouped
    steps (key and id, then key) so a hot key is reduced map-side.
    """
    sel = cols + ([id_col] if id_col else [])
    rows = df.select(*sel)
    if existing is not None:
        rows = rows.unionByName(existing.select(*sel))
    rows = rows.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    if id_col is None:
        return (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
                .filter(F.col("occurrences") > 1))
    per_id = rows.groupBy(*cols, id_col).agg(F.count(F.lit(1)).alias("_n"))
    return (per_id.groupBy(*cols).agg(F.sum("_n").cast("bigint").alias("occurrences"),
                                      F.count(id_col).alias("distinct_ids"))
            .filter(F.col("occurrences") > 1))


def later_copies(df: DataFrame, cols: list[str], order_col: str) -> DataFrame:
    """Rows of a non-NULL natural key that are not the key's first row in ``order_col`` order.

    The first row per key comes from a grouped minimum joined back, not from a window,
    so a key held by a large share of rows is spread over the join.
    """
    nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    keyed = df.filter(nonnull)
    first = keyed.groupBy(*cols).agg(F.min(order_col).alias("_first"))
    return keyed.join(first, cols).filter(F.col(order_col) > F.col("_first")).drop("_first")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str = "id") -> DataFrame:
    """Child rows whose non-NULL reference equals no parent key (NULL references pass).

    Parent keys are not made distinct: without an aggregate before the join, adaptive execution can
    split the rows that refer to one parent.
    """
    keys = parent.select(F.col(parent_column).alias("_pk")).filter(F.col("_pk").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_pk"), "left_anti")


def late_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str = "id",
                    batch_col: str = "batch") -> DataFrame:
    """Child rows whose parent exists but whose every parent row arrives in the same or a later batch.

    Adds ``first_parent_batch`` (the earliest batch holding the parent key).
    """
    first = (parent.filter(F.col(parent_column).isNotNull())
             .groupBy(F.col(parent_column).alias(column))
             .agg(F.min(batch_col).alias("first_parent_batch")))
    return (spread_join(child, materialized(first, "first-parents"), column)
            .filter(F.col("first_parent_batch") >= F.col(batch_col)))
