"""Consecutive ids and running aggregates in a global order, without a one-task window.

A window ordered over a whole table runs in a single task.  Instead the ordering column
is cut into ranges (bounds from an approximate quantile pass), each range is numbered
with a window partitioned by range, and per-range totals - a table with one row per
range, whose size is the chosen number of ranges - give every range its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_range"


def _bucket_expr(col: Column, bounds: list) -> Column:
    """Index of the range holding ``col`` given sorted upper bounds (balanced CASE tree)."""
    def build(lo: int, hi: int) -> Column:
        # ranges lo..hi inclusive; bounds[i] is the first value of range i + 1
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))
    return build(0, len(bounds))


def with_ranges(df: DataFrame, order_col: str, ranges: int | None = None,
                rel_error: float = 0.001) -> DataFrame:
    """Add a ``_range`` column splitting ``order_col`` into about ``ranges`` equal ranges."""
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if n <= 1:
        return df.withColumn(BUCKET, F.lit(0))
    probs = [i / n for i in range(1, n)]
    raw = df.approxQuantile(order_col, probs, rel_error) if probs else []
    bounds = sorted(set(b for b in raw if b is not None))
    if not bounds:
        return df.withColumn(BUCKET, F.lit(0))
    return df.withColumn(BUCKET, _bucket_expr(F.col(order_col), bounds))


def assign_ids(df: DataFrame, order_by: str | list[str], start=1, id_col: str = "id",
               ranges: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order, like a SERIAL column.

    ``start`` may be an int or a one-value Column (for example the next free id of a
    stored table).  The first ordering column must be numeric; later ones break ties.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    ranged = with_ranges(df, keys[0], ranges)
    totals = ranged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(BUCKET).orderBy(*keys)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), BUCKET)
            .withColumn(id_col, (F.row_number().over(within) + F.col("_offset") - 1).cast("bigint")
                        + start_col.cast("bigint"))
            .drop(BUCKET, "_offset"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       initial=None, ranges: int | None = None) -> DataFrame:
    """Largest ``value_col`` over all rows earlier in ``order_col`` order (NULL for the first).

    ``initial`` is a value carried in from rows seen before this DataFrame.
    """
    ranged = with_ranges(df, order_col, ranges)
    per_range = ranged.groupBy(BUCKET).agg(F.max(value_col).alias("_m"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(BUCKET, F.max("_m").over(before).alias("_carry"))
    within = Window.partitionBy(BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_carry"), F.max(value_col).over(within))
    if initial is not None:
        init = initial if isinstance(initial, Column) else F.lit(initial)
        prior = F.greatest(prior, init)
    return (ranged.join(F.broadcast(carry), BUCKET)
            .withColumn(out_col, prior).drop(BUCKET, "_carry"))
