"""Approximate aggregates with stated error bounds.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), with small groups counted
  exactly, because a sketch is not exact at low cardinality;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), merged per group;
* frequent items: ``approx_top_k``, a mergeable summary of counters.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialized


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """``group, estimate``: distinct non-NULL values per group.

    Groups whose sketch estimate is under ``exact_below`` are recounted exactly from
    (group, value) pairs restricted to those groups; with ``rsd`` = 1% an exact count
    of 100 or less is always under 200.
    """
    rows = df.filter(F.col(group).isNotNull()).select(group, value)
    sketch = rows.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    sketch = materialized(sketch, "distinct-sketch")
    small = sketch.filter(F.col("_est") < exact_below).select(group)
    exact = (rows.filter(F.col(value).isNotNull()).join(small, group, "left_semi").select(group, value).distinct()
             .groupBy(group).agg(F.count(F.lit(1)).alias("_exact")))
    return (sketch.join(exact, group, "left")
            .select(group, F.when(F.col("_est") < exact_below, F.coalesce("_exact", F.lit(0)))
                    .otherwise(F.col("_est")).cast("bigint").alias("estimate")))


def frequent_items(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """``item, estimate`` for every value with frequency at least ``support * N``.

    One ``approx_top_k`` summary counts all values within ``error * N``.  Items whose estimate
    reaches ``(support - error) * N`` are returned: none is missed, and none below
    ``support - 2 * error`` appears.
    """
    tracked = min(1_000_000, ceil(4 / error))
    most = ceil(1 / (support - 2 * error))
    values = df.filter(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("item"))
    found = values.agg(F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return (found.select("n", F.inline("top")).filter(F.col("count") >= F.lit(support - error) * F.col("n"))
            .select("item", F.col("count").alias("estimate")))
