"""Joins, anti joins, grouped counts and averages over related tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import as_column
from cadenza.session import materialized

#: Rows that a task of :func:`spread_join` takes on average, and rows of one key that stay together.
TASK_ROWS, PIECE_ROWS = 500_000, 100_000
#: Keys are counted by so many hash values.
KEY_HASHES = 2 ** 16


def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def bridge_join(start: DataFrame, hops: list[tuple[DataFrame, object]]) -> DataFrame:
    """Walk a chain of tables: each hop is ``(frame, join condition or columns)``."""
    out = start
    for frame, on in hops:
        out = out.join(frame, on, "inner")
    return out


def not_in_subquery(df: DataFrame, key: str, excluded: DataFrame, excluded_key: str) -> DataFrame:
    """SQL ``key NOT IN (SELECT excluded_key ...)`` with its NULL rules.

    An empty subquery keeps every row; a NULL in the subquery keeps none; otherwise rows
    with a non-NULL key absent from the subquery are kept.  Planned as a shuffled anti
    join plus two scalar counts instead of a null-aware broadcast.
    """
    ex = excluded.select(F.col(excluded_key).alias("_k"))
    stats = ex.agg(F.count(F.lit(1)).alias("n"), F.count("_k").alias("nn"))
    n = stats.select("n").scalar()
    nn = stats.select("nn").scalar()
    guard = (n == 0) | ((n == nn) & F.col(key).isNotNull())
    kept = df.filter(guard)
    return kept.join(ex.filter(F.col("_k").isNotNull()).distinct(), F.col(key) == F.col("_k"),
                     "left_anti")


def without_match(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows whose key equals no non-NULL value of ``other_key`` (NOT EXISTS semantics).

    The other keys are made distinct before they are shuffled for the join, so that one that
    holds a large share of the rows is one row by then.
    """
    keys = other.select(F.col(other_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return df.join(keys, F.col(key) == F.col("_k"), "left_anti")


def global_max(df: DataFrame, col, alias: str = "max") -> DataFrame:
    """One row holding the maximum (NULL on empty input)."""
    return df.agg(F.max(as_column(col)).alias(alias))


def count_joined(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                 predicate: Column | None = None, alias: str = "count") -> DataFrame:
    """Number of (child, parent) pairs for parents matching ``predicate``; always one row.

    Children are counted per key before the join, so a key holding a large share of
    the child rows is reduced map-side and never crosses the shuffle row by row.
    """
    p = parent if predicate is None else parent.filter(predicate)
    per_key = child.filter(F.col(child_key).isNotNull()).groupBy(child_key).agg(
        F.count(F.lit(1)).alias("_n"))
    joined = per_key.join(p.select(F.col(parent_key).alias("_pk")), F.col(child_key) == F.col("_pk"))
    return joined.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(alias))


def count_per_parent(parent: DataFrame, links: DataFrame, parent_key: str, link_key: str,
                     label: str, counted: str, alias: str = "count") -> DataFrame:
    """Link rows (with non-NULL ``counted``) per parent label, 0 for parents without links.

    Links are pre-aggregated per key before joining the parents, and parents sharing a
    label are pooled.
    """
    per_key = (links.filter(F.col(counted).isNotNull() & F.col(link_key).isNotNull())
               .groupBy(link_key).agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(parent_key, label).distinct()
    joined = parents.join(per_key, parents[parent_key] == per_key[link_key], "left")
    return joined.groupBy(label).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(alias))


def avg_per_group(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                  label: str, value: str) -> DataFrame:
    """Mean of ``value`` over (child, parent) pairs per parent label.

    Returns ``label, _sum, _count`` pre-aggregated; parents without children are absent
    and a label whose pairs have no value gets a NULL mean.
    """
    per_key = (child.filter(F.col(child_key).isNotNull()).groupBy(child_key)
               .agg(F.sum(value).alias("_s"), F.count(value).alias("_c")))
    joined = parent.select(parent_key, label).join(
        per_key, parent[parent_key] == per_key[child_key], "inner")
    return joined.groupBy(label).agg(
        F.try_divide(F.sum("_s").cast("double"), F.sum("_c").cast("double")).alias("avg"))


def distinct_related(start: DataFrame, hops: list[tuple[DataFrame, str, str]],
                     cols: list[str], unique: tuple[str, ...] = ("id",)) -> DataFrame:
    """Distinct ``cols`` of the last table reachable from the (filtered) ``start``.

    Each hop ``(frame, key_in_previous, key_in_frame)`` is a left-semi join from the
    keys reached so far, so paths never multiply rows.  Keys named in ``unique`` hardly repeat
    and are not made distinct: without an aggregate before the join, adaptive execution can split
    the rows of a key that many refer to.
    """
    reached = start
    for i, (frame, prev_key, key) in enumerate(hops):
        keys = reached.select(F.col(prev_key).alias(f"_k{i}")).filter(F.col(f"_k{i}").isNotNull())
        keys = keys if prev_key in unique else keys.distinct()
        reached = frame.join(keys, frame[key] == keys[f"_k{i}"], "left_semi")
    return reached.select(*cols).distinct()


def sort_by_aggregate(df: DataFrame, col: str, *tie_break: str, nulls_first: bool = True) -> DataFrame:
    """Descending sort on an aggregate, NULLs first as in PostgreSQL."""
    order = F.desc_nulls_first(col) if nulls_first else F.desc_nulls_last(col)
    return df.orderBy(order, *tie_break)


def top_with_ties(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is at least the k-th largest value (all ties with it kept).

    The k-th value comes from a top-k (``TakeOrderedAndProject``) scalar subquery.
    """
    kth = df.orderBy(F.desc(col)).limit(k).agg(F.min(col)).scalar()
    return df.filter(F.col(col) >= kth)


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str | list[str], how: str = "inner",
                 hot_share: float = 0.01) -> DataFrame:
    """Join rows to a table holding one row per key, with hot keys kept out of the shuffle.

    Keys holding at least ``hot_share`` of the rows are found with a grouped count; there
    are at most ``1 / hot_share`` of them, so their ``per_key`` rows form a table of
    proven size that is broadcast to the hot rows.  All other rows take an ordinary
    shuffled join.  The result equals ``rows.join(per_key, key, how)``.

    With adaptive execution on, Spark splits a skewed join partition by itself and this
    is not needed; it costs one extra grouped count, and serves sessions where adaptive
    skew handling is off or does not apply.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    hot = counts.filter(F.col("_n") >= total * F.lit(hot_share)).select(*keys)
    hot_side = F.broadcast(per_key.join(F.broadcast(hot), keys, "left_semi"))
    hot_rows = rows.join(F.broadcast(hot), keys, "left_semi").join(hot_side, keys, how)
    cold_rows = rows.join(F.broadcast(hot), keys, "left_anti").join(per_key.join(F.broadcast(hot), keys, "left_anti"),
                                                                    keys, how)
    return hot_rows.unionByName(cold_rows)


def spread_join(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """``rows.join(stored, key)`` in tasks of bounded size, also if very many rows share a key.

    ``stored`` is a written table and ``key`` a whole number.  Rows of a frequent key are dealt out in pieces, and each piece
    meets its own copy of the key's rows in ``stored``.  The number of tasks follows from the number
    of rows: shuffled keys compress so well that their size in bytes says little about the memory
    that sorting them takes.
    """
    rows = rows.filter(F.col(key).isNotNull())
    hashed = F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(KEY_HASHES))
    counts = materialized(rows.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")), "key-counts")
    total = (counts.agg(F.sum("_n")).first()[0] or 0) + stored.count()
    if total <= TASK_ROWS:
        return rows.join(stored, key)
    pieces = F.broadcast(counts.filter(F.col("_n") > PIECE_ROWS)
                         .select("_hash", F.ceil(F.col("_n") / F.lit(PIECE_ROWS)).alias("_pieces")))
    count = F.coalesce("_pieces", F.lit(1))
    dealt = (rows.withColumn("_hash", hashed).join(pieces, "_hash", "left")
             .withColumn("_piece", F.pmod(F.monotonically_increasing_id(), count)).drop("_hash", "_pieces"))
    copied = (stored.withColumn("_hash", hashed).join(pieces, "_hash", "left")
              .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))).drop("_hash", "_pieces"))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_ROWS))
    on = [key, "_piece"]
    return dealt.repartition(tasks, *on).join(copied.repartition(tasks, *on), on).drop("_piece")
