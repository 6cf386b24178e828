"""Artists per genre, and tracks and mean length per album, kept current from changes alone.

Changes are signed rows: 1 for a row that a commit adds, -1 for one that it removes.  They are
summed per total and commit before anything else, so an album with very many tracks is one row a
commit.  Stored totals take in the sums of later commits; the catalogue is never counted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.integrity import union_all
from cadenza.plans.editing import last_edits
from cadenza.session import materialized
from cadenza.sources.versions import VersionedTables
from cadenza.specs import CATALOGUE

#: Tables whose rows are members of a total: kind of total, the column that names it, the length that counts.
MEMBERS = {"artist_genres": ("genre", "genre_id", None), "tracks": ("album", "album_id", "duration_seconds")}


def summed(rows: dict[str, DataFrame], commit: Column, sign: int = 1) -> DataFrame:
    """``kind, id, commit, members, timed, seconds``: what the rows add to each total, or take from it."""
    parts = []
    for name, (kind, column, length) in MEMBERS.items():
        seconds = F.col(length) if length else F.lit(None).cast("long")
        parts.append(rows[name].where(F.col(column).isNotNull())
                     .groupBy(F.lit(kind).alias("kind"), F.col(column).alias("id"), commit.cast("long").alias("commit"))
                     .agg((sign * F.count("*")).alias("members"), (sign * F.count(seconds)).alias("timed"),
                          (sign * F.coalesce(F.sum(seconds), F.lit(0))).alias("seconds")))
    return union_all(parts)


def touched(table: DataFrame, name: str, edits: DataFrame) -> DataFrame:
    """The rows of a version that edits may have changed: those they name, and those whose parent they name."""
    key = list(CATALOGUE[name].primary_key)
    named = [(key, last_edits(edits, name, key).select(*key))]
    named += [([fk.column], last_edits(edits, fk.parent, [fk.parent_column]).select(F.col(fk.parent_column).alias(fk.column)))
              for fk in CATALOGUE[name].foreign_keys]
    found, rest = [], table
    for columns, keys in named:
        found.append(rest.join(keys, columns, "left_semi").select(*table.columns))
        rest = rest.join(keys, columns, "left_anti").select(*table.columns)
    return union_all(found)


def edit_changes(before: dict[str, DataFrame], after: dict[str, DataFrame], edits: DataFrame, commit: Column) -> DataFrame:
    """What the edits between two versions change in each total; rows that they left alone cancel out."""
    old, new = ({n: touched(tables[n], n, edits) for n in MEMBERS} for tables in (before, after))
    return summed(old, commit, -1).unionByName(summed(new, commit))


def advance(stored: VersionedTables, changes: DataFrame) -> int:
    """Bring the stored totals up to date with the changes of later commits; returns the new version.

    The version holds ``totals``, the current value of each, and ``history``, a row for each total
    and commit that changed it.  ``changes`` may span many commits, all later than those taken in
    before; an earlier one is an error.
    """
    version = stored.latest()
    sums = ["members", "timed", "seconds"]
    steps = changes.groupBy("kind", "id", "commit").agg(*[F.sum(c).alias(c) for c in sums]).withColumn("new", F.lit(True))
    if version:
        known = stored.tables(version)["totals"].withColumn("new", F.lit(False))
        taken = known.agg(F.max("commit")).first()[0]
        early = F.raise_error(F.concat(F.lit(f"totals already hold commit {taken}; too late for "), F.col("commit").cast("string")))
        if taken is not None:
            steps = steps.withColumn("commit", F.when(F.col("commit") > taken, F.col("commit")).otherwise(early.cast("long")))
        steps = steps.unionByName(known)
    # a total has at most one row a commit here, however many members it has
    order = Window.partitionBy("kind", "id").orderBy("commit")
    running = materialized(steps.select("kind", "id", "commit", "new", *[F.sum(c).over(order).alias(c) for c in sums]), "running-totals")
    album = F.col("kind") == "album"
    shown = running.select("kind", "id", "commit", "new", "members", F.when(album, F.col("seconds")).alias("total_seconds"),
                           F.when(album & (F.col("timed") > 0), F.col("seconds") / F.col("timed")).alias("mean_seconds"))
    last_mean = F.lag("mean_seconds").over(order)
    same = ((F.col("members") == F.lag("members", 1, 0).over(order)) & last_mean.eqNullSafe(F.col("mean_seconds"))
            & (F.coalesce("total_seconds", F.lit(0)) == F.coalesce(F.lag("total_seconds").over(order), F.lit(0))))
    history = shown.withColumn("same", same).where("new and not same").drop("new", "same")
    latest = running.groupBy("kind", "id").agg(F.max_by(F.struct("commit", *sums), "commit").alias("last")).select("kind", "id", "last.*")
    stored.write(version + 1, "totals", latest)
    stored.write(version + 1, "history", history)
    stored.finish(version + 1, ["totals", "history"])
    return version + 1


def history(stored: VersionedTables) -> DataFrame:
    """Every value that the totals had: ``kind, id, commit, members, total_seconds, mean_seconds``."""
    return union_all([stored.tables(v)["history"] for v in range(1, stored.latest() + 1)])
