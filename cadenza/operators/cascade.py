"""Cascading deletes over the declared foreign keys, written as new table versions.

Parquet has no DELETE, and overwriting a folder while reading it destroys it, so the
survivors of every affected table are returned (and written elsewhere by the caller).
Parents go first: each row gets a removal flag from left joins against the distinct
removed keys of its parents (a NULL reference never matches), and the removed ids of a
table feed its own children.  A row whose predicate is NULL survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialized
from cadenza.specs import TableSpec


def dependants_in_order(specs: dict[str, TableSpec], root: str) -> list[str]:
    """``root`` and every table reachable through foreign keys, parents before children."""
    reach = {root}
    changed = True
    while changed:
        changed = False
        for name, spec in specs.items():
            if name not in reach and any(fk.parent in reach for fk in spec.foreign_keys):
                reach.add(name)
                changed = True
    order = [root]
    while len(order) < len(reach):
        for name in specs:
            if name in reach and name not in order and all(
                    fk.parent in order or fk.parent not in reach for fk in specs[name].foreign_keys):
                order.append(name)
    return order


def cascade_delete(tables: dict[str, DataFrame], specs: dict[str, TableSpec], root: str,
                   predicate: Column) -> dict[str, DataFrame]:
    """Each affected table with a boolean ``_removed`` column, keyed by table name."""
    flagged: dict[str, DataFrame] = {}
    removed_keys: dict[str, DataFrame] = {}
    for name in dependants_in_order(specs, root):
        df = tables[name]
        if name == root:
            out = df.withColumn("_removed", F.coalesce(predicate, F.lit(False)))
        else:
            out, hits = df, []
            for i, fk in enumerate(specs[name].foreign_keys):
                if fk.parent not in removed_keys:
                    continue
                keys = removed_keys[fk.parent].select(F.col("_key").alias(fk.column), F.lit(True).alias(f"_hit{i}"))
                out = out.join(keys, fk.column, "left")
                hits.append(F.coalesce(F.col(f"_hit{i}"), F.lit(False)))
            flag = hits[0]
            for h in hits[1:]:
                flag = flag | h
            out = out.withColumn("_removed", flag).select(*df.columns, "_removed")
        flagged[name] = out
        if "id" in df.columns:
            # written, so that the rows of one parent can be split over tasks in the joins that follow
            removed_keys[name] = materialized(out.filter(F.col("_removed")).select(F.col("id").alias("_key"))
                                              .filter(F.col("_key").isNotNull()).distinct(), "removed-keys")
    return flagged


def survivors(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~F.col("_removed")).drop("_removed")
