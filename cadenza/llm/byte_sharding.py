"""Shards of near-equal size from groups that must stay whole (Karmarkar-Karp differencing).

A partial partition is a list of shard sizes.  Differencing takes the two partial partitions
with the largest spread again and again and adds them in opposite order, largest to smallest,
until one is left.  The few large groups are placed first, in one task.  The others are dealt over
many tasks, and each task differences its groups together with its share of what the large ones
take up, so that small groups fill the gaps.  No task holds more than a bounded number of groups.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.texts import whole_text
from cadenza.session import materialized

#: Groups that one task differences, about.
FAN_IN = 20_000


def difference(loads: np.ndarray) -> np.ndarray:
    """Where each entry of each row of ``loads`` goes: row ``i``'s entry ``j`` to shard ``out[i, j]``.

    A row has one size for every shard.  Within a row, all entries go to different shards.
    """
    n, shards = loads.shape
    order = np.argsort(-loads, axis=1, kind="stable")
    sums = list(np.take_along_axis(loads, order, axis=1))
    #: merged[k] = (a, b): node n + k has a's places as they are and b's places reversed, then sorted anew
    merged: list[tuple[int, int, np.ndarray]] = []
    heap = [(-int(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapify(heap)
    while len(heap) > 1:
        _, a = heappop(heap)
        _, b = heappop(heap)
        total = sums[a] + sums[b][::-1]
        sums[a] = sums[b] = None
        rank = np.argsort(-total, kind="stable")
        merged.append((a, b, rank))
        sums.append(total[rank])
        heappush(heap, (-int(sums[-1][0] - sums[-1][-1]), len(sums) - 1))
    places: list[np.ndarray | None] = [None] * len(sums)
    places[-1] = np.arange(shards)
    for k in range(len(merged) - 1, -1, -1):
        a, b, rank = merged[k]
        own = np.empty(shards, dtype=np.int64)
        own[rank] = places[n + k]
        places[n + k] = None
        places[a], places[b] = own, own[::-1]
    out = np.empty((n, shards), dtype=np.int64)
    for i in range(n):
        out[i, order[i]] = places[i]
    return out


def _difference_tasks(groups: DataFrame, tasks: int, shards: int, taken: list[int]) -> DataFrame:
    """``(item, shard)``: each task differences its share of the groups, and of what is ``taken``."""
    seed = np.array(taken, dtype=np.int64) // tasks

    def solve(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("item")
        loads = np.zeros((len(own) + 1, shards), dtype=np.int64)
        loads[:-1, 0], loads[-1] = own["load"], seed
        to = difference(loads)
        named = np.empty(shards, dtype=np.int64)
        named[to[-1]] = np.arange(shards)  # what is taken stays in its shard
        return pd.DataFrame({"item": own["item"], "shard": named[to[:-1, 0]]})

    dealt = groups.withColumn("task", F.pmod(F.xxhash64("item"), F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(solve, "item string, shard int")


def partition_groups(groups: DataFrame, shards: int, fan_in: int = FAN_IN) -> DataFrame:
    """``(item, shard)`` for ``groups`` of ``(item, load)``, with shards numbered from 0.

    Groups above one ``fan_in``-th of all bytes, which are fewer than ``fan_in``, go first.
    """
    n, total = groups.agg(F.count("*"), F.sum("load")).first()
    tasks = max(1, -(-n // fan_in))
    if tasks == 1:
        return _difference_tasks(groups, 1, shards, [0] * shards)
    large = F.col("load") > total // fan_in
    first = materialized(_difference_tasks(groups.where(large), 1, shards, [0] * shards), "large-groups")
    held = {r["shard"]: r["load"] for r in first.join(groups, "item").groupBy("shard").agg(F.sum("load").alias("load")).collect()}
    rest = _difference_tasks(groups.where(~large), tasks, shards, [held.get(k, 0) for k in range(shards)])
    return first.unionByName(rest)


def _slots(rows: DataFrame, per_part: int) -> DataFrame:
    """``rows`` with ``slot``, counting each shard's rows from 0.

    Rows are dealt over parts by a hash and numbered within their part; the counts of the parts
    before it shift a part's numbers.
    """
    parts = max(1, -(-rows.count() // per_part))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id", "item"), F.lit(parts)))
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("shard", "part").orderBy("id", "item")
    return (dealt.withColumn("slot", F.row_number().over(within) - 1)
            .join(materialized(shifts, "slot-shifts"), ["shard", "part"])
            .withColumn("slot", (F.col("slot") + F.col("shift")).cast("long")).drop("part", "shift"))


def assign_shards(docs: DataFrame, shards: int, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text",
                  fan_in: int = FAN_IN) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` per document, with near-equal bytes in every shard.

    A size is the text's UTF-8 bytes plus ``overhead``.  Equal texts stay together (null counts
    as empty), so a shard can exceed the others only by a group that is larger than a shard.
    Slots count each shard's rows from 0.  Repeated rows get a row each.
    """
    text = whole_text(text_col)
    rows = materialized(docs.select(
        F.col(id_col).alias("id"), F.md5(text.cast("binary")).alias("item"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-rows")
    groups = materialized(rows.groupBy("item").agg(F.sum("size").alias("load")), "shard-groups")
    placed = materialized(partition_groups(groups, shards, fan_in), "shard-places")
    return _slots(rows.join(placed, "item"), 10 * fan_in).select("id", "size", "text_crc32", "shard", "slot")
