"""Graph operators over link tables: connected components and breadth-first hops.

Both work on the bipartite graph of entities and the groups they share (artists and
albums), so a group with many members contributes one edge per member, never one per
member pair.  Each round is a handful of joins and grouped minimums over the edge and
node tables; the round's state is written to the shared checkpoint folder so lineage
stays one round deep, and the loop ends on the first round that changes nothing.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialized, scratch_location


def star_edges(links: DataFrame, member: str, group: str) -> DataFrame:
    """Edges ``(src, dst)`` joining every member of a group to the group's smallest member.

    Connectivity equals that of the all-pairs graph while the edge count stays linear.
    """
    pairs = links.filter(F.col(member).isNotNull() & F.col(group).isNotNull()).select(member, group).distinct()
    hub = pairs.groupBy(group).agg(F.min(member).alias("_hub"))
    return (pairs.join(hub, group).filter(F.col(member) != F.col("_hub"))
            .select(F.col(member).alias("src"), F.col("_hub").alias("dst")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` with the component named by its smallest node.

    Min-label propagation with root hooking and pointer jumping: every round each node
    takes the smallest label among its neighbours, the old label's root adopts it too,
    and labels jump to their label's label.  Labels only decrease and always name a node
    of the same component, so the fixpoint is the component minimum.

    Most nodes of a large component carry one label.  The jump therefore looks labels up in the
    table that the round before wrote, against which adaptive execution can split a large label.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialized(both.distinct(), "cc-edges")
    labels = materialized(nodes.select(F.col("node"), F.col("node").alias("label")).distinct(), "cc-labels")
    while True:
        neighbour_min = (both.join(labels.select(F.col("node").alias("src"), F.col("label").alias("_l")), "src")
                         .groupBy(F.col("dst").alias("node")).agg(F.min("_l").alias("_m")))
        stepped = (labels.select("node", F.col("label").alias("_old")).join(neighbour_min, "node", "left")
                   .select("node", "_old", F.least("_old", F.coalesce("_m", "_old")).alias("label")))
        hooks = stepped.groupBy(F.col("_old").alias("node")).agg(F.min("label").alias("_hook"))
        hooked = (stepped.join(hooks, "node", "left")
                  .select("node", "_old", F.least("label", F.coalesce("_hook", "label")).alias("label")))
        moved = labels.filter(F.col("label") < F.col("node")).select(F.col("node").alias("label"), F.col("label").alias("_next"))
        new = materialized(hooked.join(moved, "label", "left")
                           .select("node", "_old", F.coalesce("_next", "label").alias("label")), "cc-labels")
        labels = new.select("node", "label")
        if new.filter(F.col("label") != F.col("_old")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def bfs_hops(links: DataFrame, member: str, group: str, start) -> DataFrame:
    """``(member, hops)``: fewest shared-group steps from ``start`` to every reachable member.

    Each round expands the last frontier member -> groups -> members and keeps members
    not yet reached.  A round's frontier is written to ``round=<k>`` under one folder;
    the members reached so far are that folder read back, so a round costs one write.
    """
    spark = links.sparkSession
    pairs = materialized(links.filter(F.col(member).isNotNull()).select(member, group).distinct(), "bfs-pairs")
    root = scratch_location(spark, "bfs")
    first = pairs.filter(F.col(member) == F.lit(start)).select(member).distinct().withColumn("hops", F.lit(0))
    first.write.parquet(f"{root}/round=0")
    frontier = spark.read.parquet(f"{root}/round=0")
    for hops in count(1):
        if frontier.limit(1).count() == 0:
            break
        visited = spark.read.parquet(root).select(member)
        groups = (pairs.filter(F.col(group).isNotNull()).join(frontier.select(member), member, "left_semi")
                  .select(group).distinct())
        reached = (pairs.join(groups, group, "left_semi").select(member).distinct()
                   .join(visited, member, "left_anti"))
        reached.withColumn("hops", F.lit(hops)).write.parquet(f"{root}/round={hops}")
        frontier = spark.read.parquet(f"{root}/round={hops}")
    return spark.read.parquet(root).select(member, "hops")
