"""Hard negatives for training on pairs, found with angular triangle filtering.

Rows lie in windows of near angles to some reference directions, and each window stores its
ranges of angles and of norms.  By the triangle inequality for angles these bound the cosine of
an anchor with any row of a window, and with the norms its score.  Only windows whose bounds
overlap the scores that are still wanted are scored, in whole numbers.

Anchors are taken in groups of a fixed number.  A group is sent to all tasks, each of which keeps
the best rows of its windows, and those are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.ids import assign_ids
from cadenza.llm.vectors import matrix
from cadenza.session import materialized, scratch_location

#: Rows in a window, at most; scores leave room for a place in it.
WINDOW = 1024
#: Anchors sent to the tasks at once.
GROUP = 4096
#: Reference directions.
DIRECTIONS = 16
#: Vectors must be shorter than this, so that scores are exact.
LONGEST = 2 ** 25
NONE = -2 ** 63
WINDOWS = "ids array<{id}>, labels array<{label}>, rows binary, angles array<double>, norms array<double>"


def angles_to(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each row to each direction; a right one for rows of zeros."""
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.arccos(np.clip(rows @ directions.T / np.where(norms == 0, 1, norms), -1, 1))


def score_bounds(norms: np.ndarray, angles: np.ndarray, window_norms: np.ndarray,
                 window_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with a row of a window.

    ``window_norms`` has the smallest and greatest norm, ``window_angles`` the same for the angles
    to each direction.  The bounds are widened by more than rounding can shift them.
    """
    low, high = window_angles
    near = np.maximum(angles - high, low - angles).max(axis=1, initial=0)
    far = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1, initial=np.pi)
    least, most = np.cos(np.minimum(far + 1e-6, np.pi)), np.cos(np.maximum(near - 1e-6, 0))
    slack = 1 + 1e-9 * norms * window_norms[1]
    return (norms * np.minimum(least * window_norms[0], least * window_norms[1]) - slack,
            norms * np.maximum(most * window_norms[0], most * window_norms[1]) + slack)


def _values(column: pa.Array) -> np.ndarray:
    """Ids or labels as an array that NumPy can sort."""
    found = column.to_numpy(zero_copy_only=False)
    return found.astype(str) if found.dtype == object else found


@dataclass(frozen=True)
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    angles: np.ndarray
    norms: np.ndarray


@dataclass(frozen=True)
class Wanted:
    """For each slot: its anchor, and the range that scores may lie in.

    ``same`` tells whether rows of the anchor's label are wanted, or all others; ``most``, how many.
    """

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    most: int


class Best:
    """The best rows of each slot so far: highest scores first, ties by smaller id."""

    def __init__(self, anchors: Anchors, wanted: Wanted):
        self.anchors, self.wanted = anchors, wanted
        self.scores = np.full((len(wanted.anchor), wanted.most), NONE)
        self.ids: np.ndarray | None = None
        self.scored = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, norms: np.ndarray, angles: np.ndarray) -> None:
        """Take a window's rows into account, unless its bounds rule it out."""
        anchors, wanted = self.anchors, self.wanted
        low, high = score_bounds(anchors.norms, anchors.angles, norms, angles)
        open_slots = np.flatnonzero((high[wanted.anchor] >= np.maximum(wanted.low, self.scores[:, -1]))
                                    & (low[wanted.anchor] <= wanted.high))
        if self.ids is None:
            self.ids = np.zeros(self.scores.shape, dtype=ids.dtype)
        elif self.ids.dtype < ids.dtype:
            self.ids = self.ids.astype(ids.dtype)
        order = np.argsort(ids, kind="stable")
        ids, labels, rows = ids[order], labels[order], rows[order]
        places = np.arange(len(ids))[::-1]  # of equal scores the smaller id has the greater place
        for at in range(0, len(open_slots), WINDOW):
            slots = open_slots[at:at + WINDOW]
            who, back = np.unique(wanted.anchor[slots], return_inverse=True)
            scores = (anchors.rows[who] @ rows.T).astype(np.int64)
            fits = (anchors.labels[who, None] == labels) == wanted.same
            fits &= anchors.ids[who, None] != ids
            scores, fits = scores[back], fits[back]
            fits &= (scores >= wanted.low[slots, None]) & (scores <= wanted.high[slots, None])
            keys = np.where(fits, scores * WINDOW + places, NONE)
            if keys.shape[1] > wanted.most:
                keys = np.partition(keys, -wanted.most, axis=1)[:, -wanted.most:]
            self._merge(slots, np.where(keys == NONE, NONE, keys // WINDOW), ids[len(ids) - 1 - keys % WINDOW])
            self.scored += scores.size

    def _merge(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.hstack([self.scores[slots], scores]), np.hstack([self.ids[slots], ids])
        first = np.lexsort((ids, -np.maximum(scores, NONE + 1)), axis=1)[:, :self.wanted.most]
        self.scores[slots] = np.take_along_axis(scores, first, axis=1)
        self.ids[slots] = np.take_along_axis(ids, first, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, id and score of every row kept."""
        slot, place = np.nonzero(self.scores != NONE)
        return slot, (slot if self.ids is None else self.ids[slot, place]), self.scores[slot, place]


def in_windows(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """Rows (``id, label, vector``) in windows of near angles, written as a table."""
    size = directions.shape[1]
    types = dict(rows.dtypes)

    @F.pandas_udf("struct<direction: int, angle: double>")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        angles = angles_to(np.stack(vectors), directions) if len(vectors) else np.empty((0, len(directions)))
        return pd.DataFrame({"direction": angles.argmin(axis=1), "angle": angles.min(axis=1)})

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW):
                part = batch.slice(at, WINDOW)
                found = matrix(part.column(2), size)
                angles, norms = angles_to(found, directions), np.linalg.norm(found, axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), part.column(0)),
                    pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), part.column(1)),
                    pa.array([found.tobytes()], pa.binary()),
                    pa.array([np.concatenate([angles.min(axis=0), angles.max(axis=0)])], pa.list_(pa.float64())),
                    pa.array([[norms.min(), norms.max()]], pa.list_(pa.float64()))],
                    names=["ids", "labels", "rows", "angles", "norms"])

    placed = rows.withColumn("near", nearest("vector"))
    key = ["near.direction", "near.angle", "id"]
    dealt = placed.repartitionByRange(*key).sortWithinPartitions(*key).select("id", "label", "vector")
    return materialized(dealt.mapInArrow(windows, WINDOWS.format(**types)), "vector-windows")


def best_rows(windows: DataFrame, anchors: Anchors, wanted: Wanted) -> DataFrame:
    """``slot, rank, id, score`` of the best rows for each slot, ranked from 1."""
    id_type = dict(windows.dtypes)["ids"].removeprefix("array<").removesuffix(">")
    size = anchors.rows.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(anchors, wanted)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels, rows, angles, norms = (column[i] for column in batch.columns)
                best.add(_values(ids.values), _values(labels.values),
                         np.frombuffer(rows.as_buffer(), dtype=np.float64).reshape(-1, size),
                         norms.values.to_numpy(), angles.values.to_numpy().reshape(2, -1))
        slots, ids, scores = best.found()
        if len(slots):
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(ids), pa.array(scores)], ["slot", "id", "score"])

    each = windows.mapInArrow(search, f"slot long, id {id_type}, score long")
    ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "id"))), 1, wanted.most)
    return (each.groupBy("slot").agg(ranked.alias("best")).select("slot", F.posexplode("best").alias("at", "row"))
            .select("slot", (F.col("at") + 1).cast("int").alias("rank"), "row.id", (-F.col("row.down")).alias("score")))


def mine(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, positives: int = 5,
         negatives: int = 3, least_percent: int = 50, most_percent: int = 95, group: int = GROUP) -> DataFrame:
    """Hard negatives of each anchor and positive: rows of other labels that score almost like it.

    The score of two rows is their inner product.  Positives are the ``positives`` best other rows
    of the anchor's label.  Negatives are the ``negatives`` best rows of other labels that have
    ``least_percent`` to ``most_percent`` of the positive's score; a positive below zero has none.
    Ties go to the smaller id.  The result has ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Vectors hold whole numbers and have one length.  Rows with a null id, label or vector take no
    part, and neither do vectors of the norm ``LONGEST`` or more, whose scores could be inexact.
    Repeated rows count each time, but a row is never matched with one of the same id.
    """
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (norm < LONGEST)))
    types = dict(rows.dtypes)
    out = (f"anchor_id {types['id']}, positive_id {types['id']}, rank int, negative_id {types['id']}, "
           "positive_score long, negative_score long")
    chosen = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(DIRECTIONS).collect()])
    if not chosen.size:
        return spark.createDataFrame([], out)
    lengths = np.linalg.norm(chosen, axis=1, keepdims=True)
    directions = chosen / np.where(lengths == 0, 1, lengths)
    windows = in_windows(rows.select("id", "label", "vector"), directions[lengths[:, 0] > 0])
    shuffled = rows.where("anchor").withColumn("hash", F.xxhash64("id"))
    numbered = materialized(assign_ids(shuffled, ["hash", "id"], start=0, id_col="number"), "anchors")
    folder = scratch_location(spark, "hard-negatives")
    count = numbered.count()
    for start in range(0, count, group):
        part = numbered.where(F.col("number").between(start, start + group - 1)).select("id", "label", "vector").toArrow()
        found = matrix(part["vector"].combine_chunks(), directions.shape[1])
        anchors = Anchors(_values(part["id"]), _values(part["label"]), found,
                          angles_to(found, directions[lengths[:, 0] > 0]), np.linalg.norm(found, axis=1))
        every = np.arange(len(found))
        near = best_rows(windows, anchors, Wanted(every, np.full(len(every), NONE + 1), np.full(len(every), -NONE - 1),
                                                  True, positives)).toArrow()
        at, scores = near["slot"].to_numpy(), near["score"].to_numpy()
        wanted = Wanted(at, -(-scores * least_percent // 100), scores * most_percent // 100, False, negatives)
        pairs = spark.createDataFrame(pa.table({"slot": pa.array(np.arange(len(at))), "anchor_id": part["id"].take(near["slot"]),
                                                "positive_id": near["id"], "positive_score": near["score"]}))
        (best_rows(windows, anchors, wanted).join(F.broadcast(pairs), "slot")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{folder}/anchors_from={start}"))
    return spark.read.schema(out).parquet(f"{folder}/*") if count else spark.createDataFrame([], out)
