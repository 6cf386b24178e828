"""Vectors packed into blocks: many rows as one binary value, so that a pass over them is cheap."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers in a block, about.
BLOCK = 2 ** 17


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and every entry of it is a number."""
    def good(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, good), F.lit(False))


def usual_size(vectors: DataFrame, vector_col: str) -> int:
    """The commonest length of a vector, the greatest of several; 0 if there are none."""
    sizes = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size")).count()
    top = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return top or 0


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows with a vector of numbers only and of the commonest length; the others can't be placed."""
    good = vectors.where(is_finite(F.col(vector_col)))
    return good.where(F.size(vector_col) == usual_size(good, vector_col))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The rows of an Arrow column of lists, ``size`` numbers each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, size)


def packed(vectors: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Blocks of rows: ``block``, the numbers of the rows one after the other as doubles."""
    rows = max(1, BLOCK // size)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch.column(0), size)
            for at in range(0, len(found), rows):
                yield pa.RecordBatch.from_arrays([pa.array([found[at:at + rows].tobytes()], pa.binary())], ["block"])

    return vectors.select(F.col(vector_col).cast("array<double>")).mapInArrow(blocks, "block binary")


def summed(blocks: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """The sum of ``measure(rows)``, an array of ``length`` numbers, over all blocks.

    Each task adds up its own blocks; the sums of the tasks are shuffled by position.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in batches:
            for block in batch.column(0):
                total += measure(np.frombuffer(block.as_buffer(), dtype=np.float64).reshape(-1, size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], ["position", "value"])

    found = blocks.mapInArrow(sums, "position long, value double").groupBy("position").agg(F.sum("value").alias("value"))
    out = np.zeros(length)
    for row in found.collect():
        out[row["position"]] = row["value"]
    return out
