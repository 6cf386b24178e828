"""Append-only tables whose writes become visible only when committed.

Every write goes to ``<root>/<part>/commit=<n>`` and a one-row marker
``<root>/_commits/commit=<n>`` is written last.  Readers see committed folders only, so a
write interrupted half way is invisible and is simply overwritten when commit ``n`` is
retried.  Streaming jobs use the micro-batch id as ``n``, which makes a replayed
micro-batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import path_exists


class CommittedFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def markers(self) -> DataFrame | None:
        path = self.path("_commits")
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def last_commit(self) -> int | None:
        """The highest committed number.  Commits are made in ascending order."""
        return self.marker_value("commit")

    def is_committed(self, commit: int) -> bool:
        last = self.last_commit()
        return last is not None and commit <= last

    def marker_value(self, column: str, agg=F.max):
        m = self.markers()
        if m is None:
            return None
        return m.agg(agg(column)).first()[0]

    def read(self, part: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Committed rows of one part, or an empty frame of ``schema`` when nothing is stored."""
        last = self.last_commit()
        if last is not None and path_exists(self.spark, self.path(part)):
            return self.spark.read.parquet(self.path(part)).filter(F.col("commit") <= last).drop("commit")
        if schema is None:
            return None
        return self.spark.createDataFrame([], schema)

    def write(self, part: str, df: DataFrame, commit: int) -> None:
        df.write.mode("overwrite").parquet(self.path(part, f"commit={commit}"))

    def commit(self, commit: int, **values) -> None:
        cols = ", ".join(f"{k} {_ddl(v)}" for k, v in values.items())
        schema = f"commit_value bigint{', ' + cols if cols else ''}"
        row = (int(commit), *values.values())
        (self.spark.createDataFrame([row], schema).withColumnRenamed("commit_value", "marker_commit")
         .write.mode("overwrite").parquet(self.path("_commits", f"commit={commit}")))


def _ddl(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    return "string"
