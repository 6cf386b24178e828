"""Streams of track rows: validation into clean and quarantine sinks, and the longest tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.durations import parse_duration
from cadenza.plans.validation import validate_tracks
from cadenza.sources.committed import CommittedFolder
from cadenza.streaming.runner import run_available


class TrackValidationStream:
    """Valid rows (with seconds) go to ``clean``, invalid rows (with reason) to ``quarantine``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.folder = CommittedFolder(spark, target)

    def sink(self, batch: DataFrame, epoch: int) -> None:
        if self.folder.is_committed(epoch):
            return
        judged = validate_tracks(batch).cache()
        self.folder.write("clean", judged.filter("valid").select("id", "title", "duration_seconds", "album_id",
                                                                 "batch"), epoch)
        self.folder.write("quarantine", judged.filter(~F.col("valid")).select(
            "id", "title", "duration", "album_id", "batch", "reason"), epoch)
        judged.unpersist()
        self.folder.commit(epoch)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.sink, self.folder.path("_checkpoint"))

    def result(self) -> DataFrame:
        clean = self.folder.read("clean")
        bad = self.folder.read("quarantine")
        parts = []
        if clean is not None:
            parts.append(clean.select("id", "batch", F.lit(True).alias("valid"),
                                      F.lit(None).cast("string").alias("reason"), "duration_seconds"))
        if bad is not None:
            parts.append(bad.select("id", "batch", F.lit(False).alias("valid"), "reason",
                                    F.lit(None).cast("bigint").alias("duration_seconds")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class LongestTrackStream:
    """Keeps the rows at the largest length seen so far.

    Rows at the current maximum are stored in ``top``; each commit marker records the
    maximum and the first commit holding it, so a larger value simply starts a new
    range of commits and the older rows stop counting.  No rows are held in memory.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.folder = CommittedFolder(spark, target)

    def _current(self):
        markers = self.folder.markers()
        if markers is None:
            return None, None
        last = markers.orderBy(F.desc("commit")).first()
        return last["current_max"], last["since"]

    def sink(self, batch: DataFrame, epoch: int) -> None:
        if self.folder.is_committed(epoch):
            return
        timed = batch.select("title", parse_duration("duration").alias("duration_seconds"))
        top = timed.agg(F.max("duration_seconds")).first()[0]
        cur, since = self._current()
        if top is not None and (cur is None or top >= cur):
            self.folder.write("top", timed.filter(F.col("duration_seconds") == F.lit(top)), epoch)
            if cur is None or top > cur:
                cur, since = top, epoch
        self.folder.commit(epoch, current_max=int(cur) if cur is not None else -1,
                           since=int(since) if since is not None else -1)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.sink, self.folder.path("_checkpoint"))

    def result(self) -> DataFrame:
        cur, since = self._current()
        rows = self.folder.read("top", schema=None)
        if rows is None or cur is None or cur < 0:
            return self.spark.createDataFrame([], "title string, duration_seconds bigint")
        markers = self.folder.markers().filter(F.col("commit") >= F.lit(since)).select("commit")
        stored = self.spark.read.parquet(self.folder.path("top")).join(markers, "commit", "left_semi")
        return stored.select("title", "duration_seconds")
