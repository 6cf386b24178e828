"""Streams of contact sign-ups: continuous ingest and hourly counts without late rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ids import running_max_before
from cadenza.plans.contacts import ClientIngest
from cadenza.sources.committed import CommittedFolder
from cadenza.streaming.runner import run_available


class ContactIngestStream:
    """Each micro-batch is ingested against the clients committed before it."""

    def __init__(self, spark: SparkSession, target: str, loaded_at: dt.datetime | None = None):
        self.ingest = ClientIngest(spark, target)
        self.loaded_at = loaded_at

    def sink(self, batch: DataFrame, epoch: int) -> None:
        self.ingest.commit(batch, commit=epoch, loaded_at=self.loaded_at)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.sink, self.ingest.folder.path("_checkpoint"))

    def result(self) -> DataFrame:
        return self.ingest.outcomes().select("seq", "id", "accepted", "reason")


class HourlyContactStream:
    """Sign-ups per UTC hour, dropping rows more than ``lateness`` behind the running maximum.

    A row is late when its ``submitted_at`` is more than ``lateness`` earlier than the
    largest ``submitted_at`` among rows with smaller ``seq``.  That running maximum is
    exact: within a micro-batch it comes from :func:`running_max_before` (ordered ranges,
    no one-task window) seeded with the maximum carried in the previous commit marker.
    Hour counts are stored per micro-batch; an hour is emitted to ``final`` in the
    micro-batch where it can no longer change (its end is at or before the running
    maximum minus ``lateness``), and :meth:`flush` emits the rest when input ends.
    """

    def __init__(self, spark: SparkSession, target: str, lateness_seconds: int = 7200):
        self.spark = spark
        self.folder = CommittedFolder(spark, target)
        self.lateness = lateness_seconds

    def _carry(self):
        markers = self.folder.markers()
        if markers is None:
            return None
        return markers.orderBy(F.desc("commit")).first()["max_micros"]

    def _watermark(self, max_micros):
        return None if max_micros is None else max_micros - self.lateness * 1_000_000

    def sink(self, batch: DataFrame, epoch: int) -> None:
        epoch = 2 * epoch  # the odd numbers are for the ends of input
        if self.folder.is_committed(epoch):
            return
        carry = self._carry()
        micros = batch.withColumn("_us", F.unix_micros("submitted_at"))
        init = None if carry is None or carry < 0 else F.lit(carry)
        judged = running_max_before(micros, "seq", "_us", "_prior", initial=init)
        late = F.coalesce(F.col("_us") < F.col("_prior") - F.lit(self.lateness * 1_000_000), F.lit(False))
        judged = judged.withColumn("_late", late).cache()
        hours = (judged.filter(~F.col("_late")).groupBy(F.window("submitted_at", "1 hour").start.alias("window_start"))
                 .agg(F.count(F.lit(1)).alias("contacts")))
        self.folder.write("hours", hours, epoch)
        self.folder.write("late", judged.filter(F.col("_late")).drop("_us", "_prior", "_late"), epoch)
        top = judged.agg(F.max("_us")).first()[0]
        judged.unpersist()
        new_max = max(v for v in (carry, top, -1) if v is not None)
        self._emit(epoch, self._watermark(carry if carry is not None and carry >= 0 else None),
                   self._watermark(new_max if new_max >= 0 else None), extra_hours=hours)
        self.folder.commit(epoch, max_micros=int(new_max), flushed=False)

    def _emit(self, epoch, old_mark, new_mark, extra_hours=None, everything=False) -> None:
        stored = self.folder.read("hours")
        totals = stored if extra_hours is None else (
            extra_hours if stored is None else stored.unionByName(extra_hours))
        if totals is None:
            return
        totals = totals.groupBy("window_start").agg(F.sum("contacts").cast("bigint").alias("contacts"))
        end_us = F.unix_micros(F.col("window_start")) + F.lit(3600 * 1_000_000)
        if everything:
            done = totals if old_mark is None else totals.filter(end_us > F.lit(old_mark))
        elif new_mark is None:
            return
        else:
            done = totals.filter(end_us <= F.lit(new_mark))
            if old_mark is not None:
                done = done.filter(end_us > F.lit(old_mark))
        self.folder.write("final", done, epoch)

    def flush(self) -> None:
        """Emit every hour not yet emitted; called once the input has ended."""
        last = self.folder.last_commit()
        if last is None or last % 2:
            return
        carry = self._carry()
        epoch = last + 1
        self._emit(epoch, self._watermark(carry if carry is not None and carry >= 0 else None), None,
                   everything=True)
        self.folder.commit(epoch, max_micros=int(carry if carry is not None else -1), flushed=True)

    def run(self, stream: DataFrame, input_complete: bool = True) -> None:
        """Process all available rows; with ``input_complete`` every remaining hour is emitted."""
        run_available(stream, self.sink, self.folder.path("_checkpoint"))
        if input_complete:
            self.flush()

    def emitted(self) -> DataFrame | None:
        """Hours emitted so far, each once, when they could no longer change."""
        return self.folder.read("final")

    def result(self) -> DataFrame:
        """Current count per hour over all committed micro-batches."""
        hours = self.folder.read("hours")
        if hours is None:
            return self.spark.createDataFrame([], "window_start timestamp, contacts bigint")
        return hours.groupBy("window_start").agg(F.sum("contacts").cast("bigint").alias("contacts"))


# Hourly counts of rows that are not late, in DuckDB SQL over ``contacts``.
CONTACTS_PER_HOUR_SQL = """
WITH o AS (SELECT seq, submitted_at,
                  max(submitted_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
           FROM contacts)
SELECT time_bucket(INTERVAL 1 HOUR, submitted_at::TIMESTAMP) AS window_start, count(*) AS contacts
FROM o WHERE prior IS NULL OR submitted_at >= prior - INTERVAL 2 HOUR
GROUP BY 1
"""
