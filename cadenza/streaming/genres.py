"""A running count of artist links per genre name as links stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.sources.committed import CommittedFolder
from cadenza.streaming.runner import run_available


class GenreCountStream:
    """Stream-static join to genre names, then a stateful count per name.

    The aggregation state lives in the Spark checkpoint; each micro-batch emits the names
    whose counts changed (update mode) and the sink stores them under the micro-batch id.
    The current count of a name is its row from the latest commit.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.folder = CommittedFolder(spark, target)

    def sink(self, batch: DataFrame, epoch: int) -> None:
        if self.folder.is_committed(epoch):
            return
        self.folder.write("updates", batch.select("genre", "artists_count"), epoch)
        self.folder.commit(epoch)

    def run(self, links: DataFrame, genres: DataFrame) -> None:
        names = genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")).distinct()
        counts = (links.filter(F.col("artist_id").isNotNull()).join(names, "genre_id")
                  .groupBy("genre").agg(F.count(F.lit(1)).alias("artists_count")))
        run_available(counts, self.sink, self.folder.path("_checkpoint"), output_mode="update")

    def result(self, genres: DataFrame) -> DataFrame:
        names = genres.select(F.col("name").alias("genre")).distinct()
        last = self.folder.last_commit()
        if last is None:
            return names.withColumn("artists_count", F.lit(0).cast("bigint"))
        committed = self.spark.read.parquet(self.folder.path("updates")).filter(F.col("commit") <= last)
        latest = Window.partitionBy("genre").orderBy(F.desc("commit"))
        current = (committed.withColumn("_r", F.row_number().over(latest)).filter("_r = 1")
                   .select("genre", "artists_count"))
        return (names.join(current, "genre", "left")
                .select("genre", F.coalesce("artists_count", F.lit(0)).cast("bigint").alias("artists_count")))
