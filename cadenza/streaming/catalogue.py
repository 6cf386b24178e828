"""The ordered catalogue load as a stream.

The eight tables arrive as one stream of wide rows (``table_name`` plus the union of all
columns).  Files of different tables arrive side by side, so a micro-batch says nothing about
which load batches are complete.  Micro-batches therefore only store their rows; once all
available input is stored, the batches after the last committed one are decided in order by
:class:`cadenza.plans.loading.CatalogueLoader`, which numbers its own commits.  Outcomes never
depend on how the stream was cut or restarted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.plans.loading import CatalogueLoader
from cadenza.session import path_exists
from cadenza.sources.catalogue import stream_scan, table_path
from cadenza.specs import CATALOGUE
from cadenza.streaming.runner import run_available


def wide_schema() -> T.StructType:
    fields = {"table_name": T.StringType()}
    for spec in CATALOGUE.values():
        for f in spec.schema.fields:
            fields.setdefault(f.name, f.dataType)
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


WIDE = wide_schema()


def to_wide(name: str, df: DataFrame) -> DataFrame:
    cols = set(df.columns)
    return df.select(*[F.lit(name).alias("table_name") if f.name == "table_name"
                       else (F.col(f.name) if f.name in cols else F.lit(None).cast(f.dataType).alias(f.name))
                       for f in WIDE.fields])


def split_wide(rows: DataFrame) -> dict[str, DataFrame]:
    return {name: rows.filter(F.col("table_name") == F.lit(name)).select(*spec.columns)
            for name, spec in CATALOGUE.items()}


def catalogue_stream(spark: SparkSession, root: str) -> DataFrame:
    """The eight tables under ``root`` read as streams and unioned into wide rows."""
    parts = [to_wide(name, stream_scan(spark, table_path(root, name), spec)) for name, spec in CATALOGUE.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


class CatalogueStream:
    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.loader = CatalogueLoader(spark, target)
        self.arrived = self.loader._path("_arrived")

    def sink(self, batch: DataFrame, epoch: int) -> None:
        """Store a micro-batch; a repeated one replaces itself."""
        batch.write.mode("overwrite").parquet(f"{self.arrived}/epoch={epoch}")

    def commit(self, input_complete: bool) -> None:
        """Decide and store every complete batch after the last committed one.

        If rows of a committed batch arrived since, the commits from that batch on are replaced.
        """
        if not path_exists(self.spark, self.arrived):
            return
        rows = self.spark.read.parquet(self.arrived).select(*WIDE.names)
        if not input_complete:
            rows = rows.filter(F.col("batch") < F.lit(rows.agg(F.max("batch")).first()[0]))
        self.loader.run(split_wide(rows))

    def run(self, stream: DataFrame, input_complete: bool = True) -> None:
        """Process all available rows.

        With ``input_complete=False`` the last batch is held back, as more of its rows may arrive.
        """
        run_available(stream, self.sink, self.loader._path("_checkpoint"))
        self.commit(input_complete)

    def result(self) -> DataFrame:
        return self.loader.outcomes()
