"""Tables written so that a filter on either of two columns reads only a few of their files.

Rows are cut into strips by the first column, and each strip into files by the second.  A value of
one column then lies in about the square root of the number of files.  The cuts are quantiles, and
equal values are told apart by a hash, so a value that very many rows share fills several files.
The value ranges of the files are kept beside them; a reader opens only files that can match.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A quantile is off by at most this part of the rows.
ACCURACY = 10_000


def _place(column: str, key: str, salt: int) -> Column:
    """Numbers in the order of a column of whole numbers, NULLs first, with equal values spread over one unit."""
    spread = F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(2 ** 20)) / 2 ** 20
    return F.coalesce(F.col(column).cast("double"), F.lit(-2.0 ** 32)) + spread


def _cuts(place: Column, parts: int) -> Column:
    shares = [k / parts for k in range(1, parts)]
    return F.percentile_approx(place, shares, ACCURACY) if shares else F.array().cast("array<double>")


def _part(place: Column, cuts: list) -> Column:
    """The number of cuts below a place, from plain comparisons: they take far less time a row than a function over an array."""
    return reduce(lambda n, cut: n + (place > cut).cast("int"), cuts, F.lit(0))


def with_file(rows: DataFrame, first: str, second: str, key: str, files: int = 64) -> DataFrame:
    """``rows`` with ``file``, from 1 to ``files``: which file each row belongs to.

    ``first`` and ``second`` are whole numbers or NULL; ``key`` tells rows with equal values apart.
    """
    strips = max(k for k in range(1, math.isqrt(files) + 1) if files % k == 0)
    placed = rows.withColumns({"_first": _place(first, key, 1), "_second": _place(second, key, 2)})
    outer = placed.agg(_cuts(F.col("_first"), strips)).first()[0] or []
    placed = placed.withColumn("_strip", _part(F.col("_first"), [F.lit(cut) for cut in outer]))
    parts = files // strips
    inner = placed.groupBy("_strip").agg(_cuts(F.col("_second"), parts).alias("_inner"))  # a row for each strip
    file = F.col("_strip") * parts + _part(F.col("_second"), [F.col("_inner")[k] for k in range(parts - 1)]) + 1
    return placed.join(F.broadcast(inner), "_strip").select(*rows.columns, file.cast("int").alias("file"))


def write_clustered(rows: DataFrame, path: str, first: str, second: str, key: str, files: int = 64) -> DataFrame:
    """Write the files and their value ranges under ``path``, which must not exist, and return the rows with ``file``."""
    placed = with_file(rows, first, second, key, files)
    placed.repartition(files, "file").sortWithinPartitions("file", second, first).write.partitionBy("file").parquet(f"{path}/rows")
    written = rows.sparkSession.read.schema(placed.schema).parquet(f"{path}/rows")
    bounds = [f(c).alias(f"{kind}_{c}") for c in (first, second) for kind, f in (("least", F.min), ("most", F.max))]
    written.groupBy("file").agg(F.count("*").alias("n_rows"), *bounds).coalesce(1).write.parquet(f"{path}/ranges")
    return written


def read_clustered(spark: SparkSession, path: str, column: str, low: int, high: int) -> DataFrame:
    """The rows whose ``column`` lies from ``low`` to ``high``, read from the files that can hold such values."""
    ranges = spark.read.parquet(f"{path}/ranges")
    files = [r["file"] for r in ranges.where((F.col(f"least_{column}") <= high) & (F.col(f"most_{column}") >= low)).select("file").collect()]
    return spark.read.parquet(f"{path}/rows").where(F.col("file").isin(files) & F.col(column).between(low, high))
