"""Typed reads of the catalogue tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cadenza.specs import ALL_TABLES, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, location: str, spec: TableSpec | None = None) -> DataFrame:
    """Read a table with its declared types; without a spec the file's own schema is used."""
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(location)


def stream_scan(spark: SparkSession, location: str, spec: TableSpec, max_files_per_trigger: int | None = None):
    """Read a Parquet table (one file or a folder of files) as a stream of rows."""
    path = location
    if path.endswith(".parquet"):
        # A file stream source lists a folder or a glob; a one-character class turns
        # a single file name into a glob matching only itself.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class Catalogue:
    """All tables under one root folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, table_path(self.root, name), ALL_TABLES.get(name))

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> list[str]:
        return list(ALL_TABLES)
