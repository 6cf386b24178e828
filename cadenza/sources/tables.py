"""Typed table sinks: creation, appends by column name, all-or-nothing appends, defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from cadenza.functions.durations import parse_duration
from cadenza.functions.text import as_stored
from cadenza.operators.integrity import (check_foreign_key, check_max_length, check_not_null,
                                         check_primary_key, check_unique, union_all)
from cadenza.session import materialized, path_exists
from cadenza.specs import TableSpec


def table_exists(spark: SparkSession, location: str) -> bool:
    return path_exists(spark, location)


def create_table(spark: SparkSession, spec: TableSpec, location: str, if_not_exists: bool = True) -> bool:
    """Create an empty typed table; returns True when it exists afterwards.

    With ``if_not_exists`` a second call keeps the stored rows; without it a second call
    fails, as ``CREATE TABLE`` does.
    """
    if table_exists(spark, location):
        if if_not_exists:
            return True
        raise FileExistsError(f"table already exists: {location}")
    spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(location)
    return table_exists(spark, location)


def unreadable(batch: DataFrame, spec: TableSpec) -> Column:
    """Names of the given columns whose value in a row can't be read as the declared type."""
    given = set(batch.columns)
    return F.array_compact(F.array(*[
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
        for f in spec.schema.fields if f.name in given]).cast("array<string>"))


def align(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows given for any subset of the columns, matched by name, as the table stores them.

    Absent columns become typed NULLs, and text that is too long only because of trailing spaces is
    cut to its limit.  An unreadable value becomes NULL; :func:`unreadable` tells which ones do.
    """
    given = set(batch.columns)

    def value(name: str, kind: DataType) -> Column:
        if name not in given:
            return F.lit(None).cast(kind)
        typed = F.col(name).try_cast(kind)
        return as_stored(typed, spec.max_lengths[name]) if name in spec.max_lengths else typed

    return batch.select(*[value(f.name, f.dataType).alias(f.name) for f in spec.schema.fields])


def fill_defaults(batch: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Give absent columns their default; a column present with NULL keeps its NULL."""
    return batch.withColumns({c: v for c, v in defaults.items() if c not in batch.columns})


def load_time_defaults(columns=("created_at", "updated_at"), at: dt.datetime | None = None) -> dict[str, Column]:
    """One load time, fixed on the driver, for every timestamp default of a load."""
    stamp = F.lit(at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    return {c: stamp for c in columns}


def bulk_append(batch: DataFrame, spec: TableSpec, location: str) -> None:
    """Append rows (any column subset, any column order) to a typed table.

    A value that can't be read as its column's type stops the append with an error.
    """
    bad = unreadable(batch, spec)
    message = F.concat(F.lit(f"{spec.name}: unreadable "), F.array_join(bad, ", "))
    align(batch.filter(F.when(F.size(bad) > 0, F.raise_error(message).cast("boolean")).otherwise(True)), spec).write.mode(
        "append").parquet(location)


def violations(batch: DataFrame, spec: TableSpec, existing: DataFrame | None = None,
               parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every broken rule of a batch against a stored table: ``rule, detail``."""
    parts = []
    if spec.required:
        parts.append(check_not_null(batch, spec.required).select(F.lit("not_null").alias("rule"),
                                                                   F.col("column_name").alias("detail")))
    if spec.max_lengths:
        parts.append(check_max_length(batch, spec.max_lengths).select(F.lit("max_length").alias("rule"),
                                                                        F.col("column_name").alias("detail")))
    pk = list(spec.primary_key)
    parts.append(check_primary_key(batch.select(*pk), pk, None if existing is None else existing.select(*pk))
                 .select(F.lit("primary_key").alias("rule"), F.col("violation").alias("detail")))
    if spec.unique:
        key = list(spec.unique)
        parts.append(check_unique(batch, key, existing=None if existing is None else existing.select(*key))
                     .select(F.lit("unique").alias("rule"), F.lit(",".join(key)).alias("detail")))
    for fk in spec.foreign_keys:
        if fk.parent not in (parents or {}):
            raise ValueError(f"{fk.column} refers to {fk.parent}, which is not among the parents")
        parts.append(check_foreign_key(batch, fk.column, parents[fk.parent], fk.parent_column)
                     .select(F.lit("foreign_key").alias("rule"), F.lit(fk.column).alias("detail")))
    if spec.duration_column:
        column = spec.duration_column
        unreadable = F.col(column).isNotNull() & parse_duration(column).isNull()
        parts.append(batch.filter(unreadable).limit(1)
                     .select(F.lit("duration").alias("rule"), F.lit(column).alias("detail")))
    return union_all(parts)


def atomic_append(batch: DataFrame, spec: TableSpec, location: str,
                  parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Append the whole batch, or nothing if any row breaks a rule; returns the violations.

    The batch is written to a staging table first, so the rows that were checked are
    exactly the rows appended even if the source would give different rows when read
    again.  This is atomic for rule failures with one writer; it is not a transaction.
    A value that can't be read as its column's type breaks the rule ``type``.
    """
    marked = batch.withColumn("_unreadable", unreadable(batch, spec))
    with_marks = replace(spec, schema=StructType([*spec.schema.fields, StructField("_unreadable", ArrayType(StringType()))]))
    stage = materialized(align(marked, with_marks), "append-stage")
    staged = stage.select(*spec.columns)
    existing = staged.sparkSession.read.parquet(location) if table_exists(staged.sparkSession, location) else None
    types = stage.select(F.lit("type").alias("rule"), F.explode("_unreadable").alias("detail")).distinct()
    found = materialized(types.unionByName(violations(staged, spec, existing, parents)), "append-violations")
    if found.isEmpty():
        staged.write.mode("append").parquet(location)
    return found


def resolve_keys(batch: DataFrame, name_col: str, parent: DataFrame, natural_key: str, id_col: str = "id",
                 out_col: str = "resolved_id") -> DataFrame:
    """Turn names into ids: NULL when nothing matches, flagged when several ids share the name.

    Adds ``out_col`` and ``candidates`` (distinct ids carrying the name).
    """
    names = (parent.filter(F.col(natural_key).isNotNull()).groupBy(F.col(natural_key).alias("_name"))
             .agg(F.countDistinct(id_col).alias("candidates"), F.min(id_col).alias("_id")))
    joined = batch.join(names, batch[name_col] == names["_name"], "left")
    return (joined.withColumn("candidates", F.coalesce("candidates", F.lit(0)))
            .withColumn(out_col, F.when(F.col("candidates") == 1, F.col("_id"))).drop("_name", "_id"))
