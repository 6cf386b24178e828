"""Audits of stored catalogue rows against the declared rules.

Each audit reports offending rows (or key groups) across all tables at once, as a union
of per-table checks from :mod:`cadenza.operators.integrity`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.durations import duration_seconds_sql, parse_duration
from cadenza.functions.text import email_key
from cadenza.operators.integrity import (check_foreign_key, check_max_length, check_not_null,
                                         check_primary_key, check_unique, late_references, union_all)
from cadenza.specs import CATALOGUE, CONTACTS, ENTITY_TABLES

SECS = duration_seconds_sql("duration")

# (child table, reference column, parent table) for every declared foreign key.
REFERENCES = [(name, fk.column, fk.parent) for name, spec in CATALOGUE.items() for fk in spec.foreign_keys]


def audit_required_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row and required column that is NULL."""
    parts = []
    for name, spec in CATALOGUE.items():
        df = tables[name]
        found = check_not_null(df.select(F.col(spec.first_column).alias("first_value"), "batch",
                                         *spec.required), spec.required, keep=["first_value", "batch"])
        parts.append(found.select(F.lit(name).alias("table_name"), "column_name", "first_value", "batch"))
    return union_all(parts)


def audit_text_lengths(tables: dict[str, DataFrame], contacts: DataFrame) -> DataFrame:
    """One row per stored value longer than its column limit (trailing spaces forgiven)."""
    parts = []
    for name, spec in list(CATALOGUE.items()) + [("contacts", CONTACTS)]:
        if not spec.max_lengths:
            continue
        df = contacts if name == "contacts" else tables[name]
        found = check_max_length(df.select(F.col(spec.first_column).alias("first_value"), *spec.max_lengths),
                                 spec.max_lengths, keep=["first_value"])
        parts.append(found.select(F.lit(name).alias("table_name"), "column_name", "first_value", "length"))
    return union_all(parts)


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key groups per table that hold a NULL part or more than one stored row."""
    parts = []
    for name, spec in CATALOGUE.items():
        pk = list(spec.primary_key)
        found = check_primary_key(tables[name], pk)
        key_2 = F.col(pk[1]) if len(pk) > 1 else F.lit(None).cast("bigint")
        parts.append(found.select(F.lit(name).alias("table_name"), F.col(pk[0]).alias("key_1"),
                                  key_2.alias("key_2"), "occurrences", "violation"))
    return union_all(parts)


def audit_unique_keys(tables: dict[str, DataFrame], contacts: DataFrame) -> DataFrame:
    """Natural keys held by two or more stored rows (keys with a NULL part ignored)."""
    parts = []
    for name in ("albums", "compilations", "tracks"):
        spec = CATALOGUE[name]
        text, number = spec.unique
        found = check_unique(tables[name], [text, number], id_col="id")
        parts.append(found.select(F.lit(name).alias("table_name"), F.col(text).alias("key_text"),
                                  F.col(number).cast("bigint").alias("key_number"), "occurrences",
                                  "distinct_ids"))
    found = check_unique(contacts, ["email"], id_col="seq")
    parts.append(found.select(F.lit("contacts").alias("table_name"), F.col("email").alias("key_text"),
                              F.lit(None).cast("bigint").alias("key_number"), "occurrences", "distinct_ids"))
    return union_all(parts)


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent id in any batch."""
    parts = []
    for child, col, parent in REFERENCES:
        first = CATALOGUE[child].first_column
        found = check_foreign_key(tables[child], col, tables[parent])
        parts.append(found.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                  F.col(first).alias("first_value"), F.col(col).alias("ref_value"), "batch"))
    return union_all(parts)


def audit_late_references(tables: dict[str, DataFrame]) -> DataFrame:
    """References whose parent exists but arrives only in the child's batch or later."""
    parts = []
    for child, col, parent in REFERENCES:
        found = late_references(tables[child].select(col, "batch"), col, tables[parent])
        parts.append(found.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "batch",
                                  F.col(col).alias("ref_value"), "first_parent_batch"))
    return union_all(parts)


def audit_durations(tracks: DataFrame) -> DataFrame:
    """Tracks whose duration is missing ('null') or unreadable as H:MM:SS ('malformed')."""
    bad = tracks.filter(parse_duration("duration").isNull())
    return bad.select("id", "batch", "duration", F.when(F.col("duration").isNull(), F.lit("null"))
                      .otherwise(F.lit("malformed")).alias("reason"))


def ambiguous_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Names and titles carried by two or more distinct ids, per table."""
    parts = []
    for name in ENTITY_TABLES:
        col = "name" if "name" in CATALOGUE[name].columns else "title"
        found = check_unique(tables[name].filter(F.col(col).isNotNull()), [col], id_col="id")
        parts.append(found.filter(F.col("distinct_ids") >= 2).select(
            F.lit(name).alias("table_name"), F.col(col).alias("name"), "distinct_ids", "occurrences"))
    return union_all(parts)


def contacts_email_case_conflicts(contacts: DataFrame) -> DataFrame:
    """Address keys (no case, no surrounding white space) spelled in two or more ways."""
    per = (contacts.filter(F.col("email").isNotNull()).select(email_key("email").alias("email_key"), "email")
           .groupBy("email_key", "email").agg(F.count(F.lit(1)).alias("_n")))
    return (per.groupBy("email_key").agg(F.count(F.lit(1)).alias("variants"),
                                         F.sum("_n").cast("bigint").alias("rows"))
            .filter(F.col("variants") >= 2))


def _required_sql() -> str:
    parts = []
    for name, spec in CATALOGUE.items():
        for col in spec.required:
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, {spec.first_column} AS first_value, "
                         f"batch FROM {name} WHERE {col} IS NULL")
    return "\nUNION ALL\n".join(parts)


AUDIT_REQUIRED_VALUES_SQL = _required_sql()


def _lengths_sql() -> str:
    parts = []
    for name, spec in list(CATALOGUE.items()) + [("contacts", CONTACTS)]:
        for col, limit in spec.max_lengths.items():
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, {spec.first_column} AS first_value, "
                         f"length(rtrim({col}, ' '))::INTEGER AS length FROM {name} "
                         f"WHERE length(rtrim({col}, ' ')) > {limit}")
    return "\nUNION ALL\n".join(parts)


AUDIT_TEXT_LENGTHS_SQL = _lengths_sql()


def _pk_sql() -> str:
    parts = []
    for name, spec in CATALOGUE.items():
        pk = list(spec.primary_key)
        k2 = pk[1] if len(pk) > 1 else "NULL::BIGINT"
        nul = " OR ".join(f"{c} IS NULL" for c in pk)
        parts.append(f"SELECT '{name}' AS table_name, {pk[0]} AS key_1, {k2} AS key_2, count(*) AS occurrences, "
                     f"CASE WHEN {nul} THEN 'null' ELSE 'repeated' END AS violation FROM {name} "
                     f"GROUP BY {', '.join(pk)} HAVING ({nul}) OR count(*) > 1")
    return "\nUNION ALL\n".join(parts)


AUDIT_PRIMARY_KEYS_SQL = _pk_sql()

AUDIT_UNIQUE_KEYS_SQL = """
SELECT 'albums' AS table_name, title AS key_text, release_year::BIGINT AS key_number, count(*) AS occurrences,
       count(DISTINCT id) AS distinct_ids
FROM albums WHERE title IS NOT NULL AND release_year IS NOT NULL GROUP BY title, release_year HAVING count(*) > 1
UNION ALL
SELECT 'compilations', title, release_year::BIGINT, count(*), count(DISTINCT id)
FROM compilations WHERE title IS NOT NULL AND release_year IS NOT NULL GROUP BY title, release_year HAVING count(*) > 1
UNION ALL
SELECT 'tracks', title, album_id, count(*), count(DISTINCT id)
FROM tracks WHERE title IS NOT NULL AND album_id IS NOT NULL GROUP BY title, album_id HAVING count(*) > 1
UNION ALL
SELECT 'contacts', email, NULL::BIGINT, count(*), count(DISTINCT seq)
FROM contacts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""


def _fk_sql() -> str:
    parts = []
    for child, col, parent in REFERENCES:
        first = CATALOGUE[child].first_column
        parts.append(f"SELECT '{child}' AS table_name, '{col}' AS column_name, {first} AS first_value, "
                     f"{col} AS ref_value, batch FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.id = c.{col})")
    return "\nUNION ALL\n".join(parts)


AUDIT_FOREIGN_KEYS_SQL = _fk_sql()


def _late_sql() -> str:
    parts = []
    for child, col, parent in REFERENCES:
        parts.append(f"SELECT '{child}' AS table_name, '{col}' AS column_name, c.batch, c.{col} AS ref_value, "
                     f"p.fb AS first_parent_batch FROM {child} c JOIN (SELECT id, min(batch) AS fb FROM {parent} "
                     f"GROUP BY id) p ON p.id = c.{col} WHERE p.fb >= c.batch")
    return "\nUNION ALL\n".join(parts)


AUDIT_LATE_REFERENCES_SQL = _late_sql()

AUDIT_DURATIONS_SQL = f"""
SELECT id, batch, duration, CASE WHEN duration IS NULL THEN 'null' ELSE 'malformed' END AS reason
FROM tracks WHERE {SECS} IS NULL
"""


def _ambiguous_sql() -> str:
    parts = []
    for name in ENTITY_TABLES:
        col = "name" if "name" in CATALOGUE[name].columns else "title"
        parts.append(f"SELECT '{name}' AS table_name, {col} AS name, count(DISTINCT id) AS distinct_ids, "
                     f"count(*) AS occurrences FROM {name} WHERE {col} IS NOT NULL GROUP BY {col} "
                     f"HAVING count(DISTINCT id) >= 2")
    return "\nUNION ALL\n".join(parts)


AMBIGUOUS_NAMES_SQL = _ambiguous_sql()

CONTACTS_EMAIL_CASE_CONFLICTS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, count(DISTINCT email) AS variants,
       count(*) AS rows
FROM contacts WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2
"""
