"""Contact sign-ups loaded into the clients table one row at a time, in bulk.

Rows are judged in ``seq`` order and each succeeds or fails alone, checks in this order:

1. ``not_null``   - first_name or last_name is NULL (an empty string passes)
2. ``max_length`` - first/last name over 50, email over 100, phone over 20 characters
   after trailing spaces are dropped
3. ``unique``     - a non-NULL email exactly equal to an earlier accepted row's email

A rejected row claims nothing, so among rows passing 1-2 the first per email wins.  That
is a grouped minimum of ``seq`` per email joined back - never a window over one email,
which would put a heavily repeated address in one task.  Accepted rows get consecutive
ids in ``seq`` order from :func:`cadenza.functions.ids.assign_ids`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.ids import assign_ids
from cadenza.functions.text import as_stored, cut_to_limit, over_limit
from cadenza.session import materialized
from cadenza.sources.committed import CommittedFolder
from cadenza.specs import CLIENT_LIMITS, CLIENTS, CONTACTS

OUTCOME_COLUMNS = ["seq", "id", "accepted", "reason", "created_at", "updated_at"]


def load_time() -> dt.datetime:
    """One timestamp for a whole load, fixed on the driver so recomputation cannot change it."""
    return dt.datetime.now(dt.timezone.utc)


def judge_contacts(contacts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Adds ``reason`` (NULL when accepted) to every contact row."""
    missing = F.col("first_name").isNull() | F.col("last_name").isNull()
    too_long = reduce(lambda a, b: a | b, [over_limit(c, n) for c, n in CLIENT_LIMITS.items()])
    judged = contacts.withColumn(
        "_local", F.when(missing, F.lit("not_null")).when(too_long, F.lit("max_length")))
    judged = judged.withColumn("_email", as_stored("email", CLIENT_LIMITS["email"]))
    addressed = judged.filter(F.col("_email").isNotNull())
    first = addressed.filter(F.col("_local").isNull()).groupBy("_email").agg(F.min("seq").alias("_first"))
    if existing is not None:
        taken = existing.filter(F.col("email").isNotNull()).select(F.col("email").alias("_email")).distinct()
        first = first.join(taken, "_email", "left_anti")
    repeated = F.when(F.col("_first").isNull() | (F.col("seq") != F.col("_first")), F.lit("unique"))
    addressed = addressed.join(first, "_email", "left").withColumn("reason", F.coalesce("_local", repeated))
    # rows without an e-mail conflict with none, and stay out of the join so that no task gets them all
    others = judged.filter(F.col("_email").isNull()).withColumn("reason", F.col("_local"))
    return addressed.drop("_first").unionByName(others).drop("_local", "_email")


def ingest_clients(contacts: DataFrame, existing: DataFrame | None = None, loaded_at: dt.datetime | None = None,
                   ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Returns ``(outcomes, clients)`` for a batch of sign-ups against stored clients.

    ``outcomes``: seq, id, accepted, reason, created_at, updated_at (one per contact).
    ``clients``: the accepted rows as the clients table stores them.
    """
    stamp = F.lit(loaded_at or load_time()).cast("timestamp")
    judged = judge_contacts(contacts, existing)
    next_id = F.lit(1)
    if existing is not None:
        next_id = F.coalesce(existing.agg(F.max("id") + 1).scalar(), F.lit(1))
    accepted = assign_ids(judged.filter(F.col("reason").isNull()), "seq", start=next_id, ranges=ranges)
    clients = accepted.select(
        "id", *[cut_to_limit(c, CLIENT_LIMITS[c]).alias(c) for c in ("first_name", "last_name", "email", "phone")],
        stamp.alias("created_at"), stamp.alias("updated_at"), "seq")
    ids = clients.select("seq", "id", "created_at", "updated_at")
    outcomes = (judged.select("seq", "reason").join(ids, "seq", "left")
                .select("seq", "id", F.col("reason").isNull().alias("accepted"), "reason",
                        "created_at", "updated_at"))
    return outcomes, clients


def clients_with_phones(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(clients, rejected)``, where a repeated sign-up adds its phone to the client it repeats.

    ``clients``: id, first_name, last_name, email, phones (different ones by first arrival) and
    signups; ids, names and e-mails are those of :func:`ingest_clients`.  ``rejected``: the
    sign-ups that break a rule of their own, with the ``reason``.
    """
    outcomes, clients = ingest_clients(contacts)
    clients = materialized(clients, "clients")
    judged = outcomes.select("seq", "reason")
    rejected = contacts.join(judged.filter(F.col("reason").isin("not_null", "max_length")), "seq")
    valid = contacts.filter(F.col("email").isNotNull()).join(
        judged.filter(F.col("reason").isNull() | (F.col("reason") == "unique")), "seq")
    # one row per e-mail and phone first, so that a much repeated address is reduced before it is gathered
    per_phone = (valid.groupBy(cut_to_limit("email", CLIENT_LIMITS["email"]).alias("email"),
                               cut_to_limit("phone", CLIENT_LIMITS["phone"]).alias("phone"))
                 .agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("n")))
    given = F.array_sort(F.collect_list(F.when(F.col("phone").isNotNull(), F.struct("seq", "phone"))))
    per_email = per_phone.groupBy("email").agg(given.alias("given"), F.sum("n").alias("signups"))
    named = ["id", "first_name", "last_name", "email"]
    addressed = (clients.filter(F.col("email").isNotNull()).join(per_email, "email")
                 .select(*named, F.col("given.phone").alias("phones"), "signups"))
    others = clients.filter(F.col("email").isNull()).select(
        *named, F.array_compact(F.array("phone")).alias("phones"), F.lit(1).cast("bigint").alias("signups"))
    return addressed.unionByName(others), rejected


class ClientIngest:
    """Committed ingest into ``<target>``: ``clients``, ``rejected``, ``outcomes`` and ``late`` parts.

    Contacts are taken in ``seq`` order.  One that arrives after a later one was committed can't be
    judged as if it had come in time, so it is kept aside as late.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.folder = CommittedFolder(spark, target)

    def clients(self) -> DataFrame:
        schema = T.StructType(CLIENTS.schema.fields + [T.StructField("seq", T.LongType())])
        return self.folder.read("clients", schema).select(*CLIENTS.columns)

    def outcomes(self) -> DataFrame | None:
        return self.folder.read("outcomes")

    def rejected(self) -> DataFrame | None:
        return self.folder.read("rejected")

    def late(self) -> DataFrame:
        """Contacts that arrived after later ones had been committed."""
        return self.folder.read("late", CONTACTS.schema)

    def last_seq(self):
        return self.folder.marker_value("last_seq")

    def commit(self, contacts: DataFrame, commit: int | None = None, loaded_at=None) -> None:
        """Judge and store one batch of contacts.

        Rows at or below the committed ``seq`` are skipped if they were judged before, and late if not.
        """
        done = self.folder.last_commit()
        if commit is not None and self.folder.is_committed(commit):
            return
        commit = commit if commit is not None else (0 if done is None else done + 1)
        last = self.last_seq()
        todo = contacts if last is None else contacts.filter(F.col("seq") > F.lit(last))
        existing = None if done is None else self.folder.read("clients")
        if last is not None:
            judged = self.folder.read("outcomes").select("seq")
            late = contacts.filter(F.col("seq") <= F.lit(last)).join(judged, "seq", "left_anti")
            self.folder.write("late", late.select(*CONTACTS.columns), commit)
        outcomes, clients = ingest_clients(todo, existing, loaded_at)
        clients = clients.cache()
        self.folder.write("clients", clients, commit)
        self.folder.write("outcomes", outcomes, commit)
        rejected = todo.join(outcomes.filter(~F.col("accepted")).select("seq", "reason"), "seq")
        self.folder.write("rejected", rejected, commit)
        clients.unpersist()
        top = todo.agg(F.max("seq")).first()[0]
        self.folder.commit(commit, last_seq=int(top if top is not None else (last if last is not None else -1)))

    def run(self, contacts: DataFrame) -> DataFrame:
        self.commit(contacts)
        return self.outcomes()


# The per-row outcome (without load times) stated in DuckDB SQL over ``contacts``.
INGEST_OUTCOME_SQL = """
WITH j AS (
  SELECT seq, CASE WHEN length(rtrim(email, ' ')) > 100 THEN email ELSE left(email, 100) END AS email,
         CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'not_null'
              WHEN length(rtrim(first_name, ' ')) > 50 OR length(rtrim(last_name, ' ')) > 50
                OR length(rtrim(email, ' ')) > 100 OR length(rtrim(phone, ' ')) > 20 THEN 'max_length' END AS local
  FROM contacts),
f AS (SELECT email, min(seq) AS first_seq FROM j WHERE local IS NULL AND email IS NOT NULL GROUP BY email),
r AS (SELECT j.seq, coalesce(j.local, CASE WHEN j.email IS NOT NULL AND j.seq <> f.first_seq THEN 'unique' END) AS reason
      FROM j LEFT JOIN f USING (email))
SELECT seq, CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS id,
       reason IS NULL AS accepted, reason
FROM r
"""
