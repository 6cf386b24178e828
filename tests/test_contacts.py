"""Contact ingest: per-row outcomes, ids without gaps and resumable commits."""

import datetime as dt

from pyspark.sql import functions as F

from cadenza.plans.contacts import INGEST_OUTCOME_SQL, ClientIngest, clients_with_phones, ingest_clients
from cadenza.sources.catalogue import Catalogue
from cadenza.specs import CONTACTS
from tests.compare import assert_same_rows, data_dir, duck_rows

STAMP = dt.datetime(2026, 6, 1, 12, 0, 0)


def _contacts(spark, rows):
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i + 1, *r, ts) for i, r in enumerate(rows)], CONTACTS.schema)


def test_edge_rows(spark):
    # Invented sign-ups: a repeated address, a missing name, a NULL address, a case variant
    # and an over-long phone number.
    rows = [("Ada", "One", "a@example.com", "555-0100"), ("Bo", "Two", "a@example.com", None),
            ("Cy", None, "c@example.com", None), ("Di", "Four", "c@example.com", None),
            ("Ed", "Five", None, None), ("Flo", "Six", None, None), ("Gus", "Seven", "A@example.com", None),
            ("Hal", "Eight", "h@example.com", "1" * 21), ("Ivy", "Nine" + " " * 60, "i@example.com", None)]
    outcomes, clients = ingest_clients(_contacts(spark, rows), loaded_at=STAMP)
    got = {r["seq"]: (r["id"], r["reason"]) for r in outcomes.collect()}
    assert got == {1: (1, None), 2: (None, "unique"), 3: (None, "not_null"), 4: (2, None), 5: (3, None),
                   6: (4, None), 7: (5, None), 8: (None, "max_length"), 9: (6, None)}
    stored = {r["id"]: r for r in clients.collect()}
    assert stored[6]["last_name"] == "Nine" + " " * 46
    assert {r["created_at"] for r in stored.values()} == {STAMP}


def test_outcomes_match_sql(spark):
    root = data_dir("sf0.01")
    outcomes, _ = ingest_clients(Catalogue(spark, root).contacts, loaded_at=STAMP)
    assert_same_rows(outcomes.select("seq", "id", "accepted", "reason"), duck_rows(root, INGEST_OUTCOME_SQL))


def test_ids_do_not_depend_on_ranges(spark):
    contacts = Catalogue(spark, data_dir("sf0.001")).contacts
    a, _ = ingest_clients(contacts, loaded_at=STAMP, ranges=1)
    b, _ = ingest_clients(contacts.repartition(7), loaded_at=STAMP, ranges=13)
    assert sorted(a.collect()) == sorted(b.collect())


def test_rerun_continues_without_repeated_ids(spark, tmp_path):
    contacts = Catalogue(spark, data_dir("sf0.001")).contacts
    whole, _ = ingest_clients(contacts, loaded_at=STAMP)
    ingest = ClientIngest(spark, str(tmp_path / "clients"))
    ingest.commit(contacts.filter(F.col("seq") <= 120), loaded_at=STAMP)
    ingest.commit(contacts, loaded_at=STAMP)
    ingest.commit(contacts, loaded_at=STAMP)
    assert sorted(ingest.outcomes().collect()) == sorted(whole.collect())
    ids = ingest.clients().select("id")
    assert ids.count() == ids.distinct().count() == whole.filter("accepted").count()


def test_repeated_sign_ups_add_their_phones(spark):
    # made-up sign-ups
    rows = [(1, "Ada", "A", "a@x", "11"), (2, "Bo", "B", None, None), (3, "Ada", "Z", "a@x", "12"),
            (4, None, "C", "c@x", "13"), (5, "Cy", "C", "c@x", None), (6, "Ada", "A", "a@x", "11"),
            (7, "Di", "D", "A@x", "14"), (8, "Ed", "E", "a@x", "9" * 21), (9, "Fi", "F", None, "15"), (10, "Ada", "A", "a@x", "10")]
    contacts = spark.createDataFrame(rows, "seq bigint, first_name string, last_name string, email string, phone string")
    clients, rejected = clients_with_phones(contacts)
    assert sorted(tuple(r) for r in clients.collect()) == [
        (1, "Ada", "A", "a@x", ["11", "12", "10"], 4), (2, "Bo", "B", None, [], 1), (3, "Cy", "C", "c@x", [], 1),
        (4, "Di", "D", "A@x", ["14"], 1), (5, "Fi", "F", None, ["15"], 1)]
    assert {(r["seq"], r["reason"]) for r in rejected.collect()} == {(4, "not_null"), (8, "max_length")}
