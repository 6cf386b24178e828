"""Results do not depend on how input is cut into files, runs and commits; damage is an error."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.functions.durations import parse_duration
from cadenza.plans.contacts import ClientIngest
from cadenza.sources.catalogue import stream_scan, table_path
from cadenza.sources.tables import atomic_append, bulk_append, create_table
from cadenza.specs import CATALOGUE, CONTACTS
from cadenza.streaming.contacts import CONTACTS_PER_HOUR_SQL, HourlyContactStream
from tests.compare import data_dir, duck_rows, normalise, spark_rows
from tests.test_streams import write_parts


def split_tables(root, folder, start, stop):
    """Some of the catalogue tables' rows, in batch order, as several files for each table."""
    for name, spec in CATALOGUE.items():
        pdf = pd.read_parquet(f"{root}/{name}.parquet").sort_values("batch", kind="stable")
        cuts = [0, 300, 10 ** 9]  # batches of the first and of the second run
        for run in range(start, stop):
            part = pdf[(pdf["batch"] >= cuts[run]) & (pdf["batch"] < cuts[run + 1])]
            target = table_path(folder, name)
            os.makedirs(target, exist_ok=True)
            write_parts(part, spec.schema, os.path.join(target, f"run={run}"), 3)
            for file in os.listdir(os.path.join(target, f"run={run}")):
                os.rename(os.path.join(target, f"run={run}", file), os.path.join(target, f"{run}-{file}"))
            os.rmdir(os.path.join(target, f"run={run}"))


def test_hourly_counts_over_two_complete_runs(spark, tmp_path):
    root, src = data_dir("sf0.001"), str(tmp_path / "in")
    pdf = pd.read_parquet(f"{root}/contacts.parquet").sort_values("seq")
    for start, stop in ((0, 2), (2, 4)):
        write_parts(pdf, CONTACTS.schema, src, 4, start, stop)
        job = HourlyContactStream(spark, str(tmp_path / "out"))
        job.run(stream_scan(spark, src, CONTACTS))
    assert normalise(spark_rows(job.result())) == normalise(duck_rows(root, CONTACTS_PER_HOUR_SQL))


@pytest.mark.parametrize("cuts", [[0, 3], [0, 1, 3]])
def test_emails_with_trailing_spaces_conflict_for_any_commit_size(spark, tmp_path, cuts):
    mail, at = "m" * 100, dt.datetime(2026, 1, 1)
    rows = [(1, "A", "B", mail, None, at), (2, "C", "D", mail + " ", None, at), (3, "E", "F", None, None, at)]
    ingest = ClientIngest(spark, str(tmp_path / "t"))
    for a, b in zip(cuts, cuts[1:]):
        ingest.commit(spark.createDataFrame(rows[a:b], CONTACTS.schema))
    got = {r["seq"]: (r["id"], r["reason"]) for r in ingest.outcomes().collect()}
    assert got == {1: (1, None), 2: (None, "unique"), 3: (2, None)}


def test_load_time_is_the_current_time(spark):
    got = jobs.ingest_contacts(spark, data_dir("sf0.001")).agg(F.max(F.unix_seconds("created_at"))).first()[0]
    assert abs(got - dt.datetime.now(dt.timezone.utc).timestamp()) < 300


def test_very_many_hours_are_unreadable(spark):
    df = spark.createDataFrame([("9999999999999999:00:00",), ("100:00:01",)], "d string")
    assert [r[0] for r in df.select(parse_duration("d")).collect()] == [None, 360001]


def test_append_checks_durations_and_needs_the_parent_table(spark, tmp_path):
    spec, at = CATALOGUE["tracks"], str(tmp_path / "tracks")
    create_table(spark, spec, at)
    parents = {"albums": spark.createDataFrame([(1, "Low Tide", 2000, 1)], CATALOGUE["albums"].schema)}
    bad = spark.createDataFrame([(1, "Ferry", "bad", 1, 1)], spec.schema)
    assert [r["rule"] for r in atomic_append(bad, spec, at, parents).collect()] == ["duration"]
    assert spark.read.parquet(at).count() == 0
    with pytest.raises(ValueError):
        atomic_append(bad, spec, at)


def late_batch_rows(spark):
    """Invented rows: the third artist of batch 2 has no name and arrives after the others."""
    rows = {n: [] for n in CATALOGUE}
    rows["genres"] = [(1, "Folk", 1)]
    rows["artists"] = [(1, "Ada", 2), (2, "Bo", 2)]
    rows["artist_genres"] = [(1, 1, 3)]
    late = {n: [] for n in CATALOGUE} | {"artists": [(3, None, 2)], "albums": [(1, "Ferry", 2000, 4)]}
    return [{n: spark.createDataFrame(r[n], s.schema) for n, s in CATALOGUE.items()} for r in (rows, late)]


def test_contacts_behind_a_committed_one_are_kept_aside(spark, tmp_path):
    at = dt.datetime(2026, 1, 1)
    rows = [(i, "A", "B", f"{i}@x.example", None, at) for i in (1, 5, 3, 6)]  # number 3 comes late
    ingest = ClientIngest(spark, str(tmp_path))
    for part in (rows[:2], rows[1:]):
        ingest.commit(spark.createDataFrame(part, CONTACTS.schema))
    assert [r["seq"] for r in ingest.late().collect()] == [3]
    assert sorted(r["seq"] for r in ingest.outcomes().collect()) == [1, 5, 6]


def test_appends_are_strict(spark, tmp_path):
    """An unreadable year is refused; spaces beyond the limit are cut."""
    spec, at = CATALOGUE["albums"], str(tmp_path / "albums")
    create_table(spark, spec, at)
    row = spark.createDataFrame([("1", "x" * 100 + " " * 28, "20x0")], "id string, title string, release_year string")
    assert [tuple(r) for r in atomic_append(row, spec, at).collect()] == [("type", "release_year")]
    with pytest.raises(Exception, match="albums: unreadable release_year"):
        bulk_append(row, spec, at)
    assert spark.read.parquet(at).count() == 0
    good = row.withColumn("release_year", F.lit("2000"))
    assert atomic_append(good, spec, at).isEmpty()
    bulk_append(good.withColumn("id", F.lit(2)), spec, at)
    assert [tuple(r) for r in spark.read.parquet(at).orderBy("id").collect()] == [(i, "x" * 100, 2000, None) for i in (1, 2)]
