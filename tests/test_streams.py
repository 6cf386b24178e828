"""Streams give the batch answers however the input is cut into micro-batches, and across restarts."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cadenza.plans.contacts import ingest_clients
from cadenza.plans.validation import validate_tracks
from cadenza.sources.catalogue import Catalogue, stream_scan
from cadenza.specs import CATALOGUE, CONTACTS
from cadenza.streaming.contacts import CONTACTS_PER_HOUR_SQL, ContactIngestStream, HourlyContactStream
from cadenza.streaming.tracks import TrackValidationStream
from tests.compare import data_dir, duck_rows, normalise, spark_rows


def write_parts(pdf: pd.DataFrame, schema, folder: str, parts: int, start: int = 0, stop: int | None = None):
    """Write ``pdf`` (already in arrival order) as numbered files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, {"LongType()": pa.int64(), "StringType()": pa.string(),
                                        "IntegerType()": pa.int32(), "TimestampType()": pa.timestamp("us", "UTC")}
                               [repr(f.dataType)]) for f in schema.fields])
    chunks = [pdf.iloc[i * len(pdf) // parts:(i + 1) * len(pdf) // parts] for i in range(parts)]
    for i in range(start, stop if stop is not None else parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunks[i][[f.name for f in schema.fields]], schema=arrow_schema,
                                            preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def stream_of(spark, folder, spec):
    return stream_scan(spark, folder, spec, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_track_validation_in_pieces(spark, root, tmp_path):
    src = str(tmp_path / "src")
    pdf = pd.read_parquet(f"{root}/tracks.parquet")
    write_parts(pdf, CATALOGUE["tracks"].schema, src, 5, 0, 2)
    job = TrackValidationStream(spark, str(tmp_path / "out"))
    job.run(stream_of(spark, src, CATALOGUE["tracks"]))
    write_parts(pdf, CATALOGUE["tracks"].schema, src, 5, 2, 5)
    TrackValidationStream(spark, str(tmp_path / "out")).run(stream_of(spark, src, CATALOGUE["tracks"]))
    want = validate_tracks(Catalogue(spark, root).tracks).select("id", "batch", "valid", "reason", "duration_seconds")
    assert normalise(spark_rows(job.result())) == normalise(spark_rows(want))


def test_hourly_contacts_in_pieces(spark, root, tmp_path):
    src = str(tmp_path / "src")
    pdf = pd.read_parquet(f"{root}/contacts.parquet").sort_values("seq")
    write_parts(pdf, CONTACTS.schema, src, 7, 0, 4)
    HourlyContactStream(spark, str(tmp_path / "out")).run(stream_of(spark, src, CONTACTS), input_complete=False)
    write_parts(pdf, CONTACTS.schema, src, 7, 4, 7)
    job = HourlyContactStream(spark, str(tmp_path / "out"))
    job.run(stream_of(spark, src, CONTACTS))
    want = normalise(duck_rows(root, CONTACTS_PER_HOUR_SQL))
    assert normalise(spark_rows(job.result())) == want
    assert normalise(spark_rows(job.emitted())) == want
    assert job.folder.read("late").count() > 0


def test_contact_ingest_in_pieces(spark, root, tmp_path):
    src = str(tmp_path / "src")
    pdf = pd.read_parquet(f"{root}/contacts.parquet").sort_values("seq")
    write_parts(pdf, CONTACTS.schema, src, 5, 0, 3)
    ContactIngestStream(spark, str(tmp_path / "out")).run(stream_of(spark, src, CONTACTS))
    write_parts(pdf, CONTACTS.schema, src, 5, 3, 5)
    job = ContactIngestStream(spark, str(tmp_path / "out"))
    job.run(stream_of(spark, src, CONTACTS))
    want, _ = ingest_clients(Catalogue(spark, root).contacts)
    assert normalise(spark_rows(job.result())) == normalise(spark_rows(want.select("seq", "id", "accepted", "reason")))
