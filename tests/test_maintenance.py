"""Writing jobs: what they write, where, and that their inputs stay as they were."""

import os

from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators import relations
from cadenza.plans import maintenance
from cadenza.sources.catalogue import Catalogue
from tests.compare import data_dir


def test_cascade_delete_albums_writes_survivors_without_orphans(spark, tmp_path):
    root = data_dir("odd")
    before = {n: os.path.getmtime(os.path.join(root, f"{n}.parquet")) for n in ("albums", "tracks")}
    out = str(tmp_path / "cascade")
    counts = {r["table_name"]: r for r in jobs.cascade_delete_albums(spark, root, out).collect()}
    albums = spark.read.parquet(f"{out}/albums")
    tracks = spark.read.parquet(f"{out}/tracks")
    links = spark.read.parquet(f"{out}/compilation_tracks")
    cat = Catalogue(spark, root)
    removed_albums = cat.albums.filter(F.col("release_year") < 1960).select("id")
    removed_tracks = cat.tracks.join(removed_albums.withColumnRenamed("id", "album_id"), "album_id", "left_semi")
    assert albums.filter(F.col("release_year") < 1960).count() == 0
    assert tracks.join(removed_albums.withColumnRenamed("id", "album_id"), "album_id", "left_semi").count() == 0
    assert links.join(removed_tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi").count() == 0
    assert counts["tracks"]["rows_after"] == tracks.count()
    assert counts["albums"]["rows_before"] == cat.albums.count()
    assert before == {n: os.path.getmtime(os.path.join(root, f"{n}.parquet")) for n in ("albums", "tracks")}


def test_cascade_delete_artists_keeps_albums(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "cascade")
    counts = {r["table_name"]: r for r in jobs.cascade_delete_artists(spark, root, out).collect()}
    assert set(counts) == {"artists", "artist_genres", "artist_albums"}
    assert spark.read.parquet(f"{out}/artists").filter(F.col("name") == "Velmar Quisto").count() == 0
    assert counts["artist_albums"]["rows_removed"] > 0


def test_export_is_partitioned_by_year(spark, tmp_path):
    out = str(tmp_path / "export")
    got = jobs.export_track_paths(spark, data_dir("sf0.001"), out)
    folders = [d for d in os.listdir(out) if d.startswith("release_year=")]
    assert len(folders) == got.select("release_year").distinct().count()
    assert got.columns == ["track_id", "track_title", "duration_seconds", "album_id", "album_title", "release_year",
                           "artist_id", "artist_name"]


def test_resolved_links_are_appended(spark, tmp_path):
    out = str(tmp_path / "links")
    got = jobs.resolve_named_links(spark, data_dir("odd"), out)
    statuses = {r["status"]: r["count"] for r in got.groupBy("status").count().collect()}
    appended = (spark.read.parquet(f"{out}/artist_albums").count()
                + spark.read.parquet(f"{out}/compilation_tracks").count())
    assert appended == statuses["resolved"]
    assert spark.read.parquet(f"{out}/unresolved").count() == sum(v for k, v in statuses.items() if k != "resolved")
    assert got.filter((F.col("status") == "resolved") & (F.col("from_id").isNull() | F.col("to_id").isNull())).count() == 0


def test_failed_report_does_not_stop_others(spark, tmp_path):
    from cadenza.plans.maintenance import run_reports

    def broken():
        raise ValueError("made-up failure for the test")
    out = str(tmp_path / "reports")
    got = {r["report"]: r["row_count"] for r in run_reports(
        spark, {"ok": lambda: spark.range(3), "broken": broken}, out).collect()}
    assert got == {"ok": 3, "broken": None}
    assert spark.read.parquet(f"{out}/_failures").count() == 1


def _invented_catalogue(spark, root):
    """A made-up catalogue: a shared artist name, a stored link, and requests that repeat and miss names."""
    tables = {
        "artists": ("id bigint, name string, batch bigint", [(1, "Ada", 0), (2, "Bo", 0), (3, "Bo", 0)]),
        "albums": ("id bigint, title string, release_year int, batch bigint", [(7, "Dawn", 2001, 0), (9, "Dusk", None, 0)]),
        "compilations": ("id bigint, title string, release_year int, batch bigint", []),
        "tracks": ("id bigint, title string, duration string, album_id bigint, batch bigint", [(5, "Rain", "0:03:00", 7, 0)]),
        "artist_albums": ("artist_id bigint, album_id bigint, batch bigint", [(1, 7, 0), (1, 7, 0), (None, 9, 0)]),
        "compilation_tracks": ("compilation_id bigint, track_id bigint, batch bigint", []),
        "named_links": ("request_id bigint, link string, from_name string, to_name string", [
            (1, "artist_album", "Ada", "Dawn"), (2, "artist_album", "Ada", "Dusk"), (3, "artist_album", "Ada", "Dusk"),
            (4, "artist_album", "Bo", "Nowhere"), (5, "artist_album", None, "Dawn"), (6, "artist_album", " ada ", " NOWHERE"),
            (7, "compilation_track", "Best", "Rain"), (8, "artist_album", "Cy" + " " * 120, " "),
            (9, "artist_album", "x" * 101, "Dawn"), (10, "compilation_track", "best", "Snow")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_named_links_are_appended_once(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _invented_catalogue(spark, root)
    first = {r["request_id"]: tuple(r)[1:] for r in jobs.append_named_links(spark, root, out).collect()}
    assert first == {
        1: (1, 7, "exists"), 2: (1, 9, "appended"), 3: (1, 9, "exists"), 4: (None, None, "ambiguous"),
        5: (None, 7, "missing"), 6: (None, None, "missing"), 7: (None, 5, "missing"), 8: (None, None, "missing"),
        9: (None, 7, "missing"), 10: (None, None, "missing")}
    again = jobs.append_named_links(spark, root, out)
    assert again.filter("outcome = 'appended'").isEmpty()
    assert [tuple(r) for r in spark.read.parquet(f"{out}/artist_albums").select("artist_id", "album_id").collect()] == [(1, 9)]


def test_missing_names_are_registered_once(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _invented_catalogue(spark, root)
    got = {tuple(r) for r in jobs.register_missing_names(spark, root, out).collect()}
    assert got == {("artists", 4, "Cy" + " " * 98), ("albums", 10, "Nowhere"), ("compilations", 1, "Best")}
    assert jobs.register_missing_names(spark, root, out).isEmpty()
    assert [tuple(r) for r in spark.read.parquet(f"{out}/albums").collect()] == [(10, "Nowhere", None, None)]


def test_tracks_of_a_large_album_are_joined_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(relations, "TASK_ROWS", 1000)
    monkeypatch.setattr(relations, "PIECE_ROWS", 100)
    tracks = spark.range(8000).selectExpr("id", "concat('t', id) as title", "'0:01:00' as duration", "if(id % 4 = 0, id % 100, 1) as album_id")
    albums = spark.range(60).selectExpr("id", "concat('a', id) as title", "2000 as release_year")
    links = spark.range(60).selectExpr("id % 3 as artist_id", "id as album_id").union(spark.sql("select 2L, 1L"))
    artists = spark.range(3).selectExpr("id", "concat('n', id) as name")
    paths = maintenance.track_paths(tracks, albums, links, artists)
    counts = {r["album_id"]: r["count"] for r in paths.groupBy("album_id").count().collect()}
    assert counts == {1: 12_000} | {a: 80 for a in range(0, 60, 4)}
    assert paths.filter("album_id = 1").select("track_id", "artist_id").distinct().count() == 12_000
    tasks = [r["count"] for r in paths.filter("album_id = 1").groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) > 4 and max(tasks) < 5000
