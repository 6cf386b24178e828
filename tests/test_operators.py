"""Edge cases of the building blocks: NULLs, ties, Cyrillic text, empty inputs and each rule."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cadenza.functions.durations import duration_minutes, duration_seconds, parse_duration, unreadable_duration
from cadenza.functions.ids import assign_ids, running_max_before
from cadenza.operators import filters, relations
from cadenza.operators.integrity import check_foreign_key, check_max_length, check_primary_key, check_unique, late_references
from cadenza.plans.catalogue_stats import tracks_reached
from cadenza.sources.tables import atomic_append, bulk_append, create_table, fill_defaults, load_time_defaults, resolve_keys
from cadenza.specs import CATALOGUE, CLIENTS


def one_col(spark, values, name="v", typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {typ}")


def test_unreadable_durations_are_those_that_do_not_parse(spark):
    texts = [None, "", "00:03:40", " 1:00:00\t", "1:60:00", "1:00:00\n", "3:40", "999999999999:59:59", "9999999999999:00:00",
             "9" * 19 + ":00:00", "-1:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", parse_duration("v").alias("seconds"), unreadable_duration("v").alias("unreadable")).collect()
    assert all(r["unreadable"] == (r["v"] is not None and r["seconds"] is None) for r in rows)
    assert {r["unreadable"] for r in rows} == {True, False}


def test_parse_duration(spark):
    df = one_col(spark, ["27:07:11", "bad", " 0:03:30 ", "4:20", "00:61:10", "", None, "-01:00:00", "1:2:3"])
    got = [r[0] for r in df.select(parse_duration("v")).collect()]
    assert got == [97631, None, 210, None, None, None, None, None, None]


def test_interval_seconds_and_minutes(spark):
    df = spark.sql("SELECT INTERVAL '1 02:03:04.5' DAY TO SECOND AS i, 90 AS s")
    row = df.select(duration_seconds("i").alias("a"), duration_minutes("s").alias("b")).first()
    assert float(row["a"]) == 93784.5 and row["b"] == 1.5


def test_min_duration_threshold(spark):
    df = one_col(spark, ["00:03:29", "00:03:30"], "duration")
    assert [r[0] for r in filters.filter_min_duration(df, "duration", "00:03:30").collect()] == ["00:03:30"]


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([("a", 404), ("b", 404), ("c", 3)], "t string, s int")
    assert sorted(r["t"] for r in filters.rows_at_max(df, "s").collect()) == ["a", "b"]


def test_range_leaves_out_null(spark):
    df = one_col(spark, [2017, 2018, 2020, 2021, None], "y", "int")
    assert sorted(r[0] for r in filters.filter_range(df, "y", 2018, 2020).collect()) == [2018, 2020]


def test_single_word(spark):
    df = one_col(spark, ["A B", "A-B", "A'B", "A_B", "", None, "AB "], "name")
    assert sorted(r[0] for r in filters.filter_single_word(df, "name").collect()) == ["", "A_B"]


def test_keyword_search_is_case_insensitive_substring(spark):
    df = one_col(spark, ["МОЙ город", "Зимой", "Enemy", "Mine", "Mу (Cyrillic у)"], "t")
    got = sorted(r[0] for r in filters.search_keywords(df, "t", ["мой", "my"]).collect())
    assert got == sorted(["МОЙ город", "Зимой", "Enemy"])


def test_not_in_with_nulls(spark):
    people = spark.createDataFrame([(1,), (2,), (None,)], "id bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "k bigint")
    empty = spark.createDataFrame([], "k bigint")
    plain = spark.createDataFrame([(1,)], "k bigint")
    assert relations.not_in_subquery(people, "id", with_null, "k").count() == 0
    assert relations.not_in_subquery(people, "id", empty, "k").count() == 3
    assert [r[0] for r in relations.not_in_subquery(people, "id", plain, "k").collect()] == [2]


def test_count_per_parent_keeps_empty_and_pools_names(spark):
    genres = spark.createDataFrame([(1, "Джаз"), (2, "Джаз"), (3, "Рок"), (4, "Пусто")], "id bigint, name string")
    links = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (None, 3), (13, 99)], "artist_id bigint, genre_id bigint")
    got = {r[0]: r[1] for r in relations.count_per_parent(genres, links, "id", "genre_id", "name", "artist_id").collect()}
    assert got == {"Джаз": 2, "Рок": 1, "Пусто": 0}


def test_count_joined_is_one_row_when_nothing_matches(spark):
    child = spark.createDataFrame([(1, 8)], "id bigint, album_id bigint")
    parent = spark.createDataFrame([(8, 2000)], "id bigint, release_year int")
    assert relations.count_joined(child, parent, "album_id", "id", F.col("release_year") > 2010).collect()[0][0] == 0


def test_top_with_ties(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate([5, 5, 4, 4, 4, 1])], "k int, n int")
    assert sorted(r["k"] for r in relations.top_with_ties(df, "n", 3).collect()) == [0, 1, 2, 3, 4]


def test_check_max_length_counts_characters(spark):
    df = one_col(spark, ["я" * 100, "я" * 101, "я" * 100 + "   ", None], "name")
    got = check_max_length(df, {"name": 100}).collect()
    assert [r["length"] for r in got] == [101]


def test_check_primary_key(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (2, 2), (2, 2)], "a bigint, b bigint")
    got = {(r["a"], r["b"]): r["violation"] for r in check_primary_key(df, ["a", "b"]).collect()}
    assert got == {(1, None): "null", (2, 2): "repeated"}


def test_check_unique_ignores_null_parts(spark):
    df = spark.createDataFrame([(1, "X", None), (2, "X", None), (3, "Y", 2000), (4, "Y", 2000)],
                               "id bigint, title string, release_year int")
    got = check_unique(df, ["title", "release_year"], id_col="id").collect()
    assert [(r["title"], r["occurrences"], r["distinct_ids"]) for r in got] == [("Y", 2, 2)]


def test_check_foreign_key(spark):
    tracks = spark.createDataFrame([(1, None), (2, 99), (3, 1)], "id bigint, album_id bigint")
    albums = spark.createDataFrame([(1,)], "id bigint")
    assert [r["id"] for r in check_foreign_key(tracks, "album_id", albums).collect()] == [2]


def test_resolve_keys(spark):
    artists = spark.createDataFrame([(1, "Queen"), (2, "Twin"), (3, "Twin")], "id bigint, name string")
    asks = one_col(spark, ["Queen", "Nobody", "Twin", None], "name")
    got = {r["name"]: (r["resolved_id"], r["candidates"]) for r in resolve_keys(asks, "name", artists, "name").collect()}
    assert got == {"Queen": (1, 1), "Nobody": (None, 0), "Twin": (None, 2), None: (None, 0)}


def test_assign_ids_are_consecutive_in_order(spark):
    df = spark.createDataFrame([(k * 7 % 101,) for k in range(101)], "seq bigint").repartition(5)
    got = sorted((r["seq"], r["id"]) for r in assign_ids(df, "seq", start=1001, ranges=6).collect())
    assert got == [(s, 1001 + i) for i, s in enumerate(range(101))]


def test_running_max_before(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 9), (4, 1)], "seq bigint, v bigint")
    got = sorted(tuple(r) for r in running_max_before(df, "seq", "v", "m", ranges=3).select("seq", "m").collect())
    assert got == [(1, None), (2, 5), (3, 5), (4, 9)]


def test_create_table_twice(spark, tmp_path):
    where = str(tmp_path / "clients")
    assert create_table(spark, CLIENTS, where)
    bulk_append(spark.createDataFrame([("Ada", "One", 1)], "first_name string, last_name string, id long"),
                CLIENTS, where)
    assert create_table(spark, CLIENTS, where, if_not_exists=True)
    assert spark.read.parquet(where).count() == 1
    with pytest.raises(FileExistsError):
        create_table(spark, CLIENTS, where, if_not_exists=False)


def test_fill_defaults_only_for_absent_columns(spark):
    at = dt.datetime(2026, 1, 1, 12, 0)
    given = spark.createDataFrame([("Ada", None)], "first_name string, created_at timestamp")
    out = fill_defaults(given, load_time_defaults(at=at)).first()
    assert out["created_at"] is None and out["updated_at"] == at


def test_atomic_append_writes_nothing_on_an_orphan(spark, tmp_path):
    where = str(tmp_path / "tracks")
    spec = CATALOGUE["tracks"]
    albums = spark.createDataFrame([(1,)], "id bigint")
    batch = spark.createDataFrame([(1, "A", "00:03:00", 1, 1), (2, "B", "00:03:00", 1, 1), (3, "C", "00:03:00", 9, 1)],
                                  spec.schema)
    found = atomic_append(batch, spec, where, {"albums": albums})
    assert [r["rule"] for r in found.collect()] == ["foreign_key"]
    assert not os.path.exists(where)
    ok = atomic_append(batch.filter("album_id = 1"), spec, where, {"albums": albums})
    assert ok.count() == 0 and spark.read.parquet(where).count() == 2


def test_projection_equality_and_sort(spark):
    df = spark.createDataFrame([(1, "BUILDING", None), (2, "HOUSE", 3.0), (3, "BUILDING", 5.0)],
                               "id bigint, seg string, v double")
    assert filters.project_alias(df, {"id": "key", "seg": "segment"}).columns == ["key", "segment"]
    assert [r["id"] for r in filters.filter_equals(df, "seg", "BUILDING").collect()] == [1, 3]
    assert [r["id"] for r in relations.sort_by_aggregate(df, "v", "id").collect()] == [1, 3, 2]
    assert relations.global_max(df.filter("id > 5"), "v").collect()[0][0] is None


def test_bridge_join_walks_every_path(spark):
    artists = spark.createDataFrame([(1, "A"), (2, "B")], "artist_id bigint, name string")
    links = spark.createDataFrame([(1, 10), (1, 11), (2, 11)], "artist_id bigint, album_id bigint")
    tracks = spark.createDataFrame([(100, 10), (101, 11), (102, 11)], "track_id bigint, album_id bigint")
    paths = relations.bridge_join(artists, [(links, "artist_id"), (tracks, "album_id")])
    assert paths.count() == 5


def test_avg_per_group_drops_parents_without_children(spark):
    albums = spark.createDataFrame([(1, "X"), (2, "X"), (3, "Y"), (4, "Z")], "id bigint, title string")
    tracks = spark.createDataFrame([(1, 100), (2, 200), (3, None), (None, 50)], "album_id bigint, s bigint")
    got = {r["title"]: r["avg"] for r in relations.avg_per_group(albums, tracks, "id", "album_id", "title", "s").collect()}
    assert got == {"X": 150.0, "Y": None}


def test_later_copies_keep_the_first_row_per_key(spark):
    from cadenza.operators.integrity import later_copies
    # invented addresses
    df = spark.createDataFrame([(1, "a@x"), (2, "a@x"), (3, None), (4, None), (5, "b@x")], "seq bigint, email string")
    assert [r["seq"] for r in later_copies(df, ["email"], "seq").collect()] == [2]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_per_key_equals_plain_join_with_a_hot_key(spark, how):
    keys = [1] * 300 + [None] * 50 + list(range(2, 602))
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k bigint, v bigint")
    per_key = spark.createDataFrame([(k, k * 10) for k in range(1, 500)], "k bigint, w bigint")
    got = sorted(map(tuple, relations.join_per_key(rows, per_key, "k", how).select("k", "v", "w").collect()), key=str)
    want = sorted(map(tuple, rows.join(per_key, "k", how).select("k", "v", "w").collect()), key=str)
    assert got == want


def test_small_helpers(spark):
    from cadenza.functions.durations import duration_interval, duration_parses
    from cadenza.session import checkpointed
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, x string")
    right = spark.createDataFrame([(1, 10)], "k bigint, y bigint")
    assert relations.inner_join(left, right, "k").count() == 1
    assert relations.left_join(left, right, "k").count() == 2
    assert filters.filter_min_value(right, "y", 10).count() == 1
    d = one_col(spark, ["0:00:01", "x"], "d").select(duration_parses("d").alias("ok"))
    assert [r[0] for r in d.collect()] == [True, False]
    i = spark.range(1).select(duration_interval(F.lit(3661)).alias("i")).first()[0]
    assert i == dt.timedelta(hours=1, minutes=1, seconds=1)
    assert checkpointed(left).count() == 2


def test_tracks_reached_counts_a_track_once_for_each_value(spark):
    """Tracks on one album, on two that share a genre, on two that don't, entered twice, and without an album."""
    tracks = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (2, 20), (3, 10), (3, 30), (4, None), (None, 10), (5, 30), (6, 99)],
                                   "id long, album_id long")
    reach = spark.createDataFrame([(10, 7), (10, 8), (20, 7), (30, 9)], "album_id long, genre_id long")
    got = tracks_reached(tracks, reach, ["genre_id"]).collect()
    assert {r["genre_id"]: r["tracks"] for r in got} == {7: 3, 8: 3, 9: 2} and len(got) == 3


def test_references_to_one_parent_are_checked_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(relations, "TASK_ROWS", 2000)
    monkeypatch.setattr(relations, "PIECE_ROWS", 200)
    # half of 20,000 rows refer to parent 1; parents 1 to 50 arrive in batch 10, others never
    child = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 7 > 0, F.col("id") % 100).alias("ref"),
                                       (F.col("id") % 13).alias("batch"))
    parent = spark.range(1, 51).select("id", F.lit(10).cast("long").alias("batch")).union(spark.range(1, 51).selectExpr("id", "12L"))
    found = late_references(child, "ref", parent)
    late = child.filter("ref between 1 and 50 and batch <= 10").withColumn("first_parent_batch", F.lit(10).cast("long"))
    assert found.select(*late.columns).exceptAll(late).isEmpty() and late.exceptAll(found.select(*late.columns)).isEmpty()
    tasks = [r["count"] for r in found.filter("ref = 1").groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) > 4 and max(tasks) < 3000
