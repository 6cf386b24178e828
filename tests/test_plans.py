"""Plan properties: no cartesian or nested-loop joins, no row-at-a-time Python, filters reach the scan."""

import re

import pytest

from cadenza import jobs
from cadenza.sources.catalogue import table_path
from cadenza.sources.clustered import with_file
from cadenza.specs import CATALOGUE
from tests.compare import data_dir

READ_ONLY = ["longest_tracks", "tracks_min_duration", "compilations_2018_2020", "single_word_artists", "titles_with_my",
             "artists_per_genre", "tracks_on_2019_2020_albums", "avg_duration_per_album", "artists_without_2020_album",
             "compilations_with_artist", "album_duration_totals", "longest_track_per_album", "top_albums_by_tracks",
             "tracks_longer_than_album_average", "genre_duration_stats", "longest_track_per_genre",
             "compilations_per_artist", "genre_mix_of_compilations", "artist_catalogue_summary", "audit_unique_keys",
             "artist_pairs_on_compilations", "approx_duration_quantiles_per_genre"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_pairing_or_python_rows(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_no_window_over_a_whole_table_or_hot_key(spark):
    for name in READ_ONLY:
        assert "Window [" not in plan_of(getattr(jobs, name)(spark, data_dir("sf0.001"))), name


def test_year_filter_and_projection_reach_the_scan(spark):
    plan = plan_of(jobs.compilations_2018_2020(spark, data_dir("sf0.001")))
    scan = re.search(r"FileScan parquet \[([^\]]*)\].*?PushedFilters: (\[[^\]]*\])", plan)
    assert "GreaterThanOrEqual(release_year,2018)" in scan.group(2)
    assert "LessThanOrEqual(release_year,2020)" in scan.group(2)
    assert "batch" not in scan.group(1) and "id#" not in scan.group(1)


def test_name_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.compilations_with_artist(spark, data_dir("sf0.001")))
    assert "EqualTo(name,Velmar Quisto)" in plan


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """The catalogue with several files for each table, as rows of one file are never split."""
    folder = str(tmp_path_factory.mktemp("files"))
    for name in CATALOGUE:
        spark.read.parquet(table_path(data_dir("sf0.01"), name)).repartition(6).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", ["tracks_longer_than_album_average", "audit_foreign_keys", "audit_late_references",
                                  "genre_year_track_counts"])
def test_rows_of_a_large_album_are_split_over_tasks(spark, many_files, name):
    """With broadcasts off and low limits, the join of tracks to albums is planned as a skewed one."""
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
           "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "16k",
           "spark.sql.shuffle.partitions": "40"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        found = getattr(jobs, name)(spark, many_files)
        found.collect()
        assert "skew=true" in plan_of(found)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_files_of_an_export_are_told_by_plain_comparisons(spark):
    """A function over an array takes far longer for each row."""
    rows = spark.range(2000).selectExpr("id", "int(id % 7) as year", "id % 11 as length")
    placed = with_file(rows, "year", "length", "id", 16)
    assert "lambda" not in plan_of(placed)
    assert sorted(r["file"] for r in placed.select("file").distinct().collect()) == list(range(1, 17))
