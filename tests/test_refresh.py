"""Refreshing a database copy, and exports that filters read in part."""

import uuid
from collections import Counter

import pytest

from cadenza import jobs
from cadenza.sources.clustered import read_clustered, write_clustered
from tests.compare import data_dir
SCHEMA = "id long, title string, duration_seconds long, album_id long"
OLD = [(i, f"t{i}", i % 7, None) for i in range(-250, 400)] + [(700, "gone", 1, 1), (900, "a", None, 5)]
# one title differs in case, one row is new, one range is gone, and one value moved to another column
NEW = [(i, f"T{i}" if i == 5 else f"t{i}", i % 7, None) for i in range(-250, 401)] + [(900, "a", 5, None)]
CHANGED = {0, 400, 700, 900}


def spans(rows, at):
    """Mean number of files whose value range holds a value, over all different values."""
    ranges = {}
    for r in rows:
        if r[at] is not None:
            low, high = ranges.get(r["file"], (r[at], r[at]))
            ranges[r["file"]] = min(low, r[at]), max(high, r[at])
    values = {r[at] for r in rows} - {None}
    return sum(low <= v <= high for v in values for low, high in ranges.values()) / len(values)


def test_filters_read_few_files(spark, tmp_path):
    rows = jobs.clustered_track_export(spark, data_dir("sf0.01"), str(tmp_path / "tracks")).collect()
    sizes = Counter(r["file"] for r in rows)
    assert set(sizes) == set(range(1, 65)) and max(sizes.values()) <= 2 * len(rows) / 64
    assert spans(rows, "release_year") <= 16 and spans(rows, "duration_seconds") <= 16
    found = read_clustered(spark, str(tmp_path / "tracks"), "duration_seconds", 200, 200)
    assert Counter(r["track_id"] for r in found.collect()) == Counter(r["track_id"] for r in rows if r["duration_seconds"] == 200)
    assert len(found.inputFiles()) == 64 and "PartitionFilters: [file" in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(i, 2000, 7) for i in range(3000)]])
def test_clusters_of_odd_tables(spark, tmp_path, rows):
    table = spark.createDataFrame(rows, "id long, year int, seconds long")
    got = write_clustered(table, str(tmp_path / "out"), "year", "seconds", "id", files=16).collect()
    assert sorted(r["id"] for r in got) == [r[0] for r in rows]
    assert len(rows) < 2 or max(Counter(r["file"] for r in got).values()) < 2 * len(rows) / 16
