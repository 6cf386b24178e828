"""Whitening and hard negatives against plain NumPy versions, on small invented vectors with odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import hard_negatives, whitening
from cadenza.llm.vectors import usable

SCHEMA = "vec_id long, vector array<double>, label int, id string, near int, number long"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: equal ones, zeros, one much longer than the others, and rows that can't be used."""
    rng = np.random.default_rng(5)
    rows = [[float(x) for x in np.rint(rng.normal(3, 40, 6))] for _ in range(400)]
    rows[20:60] = [rows[20]] * 40
    rows[61], rows[62] = [0.0] * 6, [9000.0] * 6
    odd = [None, [1.0], [None] * 6, [math.nan] * 6, [math.inf] * 6, []]
    table = [(i, v, i % 4, "x", 1, 2) for i, v in enumerate(rows)] + [(1000 + i, v, 1, None, None, 0) for i, v in enumerate(odd)]
    table += [(2000, rows[0], None, "x", 1, 2), (None, rows[1], 1, "x", 1, 2), table[7]]
    return spark.createDataFrame(table, SCHEMA).repartition(5)


def test_usable_vectors(vectors):
    assert vectors.count() - usable(vectors, "vector").count() == 6


def test_whitened_vectors_equal_a_full_decomposition(vectors):
    good = usable(vectors, "vector")
    fitted, gap = whitening.fit(good, "vector", 6)
    rows = np.array([r["vector"] for r in good.collect()])
    values, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert fitted.n == len(rows) and gap < 1e-9
    assert np.allclose(fitted.variances, values[::-1], rtol=1e-9)
    assert np.allclose(np.abs(fitted.components @ axes[:, ::-1]), np.eye(6), atol=1e-8)
    placed = whitening.whitened(good, fitted, "vector", "id")
    assert placed.columns == good.columns[:3] + ["id"] + good.columns[4:]
    first = placed.where("vec_id = 0").first()
    assert np.allclose(first["id"], fitted.apply(np.array([first["vector"]]))[0])


def test_equal_spread_in_several_directions(spark):
    """One start vector sees only one of several equal values, so the search must start again."""
    rows = [[s * k if i == j else 0.0 for j in range(5)] for i, k in enumerate((3.0, 3.0, 3.0, 1.0, 0.0)) for s in (1, -1)]
    fitted, gap = whitening.fit(spark.createDataFrame([(r,) for r in rows], "v array<double>"), "v", 5)
    assert np.allclose(fitted.variances, [1.8, 1.8, 1.8, 0.2]) and gap < 1e-9


def test_nothing_to_whiten(spark, vectors):
    for rows in (vectors.limit(0), vectors.where("vec_id between 20 and 59")):
        fitted, gap = whitening.fit(rows, "vector")
        assert len(fitted.variances) == 0 and gap == 0.0
    assert whitening.whitened(vectors.limit(0), fitted, "vector").count() == 0


def plain_negatives(rows, anchors, positives=5, negatives=3):
    """Every anchor against every row."""
    found = []
    for a, x, label in rows:
        if a not in anchors:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(x, y)), b, other) for b, y, other in rows if b != a)
        for down, b, other in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and -50 * down <= -100 * r[0] <= -95 * down][:negatives]
            found += [(a, b, k, r[1], -down, -r[0]) for k, r in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_hard_negatives_equal_all_pairs(vectors, id_type):
    good = usable(vectors, "vector").where("vec_id is not null").distinct().withColumn("vec_id", F.col("vec_id").cast(id_type))
    anchors = F.col("vec_id").cast("long") % 9 == 0
    rows = [(r["vec_id"], r["vector"], r["label"]) for r in good.collect() if r["label"] is not None]
    want = plain_negatives(rows, {r[0] for r in rows if int(r[0]) % 9 == 0})
    got = hard_negatives.mine(good, anchors, "vec_id", "vector", "label", group=17)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_hard_negatives_of_nothing(vectors):
    for rows, anchors in ((vectors.limit(0), F.lit(True)), (usable(vectors, "vector"), F.lit(False))):
        assert hard_negatives.mine(rows, anchors, "vec_id", "vector", "label").count() == 0


def test_far_windows_are_not_scored():
    """Rows on the other side of the origin can't reach the best scores, so their window is left out."""
    rng = np.random.default_rng(1)
    near = np.rint(rng.normal(0, 5, (50, 8)) + 200)
    anchors = hard_negatives.Anchors(np.arange(2), np.zeros(2), near[:2], hard_negatives.angles_to(near[:2], near[:3] / 566),
                                     np.linalg.norm(near[:2], axis=1))
    best = hard_negatives.Best(anchors, hard_negatives.Wanted(np.arange(2), np.full(2, -10 ** 9), np.full(2, 10 ** 9), True, 5))
    for rows, first in ((near, 10), (-near, 100)):
        angles, norms = hard_negatives.angles_to(rows, near[:3] / 566), np.linalg.norm(rows, axis=1)
        best.add(np.arange(50) + first, np.zeros(50), rows, np.array([norms.min(), norms.max()]),
                 np.array([angles.min(axis=0), angles.max(axis=0)]))
    assert best.scored == 100
