"""Word lattices in groups against the plain recursion, and the fit of piece probabilities."""

import math
import random

import numpy as np

from cadenza.llm import lattice_likelihood, word_lattices
from cadenza.llm.jobs import model_path
from cadenza.llm.vocabulary import SPACE, read_model


def test_groups_of_words_equal_the_plain_recursion():
    model, rng = read_model(model_path()), random.Random(1)
    lattices = word_lattices.Lattices(model, lattice_likelihood.first_guess(model))
    words = ["".join(rng.choices("abcdeéж漢ing\U0001F600", k=rng.randrange(1, 45))) for _ in range(200)] + ["the", "the", ""]
    known = lattices.scores, lattices.longest, lattices.unknown
    assert np.allclose(lattices.log_probabilities(words), [word_lattices.forward(SPACE + w, *known) for w in words])
    counts = np.zeros(len(lattices.place))
    for word in words:
        for piece, n in word_lattices.expected_pieces(SPACE + word, *known):
            counts[lattices.place[piece]] += n
    assert np.allclose(lattices.expected(words), counts)


def test_expected_pieces_weigh_every_way_to_cut():
    scores = {"a": math.log(0.2), "b": math.log(0.3), "ab": math.log(0.1)}
    found = dict(word_lattices.expected_pieces("ab", scores, 2, -9.0))
    assert math.isclose(found["ab"], 0.1 / 0.16) and math.isclose(found["a"], found["b"]) and math.isclose(found["a"], 0.06 / 0.16)


def test_fitted_pieces_tell_new_words_better(spark):
    """Each pass raises the likelihood of the words learned from, and that of new words of the same make."""
    model, rng = read_model(model_path()), random.Random(2)
    made = [("".join(rng.choices(["ka", "lo", "mi", "ren", "tu"], k=rng.randrange(2, 6))).encode(),) for _ in range(800)]
    words = spark.createDataFrame(made[:400], "word binary").repartition(3)
    fits = [lattice_likelihood.fit_pieces(words, model, passes) for passes in (0, 1, 3)]
    for part in (made[:400], made[400:]):
        texts = [w.decode() for w, in part]
        sums = [word_lattices.Lattices(model, fit).log_probabilities(texts).sum() for fit in fits]
        assert sums == sorted(sums) and sums[2] > sums[0] + 400
