"""Language identification on made-up words of three invented languages."""

import random

import numpy as np
import pytest

from cadenza.llm import language_id

SOUNDS = {"aa": ["ka", "lo", "mi", "tan"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["дом", "лес", "кот", "мир"]}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)

    def text(lang, words):
        return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))

    rows = [(i, text(lang, 1 + i % 40), lang, "x", 0.5) for i in range(900) for lang in [list(SOUNDS)[i % 3]]]
    rows += [(2000, None, "aa", "x", 0.5), (2001, "", "bb", "x", 0.5), (2002, "12 ?!", "cc", "x", 0.5), (2003, "KA" * 200000, None, "x", 0.5),
             (None, "kalo", "aa", None, None), rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, language string, score double").repartition(4)


def test_held_out_documents(docs):
    model = language_id.fit(docs.where("doc_id % 5 != 0"))
    assert model.languages == ("aa", "bb", "cc") and (model.weights == 0).mean() > 0.9
    got = language_id.identify(docs, model)
    assert set(got.columns) == {*docs.columns, "lang_pred"}
    rows = got.collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 and r["language"] in ("x", None) for r in rows)
    named = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 900 and r["doc_id"] % 5 == 0]
    assert np.mean([r["lang"] == r["lang_pred"] for r in named]) > 0.98
    found = {r["doc_id"]: r["lang_pred"] for r in rows}
    assert [found[i] for i in (2000, 2001, 2002, 2003, None)] == ["und"] * 3 + ["aa"] * 2


def test_without_labels_all_is_unknown(docs):
    model = language_id.fit(docs.limit(0))
    assert model is None
    assert {tuple(r) for r in language_id.identify(docs, model).select("lang_pred", "score").distinct().collect()} == {("und", 0.0)}


def test_pieces_of_a_long_text_have_the_same_runs(monkeypatch):
    text = " ".join(map(str, range(500)))
    whole = np.sort(np.concatenate(list(language_id.grams(text))))
    monkeypatch.setattr(language_id, "PIECE", 100)
    assert (np.sort(np.concatenate(list(language_id.grams(text)))) == whole).all()


def test_temperature_softens_overconfident_scores():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 1, (4000, 3))
    labels = np.array([rng.choice(3, p=p) for p in language_id.softmax(logits)])
    assert abs(language_id.calibrate(logits * 4, labels) - 4) < 0.6
