"""Language of texts by sparse logistic regression on character n-grams.

A text is reduced to lower-case letters with single spaces between words.  Its runs of one to
four characters are hashed to a fixed number of features, each weighted by its share of the text
(TF) and by how few texts hold it (IDF, counted over all training texts).  Multinomial logistic
regression is trained with the follow-the-regularised-leader rule, whose first penalty keeps most
weights at zero and whose second keeps the others small.  The probabilities are then calibrated
by one temperature, on sampled texts that the weights were not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.texts import free_name

#: Features are numbered with this many bits.
BITS = 18
LONGEST = 4
#: Characters of a text that are looked at together.
PIECE = 2 ** 18
#: Documents that the weights and the temperature are fitted on, about; each language has an equal share.
SAMPLE = 12000
#: Languages that are told apart, at most; the commonest are taken.
LANGUAGES = 100
UNKNOWN = "und"
SCALE = 20.0


def letters(text: Column) -> Column:
    """Lower-case words of letters with one space around each."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "), F.lit(" "))


def grams(text: str) -> Iterator[np.ndarray]:
    """Features of all runs of characters in ``text``, repeats included, for a piece and a length at a time."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    for at in range(0, len(codes), PIECE):
        piece = codes[at:at + PIECE + LONGEST - 1]
        value = np.zeros(len(piece), dtype=np.uint64)
        for size in range(1, LONGEST + 1):
            value = value[:len(piece) - size + 1] * np.uint64(0x100000001B3) + piece[size - 1:]
            own = value[:max(0, min(PIECE, len(value)))]
            yield ((own ^ (own >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, a row of weights for each feature with its IDF included, and the temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def logits(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for found in grams(text):
            total += self.weights.take(found, axis=0).sum(axis=0, dtype=np.float64)
            count += len(found)
        return total / max(1, count) + self.bias

    def classify(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        chances = softmax(self.logits(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], features: int, classes: int, epochs: int = 3,
          rate: float = 0.5, first: float = 0.02, second: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader over ``(features, values, class)`` of each text.

    ``first`` and ``second`` weigh the absolute and the squared weights.  The last feature number
    is kept for the bias, which has no penalty of the first kind.
    """
    lead, squares = (np.zeros((features + 1, classes), dtype=np.float32) for _ in range(2))

    def weights(lead: np.ndarray, squares: np.ndarray, penalty) -> np.ndarray:
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - penalty, 0)
        return -shrunk / ((1 + np.sqrt(squares)) / rate + second)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            own, values, label = rows[k]
            own, values = np.append(own, features), np.append(values, np.float32(1))[:, None]
            penalty = np.where(own == features, 0, first)[:, None]
            z, n = lead[own], squares[own]
            now = weights(z, n, penalty)
            error = softmax((now * values).sum(axis=0))
            error[label] -= 1
            slope = values * error
            more = n + slope * slope
            lead[own] = z + slope - (np.sqrt(more) - np.sqrt(n)) / rate * now
            squares[own] = more
    return weights(lead[:-1], squares[:-1], first), weights(lead[-1], squares[-1], 0)


def calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the labels likeliest, between 1/20 and 20."""
    if not len(labels):
        return 1.0
    choices = np.exp(np.linspace(-3, 3, 121))
    losses = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-300)).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts (column ``letters``) that hold each feature, and of all texts."""
    size = 2 ** BITS

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, seen = np.zeros(size + 1, dtype=np.int64), np.full(size, -1, dtype=np.int64)
        for batch in batches:
            for text in batch["letters"]:
                held[size] += 1
                for found in grams(text):
                    new = found[seen[found] != held[size]]  # not met in this text before
                    seen[new] = held[size]
                    held[np.unique(new)] += 1
        at = np.flatnonzero(held)
        yield pd.DataFrame({"feature": at, "texts": held[at]})

    rows = (texts.mapInPandas(counts, "feature int, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
            .toArrow())
    held = np.zeros(size + 1, dtype=np.int64)
    held[rows["feature"].to_numpy()] = rows["texts"].to_numpy()
    return held[:size], int(held[size])


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample: int = SAMPLE) -> LanguageModel | None:
    """Learn the languages of ``docs``; rows without a language or a letter are left out.

    Feature frequencies come from all rows.  The weights are fitted on about ``sample`` of them,
    picked by a hash of the id, with an equal share for each language.  Without any usable
    row there is no model.
    """
    rows = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
            .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not common:
        return None
    languages = tuple(sorted(r["lang"] for r in common))
    share = sample / len(languages)
    rates = docs.sparkSession.createDataFrame([(r["lang"], languages.index(r["lang"]), share / r["count"]) for r in common],
                                              "lang string, label int, rate double")
    held, n = document_frequencies(rows.select(letters(F.col("text")).alias("letters")))
    idf = (np.log((1 + n) / (1 + held)) + 1).astype(np.float32)
    draw = F.pmod(F.xxhash64("id"), F.lit(2 ** 32)) / float(2 ** 32)
    chosen = (rows.join(F.broadcast(rates), "lang").where(draw < F.col("rate"))
              .select("label", F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(5)).alias("part"),
                      letters(F.col("text")).alias("letters")))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, part, text in zip(batch["label"], batch["part"], batch["letters"]):
                found, times = np.unique(np.concatenate(list(grams(text))), return_counts=True)
                yield pd.DataFrame({"label": [label], "part": [part], "features": [found.astype(np.int32)],
                                    "shares": [(times / times.sum()).astype(np.float32)]})

    got = chosen.mapInPandas(counted, "label int, part int, features array<int>, shares array<float>").toArrow()
    columns = zip(got["label"].to_pylist(), got["part"].to_pylist(), got["features"], got["shares"])
    table = [(part, (f.values.to_numpy(), s.values.to_numpy() * np.float32(SCALE) * idf[f.values.to_numpy()], label))
             for label, part, f, s in columns]
    weights, bias = train([row for part, row in table if part], 2 ** BITS, len(languages))
    kept_back = [row for part, row in table if not part]
    logits = np.array([weights[own].T @ values + bias for own, values, _ in kept_back]).reshape(-1, len(languages))
    temperature = calibrate(logits, np.array([label for *_, label in kept_back], dtype=int))
    return LanguageModel(languages, (weights * (SCALE * idf)[:, None]).astype(np.float32), bias, temperature)


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", lang_col: str = "lang_pred",
             score_col: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and the probability of it.

    A null text or one without a letter is ``UNKNOWN`` with the score 0, and so is every text if
    there is no model.  Existing columns of these names are replaced.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    found = unknown
    if model is not None:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        @F.pandas_udf("lang string, score double")
        def classified(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([shared.value.classify(t) for t in texts], columns=["lang", "score"])

        found = F.when(F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)),
                       classified(letters(F.col(text_col)))).otherwise(unknown)
    held = free_name(docs, "language")
    return (docs.withColumn(held, found).withColumn(lang_col, F.col(held)["lang"])
            .withColumn(score_col, F.col(held)["score"]).drop(held))
