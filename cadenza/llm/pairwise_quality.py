"""Quality scores learned from preference pairs (Bradley-Terry).

Every pair sets a document labelled good against one labelled bad.  The chance that the good
one wins is the logistic function of the difference of their scores, and a score is a weighted
sum of text features; the weights minimise the logistic loss over all pairs.  The cut between
good and bad is the quantile of the scores that matches the share of bad labels.

All labelled documents are compared, each with a few of the other label: they are dealt into groups
of bounded size, and each step of the fit sums over the groups.  Every document is scored, from its
whole text, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialized

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
MARKS = b"!?"
STOPS = b".,;:"
DIGITS = b"0123456789"
#: Documents of the other label that each one of the commoner label is compared with.
RIVALS = 8
#: Documents of the commoner label in a group, on average.
GROUP = 5000
#: Documents of the rarer label in a group, on average at least, if there are as many.
LEAST = 200
#: Bins in which scores are counted at once.
BINS = 1000


def features(text: str | None) -> list[float]:
    """Shares of character kinds and of repetition in a text; all zero but the first for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    found = data.lower().split()
    size, n = max(1, len(data)), max(1, len(found))

    def share(kind: bytes) -> float:
        return (len(data) - len(data.translate(None, kind))) / size

    repeated = sum(map(eq, found, found[1:])) / n
    again = 1 - len(set(zip(found, found[1:], found[2:]))) / max(1, len(found) - 2) if len(found) > 2 else 0.0
    return [1 / n, min(1.0, 20 * share(SYMBOLS)), min(1.0, 3 * share(UPPER)), min(1.0, 20 * share(MARKS)),
            min(1.0, 10 * share(STOPS)), min(1.0, 10 * share(DIGITS)), repeated, again,
            min(1.0, size / n / 20), min(1.0, data.count(b"\n") / n * 5)]


@dataclass(frozen=True)
class Ranking:
    """Feature weights, and the score at which good and bad are equally likely."""

    weights: tuple[float, ...]
    cut: float

    def scores(self, texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        raw = np.array([features(t) for t in texts]) @ np.array(self.weights) - self.cut
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -500, 500))))


def pair_gaps(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Differences of features over pairs of a good and a bad row; every row is in at least one pair."""
    at = np.arange(max(len(good), len(bad)))
    rivals = range(min(RIVALS, len(good), len(bad)))
    return np.concatenate([np.empty((0, good.shape[1])),
                           *[good[at % len(good)] - bad[(at * 7919 + k) % len(bad)] for k in rivals]])


def labelled_features(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``id, label, x``: the features of each document that is labelled one way only."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    clear = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("_most")).where("label = _most"))
    # measured before the join, so that no text is moved
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), measured(text_col).alias("x"))
    return rows.join(clear, "id").groupBy("id", "label").agg(F.min("x").alias("x"))


def comparison_groups(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``good, bad``: the features of documents that are compared with each other, as bytes.

    Every document is in a group.  Those of the rarer label are in several if they are too few.
    """
    rare = min(counts, key=counts.get)
    groups = -(-max(counts.values()) // GROUP)
    copies = min(groups, -(-LEAST * groups // counts[rare]))
    turns = F.sequence(F.lit(0), F.when(F.col("label") == rare, copies - 1).otherwise(0))
    placed = rows.select("*", F.explode(turns).alias("turn")).withColumn(
        "group", (F.pmod(F.xxhash64("id"), F.lit(groups)) + F.col("turn")) % groups)

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        good, bad = (np.array(group["x"][group["label"] == k].tolist(), dtype=float).tobytes() for k in (1, 0))
        return pd.DataFrame({"good": [good], "bad": [bad]})

    return placed.groupBy("group").applyInPandas(packed, "good binary, bad binary")


def fit_pairs(groups: DataFrame, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights by Newton's method on the mean logistic loss over the pairs of all groups."""
    width = len(features(""))
    weights = np.zeros(width)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + width + width * width)
        for batch in batches:
            for sides in zip(batch["good"], batch["bad"]):
                gaps = pair_gaps(*[np.frombuffer(side).reshape(-1, width) for side in sides])
                lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
                curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps
                total += np.concatenate([[len(gaps)], gaps.T @ lost, curve.ravel()])
        yield pd.DataFrame({"sums": [total.tolist()]})

    for _ in range(steps):
        sums = np.sum([r["sums"] for r in groups.mapInPandas(summed, "sums array<double>").collect()], axis=0)
        slope = ridge * weights - sums[1:width + 1] / sums[0]
        step = np.linalg.solve(sums[width + 1:].reshape(width, width) / sums[0] + ridge * np.eye(width), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def cut_after(values: DataFrame, n: int) -> float:
    """Halfway between the ``n``-th smallest number in the column ``value`` and the next one.

    The number is found by counting in ever narrower bins.
    """
    value, rank = F.col("value"), n
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        place = F.floor((value - low) / ((high - low) / BINS))
        bins = values.where(value.between(low, high)).groupBy(place.alias("place")).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).orderBy("place").collect()
        for found in bins:
            if rank <= found["n"]:
                break
            rank -= found["n"]
        low, high = found["low"], found["high"]
    reached, following = values.agg(F.count_if(value <= low), F.min(F.when(value > low, value))).first()
    return low if reached > n or following is None else (low + following) / 2


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> Ranking:
    """Fit a ranking on all documents with a label.

    ``labels`` has 1 for good and 0 for bad.  An id labelled both ways or null is left out.  If
    either label is missing, every document gets the score 0.5.
    """
    rows = materialized(labelled_features(docs, labels, id_col, text_col, label_col), "quality-features")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Ranking((0.0,) * len(features("")), 0.0)
    weights = fit_pairs(materialized(comparison_groups(rows, counts), "quality-groups"))

    @F.pandas_udf("double")
    def weighed(x: pd.Series) -> pd.Series:
        return pd.Series(np.array(x.tolist(), dtype=float).reshape(-1, len(weights)) @ weights)

    values = materialized(rows.select(weighed("x").alias("value")), "quality-values")
    return Ranking(tuple(weights.tolist()), cut_after(values, counts[0]))


def score(docs: DataFrame, ranking: Ranking, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col`` (replaced if there): 0 to 1, higher for better texts.

    A null text scores like an empty one, and repeated rows score alike.
    """
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return ranking.scores(texts)

    return docs.withColumn(score_col, scores(F.col(text_col)))


def keep_good(docs: DataFrame, ranking: Ranking, text_col: str = "text") -> DataFrame:
    """``docs`` without those that score below 0.5; all columns stay as they are.

    A null text counts as an empty one.  Repeated rows stay or go together.
    """
    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return ranking.scores(texts) >= 0.5

    return docs.where(good(F.col(text_col)))
