"""Log probability of texts under a subword lattice.

A word can be cut into vocabulary pieces in many ways.  Its lattice has an arc for every piece
and, for words met in the training texts, one for the whole word; the probability of a word is
the sum over all paths, and that of a text the product over its words and its end.  Whole-word
arcs are weighted by the words' counts, pieces by their probabilities, which get the share of
unseen words (Witten-Bell: distinct words in relation to all).

The pieces are those of an existing vocabulary, whose scores are the first guess of their
probabilities.  Expectation maximisation over the lattices of all distinct training words improves
on it: each word was new once, and new words are what the pieces have to tell.

Word counts cover all training texts.  Each distinct word's lattice is evaluated once.  A bounded
number of the most frequent words goes to every task; the rest meet the texts in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cadenza.llm.sentencepiece_codec import piece_scores
from cadenza.llm.texts import whole_text
from cadenza.llm.vocabulary import read_model, vocabulary
from cadenza.llm.word_lattices import Lattices
from cadenza.session import materialized

#: Most frequent words that every task holds, and the longest of them in bytes.
COMMON_WORDS = 200_000
COMMON_BYTES = 40
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
#: Passes over the distinct words to fit the pieces, and the count that a piece has before the first word.
PASSES = 3
BEFORE = 0.1


def first_guess(model: bytes) -> bytes:
    """Log probabilities of the vocabulary's pieces by its own scores, as packed doubles."""
    return np.array(list(piece_scores(vocabulary(model).scores).values())).tobytes()


def fit_pieces(words: DataFrame, model: bytes, passes: int = PASSES, before: float = BEFORE) -> bytes:
    """Log probabilities of the vocabulary's pieces, fitted to the distinct ``word`` values, as packed doubles.

    Tasks sum up expected counts; the driver gets one number for each piece of the vocabulary.
    """
    fitted = first_guess(model)
    for _ in range(passes):
        def expect(batches: Iterator[pa.RecordBatch], fitted: bytes = fitted) -> Iterator[pa.RecordBatch]:
            lattices = _lattices(model, fitted)
            n = sum((lattices.expected(_texts(batch.column("word"))) for batch in batches), np.zeros(len(fitted) // 8))
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(n[at])], ["piece", "n"])

        sums = words.select("word").mapInArrow(expect, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        mass = np.full(len(fitted) // 8, before)
        mass[sums["piece"].to_numpy()] += sums["n"].to_numpy()
        fitted = np.log(mass / mass.sum()).tobytes()
    return fitted


@lru_cache(maxsize=2)
def _lattices(model: bytes, fitted: bytes) -> Lattices:
    return Lattices(model, fitted)


def _texts(words: pa.Array) -> list[str]:
    return [word.decode("utf-8", "replace") for word in words.to_pylist()]


def count_words(docs: DataFrame, text_col: str, training: Column) -> DataFrame:
    """``(word, count)`` over all documents, counting only occurrences in ``training`` ones.

    A-Z are lower-cased; words are parted by ASCII white space.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                              ["word", "count"])

        for batch in batches:
            for text, learned in zip(batch.column("text"), batch.column("learned")):
                found = text.as_py().encode("utf-8", "replace").lower().split()
                counts.update(found if learned.as_py() else dict.fromkeys(found, 0))
                if len(counts) >= COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = docs.select(whole_text(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("learned"))
    return texts.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score(docs: DataFrame, model_path: str, training: Column, id_col: str = "doc_id", text_col: str = "text",
          common_words: int = COMMON_WORDS) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` per document.

    ``training`` tells which documents are learned from.  Tokens are the words and one end per
    text; ``n_known`` of them occur in training texts.  ``base_score`` is the log10 probability
    under add-one word counts, ``score`` that under the lattice.  A null text has only its end.
    Repeated rows get a row each.
    """
    model = read_model(model_path)
    counts = materialized(count_words(docs, text_col, training), "word-counts")
    fitted = fit_pieces(counts.where("count > 0"), model)
    ends = docs.where(training).count()
    seen = counts.where("count > 0").agg(F.sum("count").alias("n"), F.count("*").alias("v")).first()
    tokens, kinds = (seen["n"] or 0) + ends, seen["v"] + (ends > 0)
    new = kinds / (tokens + kinds) if tokens else 1.0
    floor = math.log10(tokens + kinds + 1)

    def log10_of(count: int, pieces: float) -> tuple[float, float]:
        whole = (1 - new) * count / tokens if tokens else 0.0
        by_pieces = pieces + math.log10(new)
        marginal = by_pieces if not whole else math.log10(whole + 10 ** max(by_pieces, -300))
        return math.log10(count + 1) - floor, marginal

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = _lattices(model, fitted).log_probabilities(_texts(batch.column("word"))) / math.log(10)
            both = np.array([log10_of(c, p) for c, p in zip(batch.column("count").to_pylist(), pieces.tolist())]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("count"), pa.array(both[:, 0]), pa.array(both[:, 1])],
                                             ["word", "count", "base", "lattice"])

    weighed = materialized(counts.mapInArrow(weigh, "word binary, count long, base double, lattice double"), "word-scores")
    top = (weighed.where(F.length("word") <= COMMON_BYTES).orderBy(F.desc("count"), "word").limit(common_words).toArrow())
    common = dict(zip(top["word"].to_pylist(), zip((top["count"].to_numpy() > 0).tolist(), top["base"].to_pylist(), top["lattice"].to_pylist())))
    shared = docs.sparkSession.sparkContext.broadcast(common)
    end = log10_of(ends, -math.inf if ends else 0.0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums over common words for each text, then one for each of its other words."""
        known = shared.value
        names = ["id", "text_hash", "word", "n", "tokens", "known", "base", "score"]
        types = [id_field, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        for batch in batches:
            rows: list[tuple] = []
            for at, text in enumerate(batch.column("text")):
                key = batch.column("id")[at].as_py(), batch.column("text_hash")[at].as_py()
                found = Counter(text.as_py().encode("utf-8", "replace").lower().split())
                total, met, base, lattice = 1, int(ends > 0), *end
                for word, n in found.items():
                    total += n
                    if (values := known.get(word)) is None:
                        rows.append((*key, word, n, 0, 0, 0.0, 0.0))
                    else:
                        met += n * values[0]
                        base += n * values[1]
                        lattice += n * values[2]
                # no word has a space, so this name meets none and spreads the rows over all tasks
                rows.append((*key, b" %d" % key[1], 0, total, met, base, lattice))
                if len(rows) > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("text_hash"),
                        whole_text(text_col).alias("text"))
    id_field = to_arrow_type(texts.schema["id"].dataType)
    looked = texts.mapInArrow(look_up, f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, word binary, n long, tokens long, known long, base double, score double")
    rest = weighed.select("word", "count", F.col("base").alias("_base"), F.col("lattice").alias("_lattice"))
    sums = looked.join(rest, "word", "left").groupBy("id", "text_hash").agg(
        F.count(F.when(F.col("n") == 0, 1)).alias("copies"), F.sum("tokens").alias("tokens"),
        F.sum(F.col("known") + F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("base") + F.coalesce(F.col("n") * F.col("_base"), F.lit(0.0))).alias("base"),
        F.sum(F.col("score") + F.coalesce(F.col("n") * F.col("_lattice"), F.lit(0.0))).alias("score"))
    each = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return sums.select("*", each).select(
        "id", (F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (F.col("known") / F.col("copies")).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies")).alias("base_score"), (F.col("score") / F.col("copies")).alias("score"))
