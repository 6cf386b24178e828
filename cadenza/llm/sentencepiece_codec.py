"""Encode texts into pieces of a SentencePiece vocabulary, and decode them again.

An Aho-Corasick automaton over all pieces reads a text once.  At each position its output links
name every piece that ends there, and each of them may improve the best score of a segmentation
up to that position (Viterbi).  Going back from the end gives the best segmentation.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import accumulate
from operator import itemgetter

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cadenza.llm.vocabulary import SPACE, Remembered, read_model, vocabulary

#: Bytes of token ids in one batch of rows that a task hands back.
BATCH = 4_000_000


def piece_scores(scores: dict[str, float]) -> dict[str, float]:
    """Log probabilities of pieces.

    A unigram model stores them.  A byte-pair model stores the merge order as 0, -1, -2 ... instead;
    its pieces get probabilities that fall off with their rank, as word frequencies do.
    """
    ordinary = [s for s in scores.values() if s > -1e8]
    if not all(float(s).is_integer() for s in ordinary):
        return scores
    total = math.log(sum(1 / (2 - s) for s in ordinary))
    return {piece: -math.log(2 - max(s, -1e8)) - total for piece, s in scores.items()}


class Segmenter:
    """Best segmentation of strings under additive piece scores."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float], byte_ids: dict[int, int], unknown: int):
        self.automaton = ahocorasick.Automaton()
        for piece, i in ids.items():
            self.automaton.add_word(piece, (len(piece), scores[piece], i))
        self.automaton.make_automaton()
        self.alphabet = {piece for piece in ids if len(piece) == 1}
        self.byte_ids, self.unknown = byte_ids, unknown
        self.penalty = min(scores.values()) - 10

    def spell(self, character: str) -> tuple[int, ...]:
        """The tokens of a character that no piece covers."""
        if not self.byte_ids:
            return (self.unknown,)
        return tuple(self.byte_ids[b] for b in character.encode("utf-8", "replace"))

    def matches(self, text: str):
        """``(last position, (size, score, id))`` of every piece in ``text``, by last position.

        A character that is no piece by itself counts as one with the id -1 and a very low score.
        """
        if self.alphabet.issuperset(text):
            return self.automaton.iter(text)
        strange = [(at, (1, self.penalty, -1)) for at, c in enumerate(text) if c not in self.alphabet]
        return merge(self.automaton.iter(text), strange, key=itemgetter(0))

    def encode(self, text: str) -> list[int]:
        # best[k] is the best score up to and including character k; best[-1] is that of no characters
        best, back = [-math.inf] * len(text) + [0.0], [None] * len(text)
        for last, piece in self.matches(text):
            score = best[last - piece[0]] + piece[1]
            if score > best[last]:
                best[last], back[last] = score, piece
        found, at = [], len(text) - 1
        while at >= 0:
            size, _, i = back[at]
            if i >= 0:
                found.append(i)
            else:
                found.extend(reversed(self.spell(text[at])))
            at -= size
        found.reverse()
        return found


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Remembered:
    """The ids of a string as packed 32-bit numbers."""
    words = vocabulary(model)
    best = Segmenter(words.ids, piece_scores(words.scores), words.bytes, words.unknown)
    return Remembered(lambda chunk: array("i", best.encode(chunk)).tobytes())


def encode_text(model: bytes, text: str | None) -> bytes:
    """The ids of a whole text as packed 32-bit numbers."""
    return b"".join(map(_encoder(model).__getitem__, vocabulary(model).chunks(text)))


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[pa.Array, bytes]:
    """What each id stands for, and what normalising puts before a text."""
    words = vocabulary(model)
    values = {i: bytes([value]) for value, i in words.bytes.items()}
    special = set(range(len(words.names))) - set(words.ids.values())
    texts = [values.get(i, b"" if i in special else name.replace(SPACE, " ").encode()) for i, name in enumerate(words.names)]
    return pa.array(texts, pa.binary()), b" " if words.library.normalize("a").startswith(SPACE) else b""


def _numbers(packed: bytes) -> pa.Array:
    return pa.Array.from_buffers(pa.int32(), len(packed) // 4, [None, pa.py_buffer(packed)])


def decode_ids(model: bytes, ids: pa.Array) -> str:
    """The text of an array of ids.

    Bytes that form no character become U+FFFD.  The vocabulary writes a space as U+2581, so that
    character comes back as a space.
    """
    if not len(ids):
        return ""
    pieces, prefix = _pieces(model)
    joined = pieces.take(ids).buffers()[2]  # the values of a binary array lie one after the other
    return joined.to_pybytes().removeprefix(prefix).decode("utf-8", "replace")


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "token_ids",
           restored_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text; none for a null or empty one.

    No special tokens are added.  With ``restored_col``, a column of that name tells whether
    decoding the ids gives the text back.  Existing columns of these names are replaced.  Rows
    leave a task in batches of about ``BATCH`` bytes of ids, so long texts don't add up in memory.
    """
    model = read_model(model_path)
    docs = docs.drop(ids_col, *[restored_col] * bool(restored_col))
    at = [c.lower() for c in docs.columns].index(text_col.lower())
    schema = StructType(docs.schema.fields + [StructField(ids_col, ArrayType(IntegerType()))])
    if restored_col:
        schema = schema.add(restored_col, "boolean")

    def with_ids(rows: pa.RecordBatch, ids: list[bytes], restored: list[bool]) -> pa.RecordBatch:
        ends = pa.array(accumulate((len(x) // 4 for x in ids), initial=0), pa.int32())
        added = [pa.ListArray.from_arrays(ends, _numbers(b"".join(ids)))] + [pa.array(restored)] * bool(restored_col)
        return pa.RecordBatch.from_arrays(rows.columns + added, names=schema.names)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, ids, restored = 0, 0, [], []
            for row, value in enumerate(batch.column(at), 1):
                text = value.as_py() or ""
                ids.append(encode_text(model, text))
                if restored_col:
                    restored.append(decode_ids(model, _numbers(ids[-1])) == text)
                size += len(ids[-1])
                if size >= BATCH or row == batch.num_rows:
                    yield with_ids(batch.slice(start, row - start), ids, restored)
                    start, size, ids, restored = row, 0, [], []

    return docs.mapInArrow(encoded, schema)


def decode(tokens: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text that the ids stand for; empty for null or no ids.

    An existing column ``text_col`` is replaced.
    """
    model = read_model(model_path)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series(["" if x is None else decode_ids(model, pa.array(x, pa.int32())) for x in ids], dtype="object")

    return tokens.withColumn(text_col, decoded(F.col(ids_col)))
