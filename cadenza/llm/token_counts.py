"""Token counts by byte-pair merging, without building the tokens.

Symbols form a linked list, and a heap holds the adjacent pairs that are pieces.  The pair of
lowest rank is merged again and again; each merge leaves one symbol less, so the count is the
number of symbols at the start minus the merges.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.vocabulary import Remembered, read_model, vocabulary


def count_symbols(chunk: str, ranks: dict[str, float], byte_fallback: bool = True) -> int:
    """Tokens of ``chunk``.  A character that is no piece counts as its UTF-8 bytes, or as one."""
    symbols: list[str | None] = list(chunk)
    n = len(symbols)
    count = n + sum(len(c.encode("utf-8", "replace")) - 1 for c in symbols if c not in ranks) * byte_fallback
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := chunk[i:i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or symbols[i] + symbols[j] != pair:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair, None
        after[i] = k = after[j]
        count -= 1
        if k < n:
            before[k] = i
            if (wider := pair + symbols[k]) in ranks:
                heappush(heap, (ranks[wider], i, wider))
        if (h := before[i]) >= 0 and (wider := symbols[h] + pair) in ranks:
            heappush(heap, (ranks[wider], h, wider))
    return count


@lru_cache(maxsize=2)
def _counter(model: bytes) -> Remembered:
    words = vocabulary(model)
    ranks = {piece: -score for piece, score in words.scores.items()}
    counts = Remembered(lambda part: count_symbols(part, ranks, bool(words.bytes)))
    return Remembered(lambda chunk: sum(map(counts.__getitem__, words.parts(chunk))))


def count_tokens(model: bytes, text: str | None) -> int:
    return sum(map(_counter(model).__getitem__, vocabulary(model).chunks(text)))


def with_token_counts(docs: DataFrame, model_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; 0 for a null or empty one.

    ``model_path`` names a SentencePiece model of the byte-pair kind.  No begin, end or other
    special tokens are counted, and their names inside a text are ordinary text.  An existing
    column ``count_col`` is replaced.
    """
    model = read_model(model_path)

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([count_tokens(model, t) for t in texts], dtype="int64")

    return docs.withColumn(count_col, counts(F.col(text_col)))
