"""The pieces of a SentencePiece model file, as the tokenizing operators need them.

The driver reads the file once and ships its bytes with the task code, so executors need no
copy.  The library reads the file and normalises texts; the operators segment them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from operator import add

import sentencepiece

SPACE = "▁"


class Vocabulary:
    """Ordinary pieces by text, byte pieces by value, and a way to cut texts where no piece crosses."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, ids = self.library, range(self.library.get_piece_size())
        self.names = [lib.id_to_piece(i) for i in ids]
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if lib.is_byte(i)}
        special = {i for i in ids if lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)}
        self.ids = {self.names[i]: i for i in ids if i not in special}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.unknown = lib.unk_id()
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        newline = any("\n" in piece for piece in self.ids)
        chunk = rf"{SPACE}*[^{SPACE}]+|{SPACE}+" if newline else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        self.chunk = re.compile(r"(?s).+" if inner else chunk)
        self.neighbours = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}

    def chunks(self, text: str | None) -> list[str]:
        """The normalised text, cut before runs of white space and around line ends.

        No piece of the vocabulary crosses these places, so the chunks can be segmented one by one.
        """
        return self.chunk.findall(self.library.normalize(text)) if text else []

    def parts(self, chunk: str) -> list[str]:
        """``chunk`` cut between characters that stand side by side in no piece."""
        if self.neighbours.issuperset(map(add, chunk, chunk[1:])):
            return [chunk]
        cuts = [i for i in range(1, len(chunk)) if chunk[i - 1:i + 1] not in self.neighbours]
        return [chunk[a:b] for a, b in zip([0, *cuts], [*cuts, len(chunk)])]


class Remembered(dict):
    """Results by string.

    At ``limit`` entries the older half of them goes, unless it is asked for again.  Very long
    strings are never kept, so memory stays bounded.
    """

    def __init__(self, compute, limit: int = 250_000, longest: int = 60):
        super().__init__()
        self.compute, self.limit, self.longest, self.older = compute, limit, longest, {}

    def __missing__(self, key: str):
        result = self.older.get(key)
        if result is None:
            result = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = result
        return result


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model; a Python worker builds it once and keeps it between tasks."""
    return Vocabulary(model)
