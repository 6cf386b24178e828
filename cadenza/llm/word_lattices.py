"""All ways to cut words into pieces of a vocabulary, weighted by the pieces' probabilities.

Words of one length are worked on together: a rolling hash finds the piece between each two
positions of all of them at once.  Long words are taken one by one in log space, where their small
probabilities can be told from zero.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from cadenza.llm.vocabulary import SPACE, vocabulary

#: Longest word, in characters, whose probability is worked out outside log space.
SHORT = 30
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2 ** 64)


def forward(text: str, scores: dict[str, float], longest: int, unknown: float) -> float:
    """Log of the summed probability of all ways to cut ``text`` into pieces.

    A character that is no piece itself counts as one with the log probability ``unknown``.
    """
    total = [0.0]
    for end in range(1, len(text) + 1):
        arcs = [total[start] + score for start in range(max(0, end - longest), end)
                if (score := scores.get(text[start:end])) is not None]
        if text[end - 1] not in scores:
            arcs.append(total[end - 1] + unknown)
        top = max(arcs)
        total.append(top if len(arcs) == 1 else top + math.log(sum(math.exp(a - top) for a in arcs)))
    return total[-1]


def expected_pieces(text: str, scores: dict[str, float], longest: int, unknown: float) -> list[tuple[str, float]]:
    """How often each piece is expected in ``text``, over all ways to cut it: the posterior of each arc."""
    size = len(text)
    ahead, arcs = [0.0] * (size + 1), []
    for end in range(1, size + 1):
        last = text[end - 1]
        into = [(start, scores[piece], piece) for start in range(max(0, end - longest), end) if (piece := text[start:end]) in scores]
        if last not in scores:
            into.append((end - 1, unknown, ""))
        values = [ahead[start] + score for start, score, _ in into]
        top = max(values)
        ahead[end] = top + math.log(sum(math.exp(v - top) for v in values))
        arcs.append((into, values))
    # share[k] is the part of all paths that pass position k
    share, found = [0.0] * size + [1.0], []
    for end in range(size, 0, -1):
        for (start, _, piece), value in zip(*arcs[end - 1]):
            part = share[end] * math.exp(value - ahead[end])
            share[start] += part
            if piece:
                found.append((piece, part))
    return found


def _powers(base: int, n: int) -> np.ndarray:
    return np.array([pow(base, k, 2 ** 64) for k in range(n)], dtype=np.uint64)


def _codes(words: list[str]) -> np.ndarray:
    """Characters of words of one length as numbers, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


class Lattices:
    """Lattices of words under log probabilities ``fitted`` (packed doubles) of a model's pieces."""

    def __init__(self, model: bytes, fitted: bytes):
        self.cut, pieces = vocabulary(model).parts, list(vocabulary(model).scores)
        logs = np.frombuffer(fitted)
        self.scores, self.place = dict(zip(pieces, logs.tolist())), {piece: i for i, piece in enumerate(pieces)}
        self.longest, self.unknown = max(map(len, pieces)), float(logs.min()) - math.log(256)
        self.chances = np.append(np.exp(logs), 0.0)  # the last one is for strings that are no piece
        hashes = np.array([sum(ord(c) * pow(BASE, k, 2 ** 64) for k, c in enumerate(p)) % 2 ** 64 for p in pieces], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def groups(self, words: list[str]) -> Iterator[tuple[list[int], list[str]]]:
        """Positions and texts, with the mark before a word, of words of one length."""
        sizes = defaultdict(list)
        for at, word in enumerate(words):
            sizes[len(word)].append(at)
        for places in sizes.values():
            yield places, [SPACE + words[at] for at in places]

    def arcs(self, words: list[str]) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each end position, the start, piece and probability of the arcs that lead there."""
        codes = _codes(words)
        size = codes.shape[1]
        sums = np.hstack([np.zeros((len(words), 1), np.uint64), np.cumsum(codes * _powers(BASE, size), axis=1, dtype=np.uint64)])
        back, found = _powers(UNBASE, size), []
        for end in range(1, size + 1):
            into = []
            for start in range(max(0, end - self.longest), end):
                wanted = (sums[:, end] - sums[:, start]) * back[start]
                at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                piece = np.where(self.hashes[at] == wanted, self.order[at], -1)
                chance = self.chances[piece]
                if start == end - 1:
                    chance = np.where(piece < 0, math.exp(self.unknown), chance)
                into.append((start, piece, chance))
            found.append(into)
        return found

    @staticmethod
    def ahead(arcs: list) -> list[np.ndarray]:
        """Summed probability of all ways to reach each position."""
        total = [np.ones(len(arcs[0][0][1]))]
        for into in arcs:
            total.append(sum(total[start] * chance for start, _, chance in into))
        return total

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all ways to cut each word."""
        logs = np.zeros(len(words))
        for places, texts in self.groups(words):
            if len(texts[0]) <= SHORT:
                logs[places] = np.log(self.ahead(self.arcs(texts))[-1])
            else:
                logs[places] = [sum(forward(part, self.scores, self.longest, self.unknown) for part in self.cut(t)) for t in texts]
        return logs

    def expected(self, words: list[str]) -> np.ndarray:
        """How often each piece is expected in the words, over all ways to cut them."""
        counts = np.zeros(len(self.chances))
        for _, texts in self.groups(words):
            if len(texts[0]) > SHORT:
                for text in texts:
                    for part in self.cut(text):
                        for piece, n in expected_pieces(part, self.scores, self.longest, self.unknown):
                            counts[self.place[piece]] += n
                continue
            arcs = self.arcs(texts)
            ahead = self.ahead(arcs)
            # share[k], over ahead[k], is the part of all paths that pass position k
            share = [np.zeros(len(texts)) for _ in arcs] + [np.ones(len(texts))]
            pieces, parts = [], []
            for end in range(len(arcs), 0, -1):
                onward = share[end] / ahead[end]
                for start, piece, chance in arcs[end - 1]:
                    part = ahead[start] * chance * onward
                    share[start] += part
                    pieces.append(piece)
                    parts.append(part)
            counts += np.bincount(np.concatenate(pieces) % len(counts), np.concatenate(parts), len(counts))
        return counts[:-1]
