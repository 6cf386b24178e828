"""Plain versions of the text operators, one document at a time or over all pairs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def line_counts(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def contamination(text: str | None, items: list[tuple]) -> tuple:
    """n_words, n_hit, n_items, items_sha256, contaminated."""
    words, hit, found = PLAIN_WORD.findall(lower(text)), set(), set()
    places: dict = {}
    for size in range(1, 11):
        for i in range(len(words) - size + 1):
            places.setdefault(tuple(words[i:i + size]), []).append(i)
    for item, passage in items:
        own = PLAIN_WORD.findall(lower(passage))
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in places.get(tuple(own[i:i + size]), ()):
                found.add(str(item))
                hit.update(range(at, at + size))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def simhash(text: str | None) -> int:
    words = WORD.findall(lower(text))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    values = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def groups(prints: list[tuple[int, int]], radius: int = 3) -> dict[int, int]:
    """Smallest id reachable by id, over all pairs of fingerprints."""
    root = {i: i for i, _ in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(prints):
        for j, b in prints[:k]:
            if (a ^ b).bit_count() <= radius:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in root}
