"""The passes over refused batches replayed row by row in plain Python: the slow, obvious version."""

from __future__ import annotations

from collections import Counter

from cadenza.specs import CATALOGUE
from tests.brute_load import DURATION, _none, sequential_load


def _keys(name, row):
    """The keys of a row without a NULL part, by rule."""
    spec, found = CATALOGUE[name], {}
    for rule, columns in (("primary_key", spec.primary_key), ("unique", spec.unique)):
        key = tuple(row[c][:100] if isinstance(row[c], str) and len(row[c].rstrip(" ")) <= 100 else row[c] for c in columns)
        if columns and not any(map(_none, key)):
            found[rule] = key
    return found


def _row_rules(name, row):
    spec, bad = CATALOGUE[name], set()
    if any(_none(row[c]) for c in spec.required):
        bad.add("not_null")
    if any(not _none(row[c]) and len(row[c].rstrip(" ")) > n for c, n in spec.max_lengths.items()):
        bad.add("max_length")
    if spec.duration_column and not _none(row["duration"]) and not DURATION.match(row["duration"]):
        bad.add("duration")
    return bad


def replay(frames):
    """``(table, row count, added, left, violations)`` of each refused batch, and the added rows."""
    outcomes = sequential_load(frames)
    held = {(n, rule): set() for n in CATALOGUE for rule in ("primary_key", "unique")}
    left: dict[int, list[dict]] = {}
    seen = set()
    for name, df in frames.items():
        for row in df.to_dict("records"):
            row = {c: None if _none(v) else v for c, v in row.items()}
            if outcomes[row["batch"]][2]:
                for rule, key in _keys(name, row).items():
                    held[name, rule].add(key)
            elif (name, *row.values()) not in seen:
                seen.add((name, *row.values()))
                left.setdefault(int(row["batch"]), []).append(row)
    holders = {b: Counter(key for row in rows for key in _keys(outcomes[b][0], row).items()) for b, rows in left.items()}
    added, reasons = {b: [] for b in left}, {}
    while True:
        more = 0
        for b in sorted(left):
            name, judged = outcomes[b][0], []
            for row in left[b]:
                bad = _row_rules(name, row)
                for rule, key in _keys(name, row).items():
                    if key in held[name, rule] or holders[b][rule, key] > 1:
                        bad.add(rule)
                if any(row[fk.column] is not None and (row[fk.column],) not in held[fk.parent, "primary_key"]
                       for fk in CATALOGUE[name].foreign_keys):
                    bad.add("foreign_key")
                judged.append((row, bad))
            for row, bad in judged:
                if not bad:
                    added[b].append(row)
                    for rule, key in _keys(name, row).items():
                        held[name, rule].add(key)
            more += len(left[b])
            left[b] = [row for row, bad in judged if bad]
            more -= len(left[b])
            reasons[b] = sorted(set().union(*(bad for _, bad in judged if bad)))
        if not more:
            return {b: (outcomes[b][0], outcomes[b][1], len(added[b]), len(left[b]), reasons[b]) for b in left}, added
