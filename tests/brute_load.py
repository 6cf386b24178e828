"""Row-by-row, batch-by-batch catalogue load in plain Python: the slow, obvious version."""

from __future__ import annotations

import re

import pandas as pd

from cadenza.specs import CATALOGUE

DURATION = re.compile(r"^\s*([0-9]+):([0-5][0-9]):([0-5][0-9])\s*$")


def _none(v):
    return v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA


def sequential_load(frames: dict[str, pd.DataFrame]) -> dict[int, tuple[str, int, bool, list[str]]]:
    rows_by_batch: dict[int, tuple[str, list[dict]]] = {}
    for name, df in frames.items():
        for rec in df.to_dict("records"):
            b = int(rec["batch"])
            rows_by_batch.setdefault(b, (name, []))[1].append(rec)
    pk_state = {n: set() for n in CATALOGUE}
    uq_state = {n: set() for n in CATALOGUE}
    ids = {n: set() for n in CATALOGUE}
    out = {}
    for b in sorted(rows_by_batch):
        name, rows = rows_by_batch[b]
        spec = CATALOGUE[name]
        bad = set()
        seen_pk, seen_uq = set(), set()
        for r in rows:
            if any(_none(r[c]) for c in spec.required):
                bad.add("not_null")
            for c, n in spec.max_lengths.items():
                if not _none(r[c]) and len(r[c].rstrip(" ")) > n:
                    bad.add("max_length")
            if spec.duration_column and not _none(r["duration"]) and not DURATION.match(r["duration"]):
                bad.add("duration")
            pk = tuple(r[c] for c in spec.primary_key)
            if not any(_none(v) for v in pk):
                if pk in seen_pk or pk in pk_state[name]:
                    bad.add("primary_key")
                seen_pk.add(pk)
            if spec.unique:
                uq = tuple(r[c] for c in spec.unique)
                if not any(_none(v) for v in uq):
                    if uq in seen_uq or uq in uq_state[name]:
                        bad.add("unique")
                    seen_uq.add(uq)
            for fk in spec.foreign_keys:
                v = r[fk.column]
                if not _none(v) and v not in ids[fk.parent]:
                    bad.add("foreign_key")
        ok = not bad
        if ok:
            pk_state[name] |= seen_pk
            uq_state[name] |= seen_uq
            if "id" in spec.columns:
                ids[name] |= {r["id"] for r in rows if not _none(r["id"])}
        out[b] = (name, len(rows), ok, sorted(bad))
    return out
