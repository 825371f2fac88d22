"""Repeated lines against a brute-force search over all lines, and the perfect hash by itself."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from fleetlog.llm import line_copies

WIDE = "schéma: öffentliche Straße"  # over 20 code points, more bytes


def _without(rows, least_docs=3, least_chars=20):
    """Every line looked up among all lines of all rows."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    low = lambda doc: -(2**63) if doc is None else doc
    held = defaultdict(list)
    for doc, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            held[k].append(low(doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < least_chars or len(held[key(x)]) < least_docs or max(held[key(x)]) == low(doc)]
        out.append((doc, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=str)


def _rows():
    rng = np.random.default_rng(3)
    lines = [f"this line is number {i} of the made-up stock" for i in range(60)] + ["short", "", "   ", WIDE, "x" * 19, "x" * 20]
    rows = [(i, "\n".join(rng.choice(lines, rng.integers(1, 9)))) for i in range(120)]
    rows += [(200 + i, f"\t THIS line is number 1 of the made-up stock\r\n{WIDE.upper()}\nonly here, in row {i}") for i in range(40)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, f"{WIDE}\nthis line has no document with an id"), (None, "this line has no document with an id")]
    return rows + [(None, "this line has no document with an id"), (7, rows[7][1]), (503, (WIDE + "\n") * 3000), (239, WIDE)]


def test_drops_what_a_search_over_all_lines_drops(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = _without(rows)
    for shard, lookups in ((250_000, 250_000), (10, 40)):
        monkeypatch.setattr(line_copies, "SHARD_LINES", shard)
        monkeypatch.setattr(line_copies, "LOOKUPS", lookups)
        got = sorted(map(tuple, line_copies.drop_repeated(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)
        assert got == want
    assert any(r[3] for r in want)


def test_other_columns_pass_through(spark):
    docs = spark.createDataFrame([(1, "a", 5, "b"), (2, None, 6, None)], "doc_id long, text string, n_lines int, `doc` string")
    assert sorted(map(tuple, line_copies.drop_repeated(docs).select("doc_id", "doc", "text", "n_lines", "n_dropped").collect())) == [
        (1, "b", "a", 1, 0), (2, None, "", 1, 0)]
    assert line_copies.drop_repeated(docs.limit(0)).count() == 0


def test_slots_are_minimal_and_perfect():
    rng = np.random.default_rng(1)
    for n in (1, 2, 63, 5000):
        high, low = rng.integers(0, 2**63, (2, n)).astype(np.uint64)
        high[: n // 2] = high[0]  # the first halves may be equal
        table = line_copies.PerfectHash.of(high, low)
        assert sorted(table.slots(high, low)) == list(range(n))
