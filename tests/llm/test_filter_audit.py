"""The filter audit against a plain replay of every order over every document."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from fleetlog.llm import filter_audit


def _fails(rows):
    """The letters of the filters each row fails, worked out on text."""
    out, smallest = [], {}
    for doc, text, _ in rows:
        smallest[text or ""] = min(smallest.get(text or "", doc), doc)
    for doc, text, _ in rows:
        t = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", t)
        out.append({c for c, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": doc > smallest[t]}.items() if bad})
    return out


def _replayed(rows, labels):
    marks = defaultdict(lambda: (0, 0))
    for doc, quality, toxic in labels:
        marks[doc] = (max(marks[doc][0], quality or 0), max(marks[doc][1], toxic or 0))
    counts, shares, size, alone = defaultdict(Counter), Counter(), Counter(r[2] or "" for r in rows), Counter()
    for (doc, _, source), fails in zip(rows, _fails(rows)):
        part = source or ""
        if len(fails) == 1:
            alone[part, *fails] += 1
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                c = counts[part, order, step]
                if letter in fails and gone:
                    c["redundant"] += 1
                elif letter in fails:
                    gone = True
                    c["removed"] += 1
                    c["good"] += marks[doc][0] == 1
                    c["toxic"] += marks[doc][1] == 1
                    shares[part, letter] += 1
                c["kept"] += not gone
    return sorted((p, o, s, c["kept"], c["removed"], c["redundant"], alone[p, o[s - 1]], c["good"], c["toxic"], shares[p, o[s - 1]])
                  for (p, o, s), c in counts.items()), size


def test_audit_equals_a_replay_of_all_orders(spark):
    words = [f"word{i}" for i in range(260)]
    texts = [" ".join(words), " ".join(words[:50] * 5), " ".join(words).title(), " ".join(words) + " 5 % off", "short", "", None, "AB é", "# " * 300, "ü" * 49 + "A", "ü" * 50 + "A"]
    rows = [(n * 7 % 101, texts[n * n % len(texts)], [None, "a", "b", ""][n % 4]) for n in range(100)]
    rows += [(200 + n, "the same text in many documents", "hot") for n in range(60)]
    labels = [(n, [0, 1, None][n % 3], [0, 1, None, 1][n % 4]) for n in range(0, 230, 2)] + [(4, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(docs, marks)
    want, size = _replayed(rows, labels)
    assert sorted(map(tuple, got.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect())) == want
    assert len(want) == 600 * len(size)
    assert filter_audit.audit(docs.limit(0), marks).count() == 0


def test_missing_and_repeated_ids_have_one_original(spark):
    rows = [(None, "same", "a"), (None, "same", "a"), (3, "same", "a"), (3, "same", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    row = filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).filter("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"]) == (1, 3)


def test_wide_fields_hold_large_counts():
    import pandas as pd

    counts = pd.DataFrame({"part": ["x"] * 2, "mask": [1, 31], "good": [True, True], "toxic": [False, True], "n": [2**55, 2**54]})
    out = filter_audit._unpacked(counts)
    first = out[(out["filter_order"] == "ABCDE") & (out["step"] == 1)].iloc[0]
    assert (first["removed"], first["kept"], first["toxic_lost"]) == (2**55 + 2**54, 0, 2**54)
