"""Near copies by fingerprint, against comparing every two fingerprints."""

from __future__ import annotations

import random

import xxhash

from fleetlog.llm import simhash
from fleetlog.llm.tables import with_value


def plain_fingerprint(text, k=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i: i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, bits=4):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min(x for x in (i, least.get(g)) if x is not None) if (i, least.get(g)) != (None, None) else None
    return [(i, f"{p:016x}", least[g]) for (i, _), p, g in zip(rows, prints, group)]


def sample_rows():
    rng = random.Random(5)
    base = [" ".join(rng.choice("alpha Beta gamma été 漢字 delta x1 iota".split()) for _ in range(n)) for n in (3, 40, 300, 900)]
    texts = [*base, None, "", " \n\t", "ONE", "one", "a b c"]
    for t in base[2:]:
        for _ in range(12):
            words = t.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, base[1]), (None, "alone without an id")]


def key(r):
    return tuple((x is None, x) for x in r)


def test_groups_match_comparing_all_pairs(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = sorted((tuple(r) for r in simhash.near_copies(docs).collect()), key=key)
    assert got == sorted(plain_groups(rows), key=key)


def test_links_connect_all_close_values_also_across_blocks(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(60)]
    values = set(centres)
    for c in centres[:20]:
        for _ in range(30):
            values.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")

    def groups(links):
        up = {v: v for v in signed}

        def top(v):
            while up[v] != v:
                v = up[v]
            return v

        for a, b in links:
            up[top(a)] = top(b)
        sets = {}
        for v in signed:
            sets.setdefault(top(v), set()).add(v)
        return {frozenset(s) for s in sets.values()}

    want = groups((a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    for most in (20_000, 7):
        assert groups(tuple(r) for r in simhash.close_pairs(frame, 4, most).collect()) == want


def test_one_document_of_each_group_stays(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n int")
    kept = simhash.one_of_each(docs).collect()
    groups = {(i, p): c for i, p, c in plain_groups(rows)}
    assert len(kept) == len({c if c is not None else p for (_, p), c in groups.items()})
    assert {r.doc_id for r in kept} == {c for c in groups.values()}
    assert simhash.one_of_each(docs.limit(0)).collect() == []


def test_a_value_reaches_every_row_of_its_key(spark):
    rows = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, id, -1) AS k")
    values = rows.groupBy("k").count()
    got = with_value(rows, values, "k", by="id", parts=8)
    assert got.columns == ["k", "id", "count"] and got.count() == 3000
    assert got.filter("count <> IF(k = -1, 2000, 1)").count() == 0


def test_texts_meet_the_kept_ids_in_one_shuffle_without_a_sort(spark):
    docs = spark.createDataFrame([(i, f"text number {i} of words {i * 7} and {i * 13}") for i in range(50)], "doc_id long, text string")
    plan = simhash.one_of_each(docs)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
