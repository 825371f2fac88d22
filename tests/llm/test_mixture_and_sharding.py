"""Mixing keeps to its targets and budget; sharding is stable, even and gapless."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from fleetlog.llm import mixture, sharding

SCHEMA = "doc_id long, text string, source string, target string"


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, passes=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(passes * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        target = {s: passes * sizes[s] if s in full else left * weight[s] / sum(weight[f] for f in free) for s in names}
        over = {s for s in free if target[s] > passes * sizes[s]}
        if not over:
            return target
        full |= over


def sample_rows():
    rng = random.Random(2)
    sources = ["b", "a", "é", "Z", "z", None, "hot", "hot", "hot", "hot"]
    rows = [(i, " ".join("w" * rng.randint(1, 9) for _ in range(rng.choice([1, 5, 60, 200]))), rng.choice(sources), "x") for i in range(900)]
    return rows + [(3, "w w", "a", "x")] * 40 + [(None, "q q\tz", "a", "x"), (None, None, "b", "x"), (8000, "", "only empty", "x"), (8001, " \n", None, "x")]


def test_each_source_comes_near_its_target(spark):
    rows = sample_rows()
    got = mixture.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    again = mixture.mix(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(got, key=key) == sorted(again, key=key)
    count = lambda t: len(re.findall(r"[^ \t-\r]+", t or ""))
    source = {(i, count(t)): s for i, t, s, _ in rows}
    assert Counter((i, count(t)) for i, t, _, _ in rows) == Counter((r.doc_id, r["size"]) for r in got)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[source[r.doc_id, r["size"]]] += r["size"]
        taken[source[r.doc_id, r["size"]]] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = plain_targets(sizes)
    for r in got:
        s = source[r.doc_id, r["size"]]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
    assert sum(taken.values()) == int(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - want[s]) <= 400 for s in want)


def test_a_mix_of_nothing_is_empty(spark):
    assert mixture.mix(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in mixture.mix(spark.createDataFrame([(1, "", "a", "")], SCHEMA)).collect()] == [(1, "a", 0, 0, 0.0, 0)]


def test_shards_are_gapless_and_growing_moves_rows_only_to_the_new_one(spark):
    rows = sample_rows()
    got = sharding.shard(spark.createDataFrame(rows, SCHEMA)).collect()
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len({r.shard for r in got if r.doc_id == i}) == 1 for i in (3, None))
    assert 0 < sum(r.grown_shard == 24 for r in got) < 120
    assert sharding.shard(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shards_fill_by_weight(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "'t' as text")
    got = Counter(r.shard for r in sharding.shard(docs, weights=(1, 0, 2, 3)).collect())
    assert got[1] == 0 and [round(got[n] / 5000) for n in (0, 2, 3)] == [1, 2, 3]


def test_the_mixed_corpus_repeats_whole_documents(spark):
    rows = [r for r in sample_rows() if r[0] != 3]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = Counter(tuple(r) for r in mixture.mixed(docs).collect())
    assert set(got) <= set(rows) and set(got.values()) <= {1, 2}
    taken = {r.doc_id: r.taken / r["size"] for r in mixture.mix(docs).collect() if r["size"] and r.doc_id is not None}
    assert all(abs(got[r] - taken.get(r[0], 0)) <= 0.5 for r in rows if r[0] is not None)


def test_texts_stay_where_they_are_when_mixed(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 9 + 1), f"s{i % 3}") for i in range(90)], "doc_id long, text string, source string")
    plan = mixture.mixed(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
