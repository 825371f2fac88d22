"""Vector near copies and inner-product search, against comparing every two vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlog.llm.vector_copies import near_copies
from fleetlog.llm.vector_search import CoverTree, top_products

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string"
ODD = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] + [1.0] * 7]


def sample_rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8))
    rows = []
    for c in centres:
        for _ in range(rng.integers(1, 14)):
            rows.append(c + rng.normal(size=8) * rng.choice([0.0, 0.03, 0.1, 0.5]))
    rows += [centres[0]] * 30 + [centres[0] * 2]
    out = [(i * 7 % 1009, np.float32(v).tolist(), int(rng.integers(0, 2)), "x") for i, v in enumerate(rows)]
    out += [(2000 + i, v, 1, "x") for i, v in enumerate(ODD)]
    return out + [(3000, out[0][1], None, "x"), (3001, [1.0, 2.0], 1, "x"), (3002, [1.0, 2.0, 0.0], 1, "x"), out[5]]


def finite(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("rows_at_once", [1500, 20])
def test_near_copies_match_comparing_all_pairs(spark, rows_at_once):
    rows = sample_rows()
    got = near_copies(spark.createDataFrame(rows, SCHEMA), leaf_rows=60, block_rows=rows_at_once).collect()
    linked = lambda a, b: a[2] == b[2] is not None and finite(a[1]) and finite(b[1]) and any(a[1]) and any(b[1]) and cosine(a[1], b[1]) >= 0.98
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(rows):
        for j in range(i):
            if linked(a, rows[j]):
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    want = sorted((r[0], n, least[g], r[0] == least[g]) for r, n, g in zip(rows, links, group))
    assert sorted(tuple(r) for r in got) == want


def cosine(a, b):
    n = max(len(a), len(b))
    a, b = np.array(a + [0] * (n - len(a)), float), np.array(b + [0] * (n - len(b)), float)
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b) + 1e-15


def test_no_vectors_have_no_copies(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in near_copies(spark.createDataFrame([(1, None, 1, "")], SCHEMA)).collect()] == [(1, 0, 1, True)]


def best_of(scaled, k=10):
    """The k highest inner products of every vector with all others, by comparing all."""
    out = []
    for q, own in scaled.items():
        best = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in scaled.items() if i != q)[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("distinct, copies", [(2, 30), (50, 1), (64, 2)])
def test_search_among_few_distinct_vectors(spark, distinct, copies):
    rng = np.random.default_rng(distinct)
    points = rng.integers(-3000, 3000, (distinct, 5))
    rows = {i: points[i % distinct].tolist() for i in range(distinct * copies)}
    got = top_products(spark.createDataFrame([(i, [x / 1024 for x in v], 1, "") for i, v in rows.items()], SCHEMA), F.lit(True)).collect()
    assert sorted(tuple(r) for r in got) == best_of(rows)


def test_the_walk_leaves_out_distant_nodes():
    rng = np.random.default_rng(0)
    rows = np.concatenate([rng.normal(c, 0.5, (200, 3)) for c in ((100, 0, 0), (0, 100, 0), (0, 0, 100), (-100, 0, 0))])
    tree = CoverTree(rows, 64)
    node, away = tree.node_of(rows)
    radius, held = np.zeros(len(tree.centres[-1])), np.bincount(node, minlength=len(tree.centres[-1])) > 0
    np.maximum.at(radius, node, away)
    worst = np.full(len(held), np.inf)
    np.minimum.at(worst, node, np.sort(rows @ rows.T, axis=1)[:, -10])
    pairs = tree.pairs(tree.upwards(radius, held), tree.upwards(radius, held), worst)
    needed = np.zeros_like(pairs)
    q, c = np.nonzero(rows @ rows.T >= np.sort(rows @ rows.T, axis=1)[:, [-10]])
    needed[node[q], node[c]] = True
    assert (pairs | ~needed).all() and pairs.mean() < 0.4


@pytest.mark.parametrize("blocks", [(10_000, 2_000), (150, 40)])
def test_search_finds_exactly_the_best(spark, blocks):
    rows = [r for r in sample_rows() if r[0] < 4000]
    rows = list({r[0]: r for r in rows}.values()) + [(None, [9.0] * 8, 1, "x")]
    got = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=10, nodes=6, candidate_block=blocks[0], query_block=blocks[1]).collect()
    scaled = {r[0]: [math.floor(1024 * x) for x in r[1]] for r in rows if r[0] is not None and finite(r[1])}
    want = []
    for q in scaled:
        if q % 5 == 0:
            best = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)[:10]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_search_among_few_or_none(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    every = F.lit(True)
    assert top_products(frame([]), every).collect() == []
    assert top_products(frame([(1, [1.0], 1, "")]), every).collect() == []
    assert sorted(tuple(r) for r in top_products(frame([(1, [1.0], 1, ""), (2, [-0.0001], 1, "")]), every).collect()) == [(1, 1, 2, -1024), (2, 1, 1, -1024)]
