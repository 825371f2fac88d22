"""Source divergence against term-by-term sums over plain counters."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from fleetlog.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _expected(rows, least_docs, top):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        words = [lower(w) for w in TERM.findall(text or "")]
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        whole = Counter()
        for s in sources:
            whole.update({t: counts[lang, s][t] for t in kept})
        size = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        price = lambda c, n: 1 + 10**9 * (c + 2) // (n + 2 * len(kept))
        value = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            own = {t: price(counts[lang, s][t], size[s]) for t in kept}
            pairs = [(sum(value(own[t], price(counts[lang, o][t], size[o])) for t in kept), o) for o in sources if o != s]
            q = {t: price(whole[t], sum(size.values())) for t in kept}
            terms = [(value(own[t], q[t]), t) for t in kept if counts[lang, s][t] and own[t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, v, rank) for rank, (v, item) in enumerate(ranked, 1)]
    return sorted(out)


def _rows():
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "abcdefghij" for b in ("é", "ling", "TION", "ß", "x")]
    weights = 1 / np.arange(1, len(words) + 1)
    rows = [(" ".join(rng.choice(words, rng.integers(1, 80), p=weights / weights.sum())), ["de", "en", None][n % 3], f"s{n * n % 7}") for n in range(300)]
    return rows + [(None, "en", "silent"), ("", "en", None), ("one-two_three4five six", "xx", "a"), ("rare", "xx", "b"), ("rare", "yy", "alone")]


def test_equals_sums_over_single_terms(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    want = _expected(rows, 10, 10)
    for block, columns in ((128, 2048), (7, 20)):
        monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
        got = source_divergence.divergence(docs).select("lang", "source", "part", "item", "value", "rank")
        assert sorted(map(tuple, got.collect())) == want
    assert {r[2] for r in want} == {"pair", "term"}
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def test_column_blocks_do_not_change_the_sums():
    counts = np.random.default_rng(2).integers(0, 9, (40, 6))
    totals = counts.sum(axis=0).tolist()
    whole = source_divergence.block_divergence(counts, totals, 40)
    assert (whole == source_divergence.block_divergence(counts, totals, 40, columns=12)).all()
    assert (whole == whole.T).all() and whole.any()
