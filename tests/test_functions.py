"""Column expressions: t quantile, histogram bins, energy model, ordered scans."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetlog.functions import ordering


def _t_cdf(x: float, v: float) -> float:
    """Student-t CDF by Simpson integration of the density from 0 to x."""
    c = math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2)) / math.sqrt(v * math.pi)
    n = 200_000
    t = np.linspace(0.0, x, n + 1)
    f = c * (1 + t * t / v) ** (-(v + 1) / 2)
    h = x / n
    return 0.5 + h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())


def _t975_brute(v: float) -> float:
    lo, hi = 1.0, 20.0
    for _ in range(60):
        mid = (lo + hi) / 2
        if _t_cdf(mid, v) < 0.975:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _random_events(seed: int, n: int = 600):
    rng = random.Random(seed)
    base = pd.Timestamp("2026-02-03")
    rows = []
    for i in range(n):
        key = rng.choice(["a", "b", "c"])
        ts = None if rng.random() < 0.03 else (base + pd.Timedelta(seconds=rng.randint(0, 3600))).to_pydatetime()
        rows.append(Row(k=key, ts=ts, seq=i, v=rng.choice([1, -1, 1, 2])))
    return rows


def _brute_scan(rows):
    out = {}
    for k in {r.k for r in rows}:
        mine = sorted([r for r in rows if r.k == k], key=lambda r: (r.ts is None, r.ts or 0, r.seq))
        s, m = 0, None
        for i, r in enumerate(mine):
            s += r.v
            m = s if m is None else min(m, s)
            nxt = mine[i + 1] if i + 1 < len(mine) else None
            out[r.seq] = (s, m, i + 1, nxt.seq if (nxt is not None and r.ts is not None and nxt.ts is not None) else None)
    return out


def test_bucketed_scans_equal_single_window(spark):
    for seed in (1, 2):
        rows = _random_events(seed)
        df = spark.createDataFrame(rows, "k string, ts timestamp, seq long, v int")
        want = _brute_scan(rows)
        s = ordering.running_sum(df, ["k"], "ts", ["seq"], F.col("v"), "s", min_out="m", bucket_seconds=60).collect()
        n = ordering.row_number(df, ["k"], "ts", ["seq"], "n", bucket_seconds=60).collect()
        x = ordering.next_row(df, ["k"], "ts", ["seq"], ["seq"], "nx", bucket_seconds=60).collect()
        for r in s:
            assert (r["s"], r["m"]) == want[r["seq"]][:2]
        for r in n:
            assert r["n"] == want[r["seq"]][2]
        for r in x:
            got = r["nx"]["seq"] if r["nx"] is not None else None
            assert got == want[r["seq"]][3], r


def test_sketch_median_stays_near_exact(spark, sf001):
    from fleetlog.operators import metrics
    from fleetlog.sources.event_log import load_event_logs
    from fleetlog.sources.tables import read_table

    log = load_event_logs(read_table(spark, sf001, "server_log"), number_rows=False)
    exact = {r["network_id"]: r for r in metrics.delay_summary(log).collect()}
    approx = {r["network_id"]: r for r in metrics.delay_summary(log, exact_median=False).collect()}
    delays = sorted(r["delay_s"] for r in metrics.select_ack_delays(log).collect())
    for k, r in approx.items():
        assert r["delay_n"] == exact[k]["delay_n"]
        assert r["delay_median_s"] in delays
        rank = delays.index(r["delay_median_s"])
        assert abs(rank - len(delays) / 2) <= 0.01 * len(delays) + 1
