"""Ordered-state jobs against brute-force Python versions over the same rows."""

from __future__ import annotations

import datetime as dt
import random

from fleetlog.operators import graph, presence
from fleetlog.sources import uplinks as up
from fleetlog.sources.event_log import load_event_logs
from fleetlog.sources.tables import read_table


def _log(spark, tables):
    return load_event_logs(read_table(spark, tables, "server_log"), number_rows=True)


def _key(r):
    return (r["ts"] is None, r["ts"] or dt.datetime.min, r["seq"])


def test_roster_as_of_matches_brute_force(spark, sf0001):
    frames = up.valid_uplinks(read_table(spark, sf0001, "uplinks"))
    networks = read_table(spark, sf0001, "networks")
    ttl = {r["network_id"]: (r["presence_ttl_s"] or 300) for r in networks.collect()}
    rows = frames.select("seq", "network_id", "device_id", "ts", "message_type").collect()
    by_net = {}
    for r in rows:
        by_net.setdefault(r["network_id"], []).append(r)
    want = set()
    for net, rs in by_net.items():
        rs.sort(key=lambda r: (r["ts"], r["seq"]))
        t = dt.timedelta(seconds=ttl.get(net, 300))
        for i, req in enumerate(rs):
            if req["message_type"] != "DISCOVER":
                continue
            latest = {}
            for r in rs[: i + 1]:
                latest[r["device_id"]] = r["ts"]
            peers = [(d, ts) for d, ts in latest.items() if d != req["device_id"] and ts > req["ts"] - t]
            if not peers:
                want.add((req["seq"], None, None))
            for d, ts in peers:
                want.add((req["seq"], d, ts))
    got = {(r["request_seq"], r["peer_id"], r["peer_last_seen"]) for r in presence.roster_as_of(frames, networks).collect()}
    assert got == want
    checks = presence.roster_check(frames, networks).collect()
    for c in checks:
        assert c["success"] == (c["found"] > 0 or c["expected"] == 0)
        assert c["roster_size_bytes"] == 1 + 2 * c["found"]


def test_active_devices_per_minute_matches_brute_force(spark, sf0001):
    frames = up.valid_uplinks(read_table(spark, sf0001, "uplinks"))
    networks = read_table(spark, sf0001, "networks")
    iv = presence.presence_intervals(frames, networks).collect()
    got = {(r["network_id"], r["minute"]): r["active"] for r in presence.active_devices_per_minute(frames, networks).collect()}
    for (net, minute), active in got.items():
        want = len({r["device_id"] for r in iv if r["network_id"] == net and r["start_ts"] <= minute < r["end_ts"]})
        assert active == want, (net, minute)
    for net in {r["network_id"] for r in iv}:
        minutes = sorted(m for n, m in got if n == net)
        assert all((b - a) == dt.timedelta(minutes=1) for a, b in zip(minutes, minutes[1:]))


def test_components_match_union_find(spark, sf001):
    log = _log(spark, sf001)
    edges = [(r["network_id"], r["a"], r["b"]) for r in graph.command_edges(log).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n, a, b in edges:
        ra, rb = find((n, a)), find((n, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        cid = min(m[1] for m in members)
        for n, d in members:
            want[(n, d)] = (cid, len(members))
    got = {(r["network_id"], r["device_id"]): (r["component_id"], r["component_size"])
           for r in graph.command_graph_components(log).collect()}
    assert got == want
