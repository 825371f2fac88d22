"""The registry, command targets and rosters, against walking through the uplinks one by one."""

from __future__ import annotations

import base64
import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlog.operators import presence, registry

T0 = dt.datetime(2026, 2, 3)
SCHEMA = "seq long, network_id string, ts timestamp, device_id string, message_type string, target_address string"


def sample_uplinks():
    rng = random.Random(9)
    devices = ["eui-00000000000000a1", "eui-10000000000000a1", "eui-00000000000000b2", "eui-00000000000000c3", "plain-device"]
    rows, clock = [], {"n": 0, "zero": 0}
    for seq in range(400):
        network = rng.choice(["n", "n", "zero"])
        clock[network] += rng.choice([0, 5, 20, 70])
        kind = rng.choice(["KEEPALIVE", "COMMAND", "DISCOVER"])
        target = rng.choice(["00a1", "00b2", "00c3", "ffff", None]) if kind == "COMMAND" else None
        rows.append((seq, network, T0 + dt.timedelta(seconds=clock[network]), rng.choice(devices), kind, target))
    return rows


def walk(rows, timeouts):
    """Spells, command targets and roster addresses by the rules, one uplink after another."""
    live, spells, targets, rosters = {}, [], {}, {}
    for seq, network, ts, device, kind, target in sorted(rows, key=lambda r: (r[2], r[0])):
        here = live.setdefault(network, {})
        if device not in here:
            here[device] = [network, device, seq, ts, ts, 0, None, None]
            spells.append(here[device])
        here[device][4] = ts
        here[device][5] += 1
        if kind == "DISCOVER":
            for d in [d for d, s in here.items() if s[4] <= ts - dt.timedelta(seconds=timeouts[network])]:
                here.pop(d)[6:] = [seq, ts]
            peers = sorted((s[3], s[2], d) for d, s in here.items() if d != device and d.startswith("eui-"))
            rosters[seq] = [d[-4:] for _, _, d in peers]
        if kind == "COMMAND":
            found = sorted((s[3], s[2], d) for d, s in here.items() if d.startswith("eui-") and d[-4:] == target)
            targets[seq] = (found[0][2] if found else None, len(found))
    return sorted(map(tuple, spells), key=lambda s: s[2]), targets, rosters


def test_registry_targets_and_rosters_match_a_walk(spark):
    rows = sample_uplinks()
    frames = spark.createDataFrame(rows, SCHEMA)
    networks = spark.createDataFrame([("n", 100), ("zero", 0)], "network_id string, presence_ttl_s int")
    want_spells, want_targets, want_rosters = walk(rows, {"n": 100, "zero": 0})
    spells = registry.registry_spells(frames, networks)
    assert sorted((tuple(r) for r in spells.collect()), key=lambda s: s[2]) == want_spells
    assert {r.seq: (r.target_id, r.candidates) for r in registry.resolve_targets(frames, spells).collect()} == want_targets
    members = presence.roster_as_of(frames, networks)
    rosters = registry.build_rosters(registry.in_registry_order(members, registry.stays(frames, networks)))
    got = {r.request_seq: r.roster.hex() for r in rosters.collect()}
    assert got == {seq: "80" + "".join(a) for seq, a in want_rosters.items()}
    decoded = {(r.request_seq, r.peer_index): r.address for r in registry.decode_rosters(rosters).collect()}
    assert decoded == {(seq, n): a for seq, own in want_rosters.items() for n, a in enumerate(own)}


def _rosters_of(frames, networks):
    """Rosters from uplinks that know their place in the registry before they are paired with requests."""
    placed = registry.in_registry_order(frames, registry.stays(frames, networks), "device_id", "ts")
    requests = frames.filter("message_type = 'DISCOVER'")
    return registry.build_rosters(presence.roster_as_of(placed, networks, requests, peer_columns=["entered"]))


def test_rosters_of_placed_uplinks_match_a_walk_and_no_pair_is_shuffled(spark):
    rows = sample_uplinks()
    frames = spark.createDataFrame(rows, SCHEMA)
    networks = spark.createDataFrame([("n", 100), ("zero", 0)], "network_id string, presence_ttl_s int")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rosters = _rosters_of(frames, networks)
        plan = rosters._jdf.queryExecution().executedPlan().toString()
        assert {r.request_seq: r.roster.hex() for r in rosters.collect()} == {seq: "80" + "".join(a) for seq, a in walk(rows, {"n": 100, "zero": 0})[2].items()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_stays_read_the_uplinks_once_and_the_requests_twice(spark):
    frames = spark.createDataFrame(sample_uplinks(), SCHEMA)
    plan = registry.stays(frames, None)._jdf.queryExecution().optimizedPlan().toString()
    # The uplinks themselves, and the requests with their totals for both uses of their numbers.
    assert sum("LogicalRDD" in line for line in plan.splitlines()) == 5


def test_no_uplinks_give_no_spells(spark):
    assert registry.registry_spells(spark.createDataFrame([], SCHEMA)).collect() == []


def test_roster_counts_equal_the_listed_peers(spark):
    frames = spark.createDataFrame(sample_uplinks(), SCHEMA)
    networks = spark.createDataFrame([("n", 100), ("zero", 0)], "network_id string, presence_ttl_s int")
    listed = presence.roster_as_of(frames, networks).groupBy("request_seq").agg(F.count("peer_id").alias("peers"), F.count("address").alias("found")).collect()
    got = {r.request_seq: (r.expected, r.found, r.roster_size_bytes) for r in presence.roster_check(frames, networks).collect()}
    assert got == {r.request_seq: (r.peers, r.found, 1 + 2 * r.found) for r in listed}
