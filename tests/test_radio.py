"""Airtime, frame loss, spreading factor advice and roster accuracy on a few rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from fleetlog.operators import presence, radio
from fleetlog.sources import uplinks

START = dt.datetime(2026, 2, 3)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_airtime_and_busiest_hour(spark):
    sent = [("a", 0, "SF7", 125_000.0), ("a", 3599, "SF7", None), ("a", 3600, "SF7", -1.0), ("a", 3600, "SF", None), ("b", 0, "SF13", None), ("b", 1, None, None)]
    rows = [("n", d, at(s), sf, hz, 1) for d, s, sf, hz in sent]
    frames = spark.createDataFrame(rows, "network_id string, device_id string, ts timestamp, spreading_factor string, bandwidth_hz double, payload_size_bytes int")
    got = {r.device_id: r for r in radio.device_airtime(frames).collect()}
    assert (got["a"].uplinks, got["a"].timed_uplinks) == (4, 3)
    assert got["a"].airtime_s == pytest.approx(3 * 0.046336)
    # The first uplink is exactly an hour before the last, so they never share one.
    assert got["a"].peak_hour_pct == pytest.approx(2 * 0.046336 / 36)
    assert tuple(got["b"])[2:] == (2, 0, None, None)


def test_counter_gaps_tell_lost_frames(spark):
    # Counters as a device might send them, with some that are no whole numbers, made up for the test.
    counters = [5, 6, 6, 9, None, "10", 1.5, 12, 0, 2]
    rows = []
    for i, n in enumerate(counters):
        message = {"frm_payload": "AQ=="} | ({} if n is None else {"f_cnt": n})
        rows.append((i, "n", at(i), "t", json.dumps({"end_device_ids": {"device_id": "d"}, "uplink_message": message})))
    raw = spark.createDataFrame(rows + rows[:3], "seq long, network_id string, ts timestamp, topic string, value string")
    got = radio.radio_frame_loss(uplinks.parse_uplinks(raw, extra=["f_cnt"])).collect()
    # 5 6 6 9 12 0 2: two lost before 9, two before 12, one before 2.
    assert [tuple(r) for r in got] == [("n", "d", 7, 1, 1, 5, pytest.approx(100 * 5 / 11))]
    assert uplinks.valid_uplinks(raw).count() == len(counters)


def test_advice_follows_the_median_of_the_best_gateway(spark):
    snrs = {"strong": [2.0, 3.0], "fair": [-3.0, None, -2.0], "weak": [-30.0], "unknown": [None]}
    rows = [("n", d, at(60 * i), i, "SF9", snr) for d, values in snrs.items() for i, snr in enumerate(values)]
    frames = spark.createDataFrame(rows, "network_id string, device_id string, ts timestamp, seq long, spreading_factor string, best_snr double")
    devices = spark.createDataFrame([("strong", 1000)], "device_id string, battery_mah int")
    profiles = spark.createDataFrame([("SF7", 40.0, 0.05), ("SF9", 40.0, 0.2)], "spreading_factor string, tx_ma double, tx_s double")
    got = {r.device_id: r for r in radio.spreading_factor_advice(frames, devices, profiles).collect()}
    assert {d: (r.snr_median, r.advised_sf) for d, r in got.items()} == {
        "strong": (2.5, "SF7"), "fair": (-2.5, "SF9"), "weak": (-30.0, "SF12"), "unknown": (None, None)}
    assert got["strong"].advised_days > got["strong"].battery_days > 0
    assert got["fair"].advised_days == got["fair"].battery_days
    assert got["weak"].advised_days is None


def test_roster_accuracy_equals_counting_pairs(spark):
    rng = random.Random(5)
    # Few distinct moments, so that uplinks tie and gaps hit the timeout exactly.
    ids = ["eui-0a01", "eui-0a02", "eui-0a03", "plain", "other"]
    ttls = {"n1": 5, "n2": None, "n3": 0}
    sent = [(i, rng.choice(list(ttls)), rng.choice(ids), rng.randrange(0, 900, 2 if i % 2 else 5), rng.choice(["DISCOVER", "ACK"])) for i in range(400)]
    sent += [(400 + i, "n1", rng.choice(ids), rng.randrange(60), rng.choice(["DISCOVER", "ACK"])) for i in range(60)]
    want = {}
    for seq, net, device, t, kind in sent:
        if kind != "DISCOVER":
            continue
        ttl = 300 if ttls[net] is None else ttls[net]
        others = [u for u in sent if u[1] == net and u[2] != device]
        listed = {u[2] for u in others if u[2].startswith("eui-") and u[3] > t - ttl and (u[3], u[0]) <= (t, seq)}
        reachable = {u[2] for u in others if u[3] < t + ttl and (u[3], u[0]) > (t, seq)}
        sums = want.setdefault(net, [0] * 5)
        for i, n in enumerate((1, len(listed), len(reachable), len(listed - reachable), len(reachable - listed))):
            sums[i] += n
    frames = spark.createDataFrame([(s, n, d, at(t), k) for s, n, d, t, k in sent], "seq long, network_id string, device_id string, ts timestamp, message_type string")
    networks = spark.createDataFrame(list(ttls.items()), "network_id string, presence_ttl_s int")
    got = {r.network_id: r for r in presence.roster_accuracy(frames, networks).collect()}
    assert {n: list(r)[1:6] for n, r in got.items()} == want
    assert got["n3"].precision_pct is None and got["n3"].recall_pct is None
    assert got["n1"].precision_pct == pytest.approx(100 * (want["n1"][1] - want["n1"][3]) / want["n1"][1])
