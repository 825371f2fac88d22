"""Envelope parsing, validation and frame decoding on hand-built odd rows."""

from __future__ import annotations

import datetime as dt
import json

from fleetlog.sources import uplinks as up

T0 = dt.datetime(2026, 2, 3, 12, 0, 0)


def _env(device="eui-00000000000000aa", payload="AwC7Bw==", rx=None, lora={"spreading_factor": 9}, drop=()):
    # Made-up envelopes in the broker's shape, for the test only.
    msg = {"frm_payload": payload, "rx_metadata": rx if rx is not None else [{"rssi": -88, "snr": 7.5}, {"rssi": -70, "snr": 11}],
           "settings": {"data_rate": {} if lora is None else {"lora": lora}}}
    env = {"end_device_ids": {"device_id": device}, "uplink_message": msg}
    for k in drop:
        if k == "device_id":
            del env["end_device_ids"]["device_id"]
        elif k == "frm_payload":
            del msg["frm_payload"]
        elif k == "rx_metadata":
            del msg["rx_metadata"]
    return json.dumps(env)


CASES = [
    (1, _env(), None),
    (2, _env(payload="AwC7"), None),                      # COMMAND with no body
    (3, _env(payload="AwA="), None),                      # COMMAND of 2 bytes
    (4, _env(payload="AQ=="), None),                      # KEEPALIVE
    (5, _env(payload="AQID"), None),                      # KEEPALIVE with extra bytes
    (6, _env(payload="fw=="), "unknown_type"),            # type 0x7f
    (7, _env(payload="gA=="), "unknown_type"),            # type 0x80
    (8, _env(payload=""), "missing_payload"),
    (9, _env(drop=("frm_payload",)), "missing_payload"),
    (10, _env(payload="@@not-base64!!"), "bad_base64"),
    (11, _env(payload="AQ"), "bad_base64"),               # unpadded
    (12, _env(device=""), "missing_device"),
    (13, _env(drop=("device_id",)), "missing_device"),
    (14, '{"end_device_ids": {"device_id": "eui-00000000000000aa"}, "uplink_m', "bad_json"),
    (15, "", "bad_json"),
    (16, "[1, 2]", "bad_json"),
    (17, _env(rx=[]), None),                              # no gateways
    (18, _env(lora=None), None),                          # FSK: no lora
    (19, _env(lora={"bandwidth": 125000}), None),         # lora without SF
    (20, _env(payload="BA==", rx=[{"rssi": -90, "snr": 0}]), None),  # ACK, SNR exactly 0
]

# Texts that a lenient parser takes for the envelope they begin with; made up for the test.
CASES += [(100 + n, text, "bad_json") for n, text in enumerate([
    _env() + _env(), _env() + "," + _env(), _env() + "],[" + _env(), _env() + ',"value":' + _env(), _env() + '}{"value":' + _env(), _env() + " x}",
    _env(rx=[{"rssi": float("nan")}]), _env().replace('"frm_payload"', "'frm_payload'"), _env().replace('"AwC7Bw=="', "'AwC7Bw=='"), _env()[:-1] + ",}",
])]
CASES += [(200, " \n" + _env() + "\n ", None), (201, _env(rx=[{"rssi": "odd", "snr": 1}], payload="AQ=="), None), (202, _env()[:-1] + ', "list": [[1], [2]]}', None)]


def _raw(spark, extra_copies=(1, 4)):
    rows = [(seq, "net-a", T0 + dt.timedelta(seconds=seq), "v3/net-a@ttn/devices/x/up", v) for seq, v, _ in CASES]
    rows += [r for r in rows if r[0] in extra_copies]      # redelivered exact copies
    return spark.createDataFrame(rows, "seq long, network_id string, ts timestamp, topic string, value string")


def test_rejects_name_the_first_failing_check(spark):
    got = {r["seq"]: (r["reject_reason"], r["type_code"]) for r in up.uplink_rejects(_raw(spark)).collect()}
    want = {seq: reason for seq, _, reason in CASES if reason}
    assert {k: v[0] for k, v in got.items()} == want
    assert got[6][1] == 127 and got[7][1] == 128 and got[10][1] is None


def test_valid_frames_once_per_seq_and_decoded(spark):
    f = {r["seq"]: r for r in up.valid_uplinks(_raw(spark)).collect()}
    assert sorted(f) == [seq for seq, _, reason in CASES if reason is None]
    c = f[1]
    assert (c["message_type"], c["target_address"], bytes(c["body"]).hex(), c["payload_size_bytes"]) == ("COMMAND", "00bb", "07", 4)
    assert (c["spreading_factor"], c["rssi"], c["snr"]) == ("SF9", -88.0, 7.5)
    assert bytes(f[2]["body"]).hex() == "42" and f[2]["target_address"] == "00bb"
    assert f[3]["target_address"] is None and f[3]["body"] is None and f[3]["message_type"] == "COMMAND"
    assert f[5]["message_type"] == "KEEPALIVE" and f[5]["payload_size_bytes"] == 3
    assert f[17]["rssi"] is None and f[17]["snr"] is None
    assert f[18]["spreading_factor"] is None
    assert f[19]["spreading_factor"] == "SF"
    assert f[20]["snr"] == 0.0


def test_parse_and_decode_keep_unknown_types(spark):
    raw = _raw(spark)
    parsed = {r["seq"]: r for r in up.parse_uplinks(raw).collect()}
    assert 14 not in parsed and 12 not in parsed and 13 not in parsed
    assert parsed[10]["payload"] is None and parsed[10]["payload_text"] == "@@not-base64!!"
    assert parsed[17]["gateway_count"] == 0 and parsed[1]["gateway_count"] == 2
    dec = {r["seq"]: r for r in up.decode_frames(up.parse_uplinks(raw)).collect()}
    assert dec[6]["message_type"] == "UNKNOWN_127" and dec[7]["message_type"] == "ROSTER"
    assert dec[1]["payload_hex"] == "0300bb07"
    assert 8 not in dec and 10 not in dec


def test_valid_and_rejected_cover_every_seq_once(spark, sf001):
    from fleetlog.sources.tables import read_table

    raw = read_table(spark, sf001, "uplinks")
    valid = up.valid_uplinks(raw).select("seq")
    rej = up.uplink_rejects(raw).select("seq")
    both = valid.unionByName(rej)
    assert both.count() == both.distinct().count() == raw.select("seq").distinct().count()


def test_kafka_shaped_records_become_landed_uplinks(spark):
    # Made-up broker records for the test only.
    recs = [(bytearray(_env().encode()), T0, 7, "v3/net-k@ttn/devices/eui-00000000000000aa/up")]
    df = spark.createDataFrame(recs, "value binary, timestamp timestamp, offset long, topic string")
    landed = up.from_kafka_records(df)
    r = landed.first()
    assert (r["seq"], r["network_id"], r["ts"]) == (7, "net-k", T0)
    f = up.valid_uplinks(landed).first()
    assert f["message_type"] == "COMMAND" and f["target_address"] == "00bb"
