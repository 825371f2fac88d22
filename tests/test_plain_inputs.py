"""Ordinary inputs that must neither stop a job nor change its values."""

from __future__ import annotations

import datetime as dt
from fleetlog.schemas import EVENT_LOG_SCHEMA
from fleetlog.sources import event_log, uplinks

T0 = dt.datetime(2026, 2, 3)
GOOD = '{"end_device_ids":{"device_id":"d"},"uplink_message":{"f_port":1,"frm_payload":"AQ=="}}'


def raw(spark, values):
    rows = [(i, "n", T0 + dt.timedelta(seconds=i), "t", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, network_id string, ts timestamp, topic string, value string")


def test_only_whole_json_objects_are_parsed(spark):
    # The spoiled envelopes are made up for the test.
    got = uplinks.uplink_rejects(raw(spark, [GOOD, GOOD + " xyz", GOOD.replace('"', "'"), f" {GOOD}\n"])).collect()
    assert {(r.seq, r.reject_reason) for r in got} == {(1, got[0].reject_reason), (2, got[0].reject_reason)}


def test_a_quarantine_without_rejects_reads_as_empty(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    uplinks.write_quarantine(uplinks.uplink_rejects(raw(spark, [GOOD])), path)
    assert uplinks.read_quarantine(spark, path).collect() == []


def test_all_digit_ids_and_padded_text_survive_the_sinks(spark, tmp_path):
    row = dict.fromkeys(EVENT_LOG_SCHEMA.fieldNames())
    row |= {"network_id": "0042", "timestamp": T0, "ts": T0, "message_type": "ACK", "source_device_id": " padded ", "target_device_id": "two\nlines"}
    log = spark.createDataFrame([tuple(row[c] for c in EVENT_LOG_SCHEMA.fieldNames())], EVENT_LOG_SCHEMA)
    event_log.write_event_log(log, str(tmp_path / "typed"))
    assert event_log.read_event_log(spark, str(tmp_path / "typed")).first()["network_id"] == "0042"
    event_log.write_event_log_csv(log, str(tmp_path / "csv"))
    back = event_log.read_exported_csv(spark, str(tmp_path / "csv")).collect()
    assert [(r.network_id, r.source_device_id, r.target_device_id) for r in back] == [("0042", " padded ", "two\nlines")]
