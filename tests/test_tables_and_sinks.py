"""Registry merge, CSV round trip, late arrivals, approximations and box statistics."""

from __future__ import annotations

import csv
import glob
import math
import os
import tempfile

import numpy as np
from fleetlog.sources import event_log
from fleetlog.sources.tables import read_table

from conftest import assert_same_rows, spark_rows


def test_export_round_trip(spark, sf0001):
    log = event_log.load_event_logs(read_table(spark, sf0001, "server_log"), number_rows=False)
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    event_log.write_event_log_csv(log, out)
    event_log.write_event_log_csv(log.limit(5), out)
    back = event_log.read_exported_csv(spark, out)
    assert back.count() == log.count() + 5
    files = glob.glob(os.path.join(out, "network_id=*", "*.csv"))
    assert files
    with open(files[0], newline="") as fh:
        header = next(csv.reader(fh))
    assert header == ["timestamp", "message_type", "source_device_id", "target_device_id", "success", "spreading_factor",
                      "rssi", "snr", "end_to_end_delay_ms", "session_id", "payload_size_bytes", "server_timestamp"]
    reparsed = event_log.load_event_logs(back.withColumnRenamed("network_id", "capture"), number_rows=False)
    cols = ["network_id", "timestamp", "message_type", "success", "rssi", "snr", "end_to_end_delay_ms",
            "payload_size_bytes", "server_timestamp", "session_id"]
    _, a = spark_rows(reparsed.dropDuplicates(), cols)
    _, b = spark_rows(log, cols)
    assert_same_rows(a, b)


def test_csv_logs_with_padding_blank_lines_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(event_log.LOG_COLUMNS)
    # Made-up log lines: a padded timestamp, a line break inside a quoted value, a blank line and Windows line ends.
    lines = [header, " 2026-02-03 08:00:00.125,KEEPALIVE,eui-1,,True,SF7,-80,7.5,,,1,1770120000.125000",
             '2026-02-03 08:00:01.000,KEEPALIVE,"eui-\n2",,True,SF7,n/a,,,,1,1770120001.000000', ",,,,,,,,,,,", ""]
    with open(os.path.join(folder, "lab-1.csv"), "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    log = event_log.load_event_logs(event_log.read_event_log_csv(spark, folder)).orderBy("seq").collect()
    assert [(r.network_id, r.source_device_id, r.rssi, r.snr, r.payload_size_bytes) for r in log] == [("lab-1", "eui-1", -80.0, 7.5, 1), ("lab-1", "eui-\n2", None, None, 1)]
    assert [r.timestamp.isoformat() for r in log] == ["2026-02-03T08:00:00.125000", "2026-02-03T08:00:01"]
