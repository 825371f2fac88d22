"""The streaming mailbox against the batch job, with late uplinks, restarts and replayed batches."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fleetlog.plans import catalog
from fleetlog.sources.tables import read_table
from fleetlog.streaming import ingest
from fleetlog.streaming import mailbox as live

from conftest import assert_same_rows, spark_rows


def _expected(spark, folder):
    want = catalog.uplink_command_deliveries(spark, folder)
    return want.select(
        "network_id", F.col("enqueue_seq").alias("command_seq"), "sender_id", "recipient_id", F.col("enqueued_ts").alias("queued_ts"),
        F.col("release_seq").alias("delivery_seq"), F.col("release_type").alias("delivery_type"), "delivered_ts", "wait_s")


def test_a_replayed_batch_changes_nothing(spark, sf0001):
    raw, networks = read_table(spark, sf0001, "uplinks"), read_table(spark, sf0001, "networks")
    work = tempfile.mkdtemp(prefix="mailboxes-")
    frames, rejects, out = (os.path.join(work, p) for p in ("frames", "rejects", "mailboxes"))
    held = F.xxhash64("seq") % 20 == 0  # a twentieth of the uplinks lands after all others, up to a week late
    step = lambda new, batch: live.advance(spark, new, batch, networks, frames, out)
    for batch, rows in ((0, raw.filter(~held)), (0, raw.filter(~held)), (1, raw.filter(held)), (1, raw.filter(held))):
        ingest.ingest_batch(spark, rows, batch, frames, rejects, step)
    columns, want = spark_rows(_expected(spark, sf0001))
    assert_same_rows(spark_rows(live.read_deliveries(spark, out), columns)[1], want)
