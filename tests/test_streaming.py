"""Streams equal batch results, across several micro-batches, a restart and replayed batches."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fleetlog.operators import presence
from fleetlog.sources import uplinks as up
from fleetlog.sources.event_log import load_event_logs
from fleetlog.sources.tables import read_table
from fleetlog.streaming import event_log as streamed
from fleetlog.streaming import ingest
from fleetlog.streaming import presence as live

from conftest import assert_same_rows, spark_rows


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, in ``key`` order, so a stream sees several batches."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        d = df
        if edges[i] is not None:
            d = d.filter(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            d = d.filter(F.col(key) <= edges[i + 1])
        d.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _stage(src_parts, dest, upto):
    """Expose the first ``upto`` parts to the stream by copying their files into ``dest``."""
    import shutil

    os.makedirs(dest, exist_ok=True)
    for i, p in enumerate(src_parts[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(dest, f"{i}-{f}")):
                shutil.copy(os.path.join(p, f), os.path.join(dest, f"{i}-{f}"))


def test_ingest_restart_neither_loses_nor_repeats(spark, sf0001):
    raw = read_table(spark, sf0001, "uplinks")
    work = tempfile.mkdtemp(prefix="ingest-")
    parts = _split(raw, os.path.join(work, "parts"), 4, "seq")
    src = os.path.join(work, "landing")
    paths = [os.path.join(work, p) for p in ("frames", "rejects", "ckpt")]
    _stage(parts, src, 2)
    ingest.ingest_uplinks(spark, src, *paths, max_files_per_trigger=1).awaitTermination()
    _stage(parts, src, 4)
    ingest.ingest_uplinks(spark, src, *paths, max_files_per_trigger=1).awaitTermination()
    frames = ingest.read_frames(spark, paths[0])
    assert frames.count() == frames.select("seq").distinct().count()
    _, got = spark_rows(frames.drop("payload", "body"))
    _, want = spark_rows(up.valid_uplinks(raw).drop("payload", "body"))
    assert_same_rows(got, want)
    rej = ingest.read_rejects(spark, paths[1])
    assert rej.count() == up.uplink_rejects(raw).count()


def test_replayed_batch_is_written_once(spark, sf0001):
    raw = read_table(spark, sf0001, "uplinks")
    work = tempfile.mkdtemp(prefix="replay-")
    fpath, rpath = os.path.join(work, "frames"), os.path.join(work, "rejects")
    ingest.ingest_batch(spark, raw, 0, fpath, rpath)
    ingest.ingest_batch(spark, raw, 0, fpath, rpath)
    ingest.ingest_batch(spark, raw, 1, fpath, rpath)
    assert ingest.read_frames(spark, fpath).count() == up.valid_uplinks(raw).count()


def _spells_after(spark, folder, lateness_s, backwards=False):
    """Presence stream over three files in landing order, or the last one first, with a restart after the second."""
    raw = read_table(spark, folder, "uplinks")
    work = tempfile.mkdtemp(prefix="spells-")
    parts = _split(raw, os.path.join(work, "parts"), 3, "seq")
    parts = parts[::-1] if backwards else parts
    paths = [os.path.join(work, p) for p in ("spells", "frames", "rejects", "checkpoint")]
    for upto in (2, 3):
        _stage(parts, os.path.join(work, "landing"), upto)
        live.presence_stream(
            spark, os.path.join(work, "landing"), read_table(spark, folder, "networks"), *paths,
            max_files_per_trigger=1, lateness_s=lateness_s, compact_every=2).awaitTermination()
    return paths[0]


def test_presence_stream_hands_on_each_closed_spell_once(spark, sf0001):
    want = presence.presence_spells(up.valid_uplinks(read_table(spark, sf0001, "uplinks")), read_table(spark, sf0001, "networks"))
    columns, want_rows = spark_rows(want)
    path = _spells_after(spark, sf0001, 4 * 3600)
    got = live.read_spells(spark, path)
    assert_same_rows(spark_rows(got, columns)[1], want_rows)
    log = live.closed_log(spark, path)
    assert log.filter("taken_back").count() == 0  # nothing lands later than allowed
    assert log.count() == log.select("network_id", "device_id", "spell_start").distinct().count() == got.filter("closed").count()
    latest = want.agg(F.max("last_uplink")).first()[0]
    assert got.filter("closed").count() == want.filter(F.col("spell_end") <= F.lit(latest) - F.expr("INTERVAL 4 HOURS")).count() > 0


def test_presence_stream_takes_closed_spells_back_for_later_uplinks(spark, sf0001):
    want = presence.presence_spells(up.valid_uplinks(read_table(spark, sf0001, "uplinks")), read_table(spark, sf0001, "networks"))
    columns, want_rows = spark_rows(want)
    path = _spells_after(spark, sf0001, 0, backwards=True)
    assert_same_rows(spark_rows(live.read_spells(spark, path), columns)[1], want_rows)
    assert live.closed_log(spark, path).filter("taken_back").count() > 0


def _landed_lines(spark, lines):
    """Three files of log lines in any order; the last one also repeats lines of the first."""
    work = tempfile.mkdtemp(prefix="lines-")
    parts = _split(lines.withColumn("_k", F.xxhash64(*lines.columns)), os.path.join(work, "parts"), 3, "_k")
    repeats = os.path.join(work, "parts", "repeats")
    spark.read.parquet(parts[0]).limit(40).coalesce(1).write.parquet(repeats)
    return work, [*parts, repeats]


def test_streamed_log_equals_the_loaded_one(spark, sf0001):
    lines = read_table(spark, sf0001, "server_log")
    work, parts = _landed_lines(spark, lines)
    paths = [os.path.join(work, p) for p in ("lines", "log", "checkpoint")]
    for upto in (1, 4):
        _stage(parts, os.path.join(work, "landing"), upto)
        streamed.event_log_stream(spark, os.path.join(work, "landing"), *paths, max_files_per_trigger=1).awaitTermination()
    streamed.append_lines(spark, spark.read.parquet(parts[0]), 0, paths[0], paths[1])  # the first batch runs again
    columns, got = spark_rows(streamed.read_streamed_log(spark, paths[1]))
    assert_same_rows(got, spark_rows(load_event_logs(lines, number_rows=False), columns)[1])


def test_late_originals_and_late_copies_across_batches(spark, sf0001):
    raw = read_table(spark, sf0001, "uplinks")
    work = tempfile.mkdtemp(prefix="late-")
    fpath, rpath = os.path.join(work, "frames"), os.path.join(work, "rejects")
    held = F.xxhash64("seq") % 10 == 0
    # Batch 0 lacks a tenth of the uplinks; batch 1 brings them late together with copies of batch-0 rows.
    ingest.ingest_batch(spark, raw.filter(~held), 0, fpath, rpath)
    ingest.ingest_batch(spark, raw.filter(held).unionByName(raw.filter(~held).limit(300)), 1, fpath, rpath)
    frames = ingest.read_frames(spark, fpath)
    assert frames.count() == frames.select("seq").distinct().count() == up.valid_uplinks(raw).count()
    rejects = ingest.read_rejects(spark, rpath)
    assert rejects.count() == up.uplink_rejects(raw).count()
