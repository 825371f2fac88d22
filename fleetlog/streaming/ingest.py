"""Streaming ingest of landed uplinks into a frames table and a quarantine.

Each micro-batch is parsed and validated once; valid uplinks become decoded
frames in a table partitioned by UTC date, invalid ones go to a quarantine
with their reason.  Writes are idempotent: a batch keeps only the ``seq``
values that earlier batches did not write, so a batch replayed after a
restart, or a redelivered copy landing in a later batch, is written once.
Landing order is ascending ``seq``, so a per-batch high-water mark settles
almost every row without reading the table; only rows at or below it are
looked up (see :func:`append_new`).  Together with the query checkpoint, a restart neither loses nor
repeats an uplink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.timeutil import utc_day
from fleetlog.sources import uplinks as up


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _has_data(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return fs.exists(p) and any(s.getPath().getName().startswith("date=") for s in fs.listStatus(p))


def _marks_path(path: str) -> str:
    return f"{path}/_marks"


def _high_water_mark(spark: SparkSession, path: str, batch_id: int):
    """Greatest ``seq`` written by batches before ``batch_id`` (a tiny side table), or None."""
    jvm, p, fs = _fs(spark, _marks_path(path))
    if not fs.exists(p):
        return None
    row = (
        spark.read.parquet(_marks_path(path)).filter(F.col("batch_id") < batch_id).agg(F.max("max_seq").alias("m")).first()
    )
    return row["m"]


def _begun_before(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether an earlier run began this batch; leaves a mark that this one did."""
    _, p, fs = _fs(spark, f"{path}/_begun/{batch_id}")
    return not fs.createNewFile(p)


def append_new(spark: SparkSession, rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append the rows whose ``seq`` earlier batches did not write; return them.

    ``rows`` must carry ``date`` and ``seq`` and hold each ``seq`` once.  A
    side table keeps each batch's greatest written ``seq``: rows above the
    previous batches' mark cannot have been written yet; only rows at or
    below it (redelivered copies, out-of-order landings) are looked up in the
    table, pruned to their dates and ``seq`` range, in files sorted by
    ``seq`` so Parquet statistics skip most row groups.  Rows this same batch
    already wrote (a replay after a crash) are not written twice, and the
    returned rows are the same on every replay; only a replayed batch looks
    for its own rows in the table.
    """
    import uuid

    rows = arrived = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    hwm = _high_water_mark(spark, path, batch_id)
    if hwm is not None and _has_data(spark, path):
        suspects = rows.filter(F.col("seq") <= F.lit(hwm))
        probe = suspects.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.collect_set("date").alias("dates")).first()
        fresh = rows.filter(F.col("seq") > F.lit(hwm))
        if probe["lo"] is None:
            rows = fresh
        else:
            seen = spark.read.parquet(path).filter(
                F.col("date").isin(list(probe["dates"])) & F.col("seq").between(probe["lo"], probe["hi"])
                & (F.col("batch_id") < batch_id)
            ).select("date", "seq")
            rows = fresh.unionByName(suspects.join(seen, ["date", "seq"], "left_anti")).persist()
    to_write = rows
    if _begun_before(spark, path, batch_id) and _has_data(spark, path):
        replayed = spark.read.parquet(path).filter(F.col("batch_id") == batch_id).select("date", "seq")
        to_write = rows.join(replayed, ["date", "seq"], "left_anti")
    to_write.sortWithinPartitions("date", "seq").write.mode("append").partitionBy("date").parquet(path)
    top = rows.agg(F.max("seq").alias("m")).first()["m"]
    if top is not None:
        spark.createDataFrame([(batch_id, top)], "batch_id long, max_seq long").write.mode("errorifexists").parquet(
            f"{_marks_path(path)}/batch={batch_id}.{uuid.uuid4().hex[:10]}"
        )
    if rows is not arrived:
        arrived.unpersist()
    return rows


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    frames_path: str,
    rejects_path: str,
    on_frames: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Validate one micro-batch of landed uplinks and write frames and rejects."""
    classified = up.classify_uplinks(batch).withColumn("date", utc_day(F.col("ts"))).persist()
    kept = []
    try:
        # Copies of a seq are exact, so a whole-row distinct (a hash aggregate) keeps one.
        frames = up.to_frames(classified, extra=["date"]).dropDuplicates()
        new_frames = append_new(spark, frames, frames_path, batch_id)
        kept.append(new_frames)
        rejects = up.to_rejects(classified).withColumn("date", utc_day(F.col("ts"))).dropDuplicates()
        kept.append(append_new(spark, rejects, rejects_path, batch_id))
        if on_frames is not None:
            on_frames(new_frames, batch_id)
    finally:
        for df in kept:
            df.unpersist()
        classified.unpersist()


def ingest_uplinks(
    spark: SparkSession,
    source_path: str,
    frames_path: str,
    rejects_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    on_frames: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
):
    """Run the ingest stream over ``source_path``; returns the started query.

    With ``available_now`` the query processes everything present and stops;
    call ``awaitTermination()`` on the result.  Otherwise it keeps running.
    """
    stream = up.read_uplinks(spark, source_path, streaming=True, fmt=fmt, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, frames_path, rejects_path, on_frames)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_frames(spark: SparkSession, frames_path: str) -> DataFrame:
    """The frames table written by :func:`ingest_uplinks`, in the frames column order."""
    return spark.read.parquet(frames_path).select(*up.FRAME_COLUMNS)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The quarantine written by :func:`ingest_uplinks`."""
    return up.read_quarantine(spark, rejects_path)
