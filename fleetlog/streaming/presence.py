"""Presence spells over the uplink stream, handed on when they close.

A spell is a run of a device's uplinks with gaps shorter than the network's
presence timeout; it ends ``ttl`` after its last uplink.  A watermark follows the
latest event time at a distance, the lateness that uplinks are allowed.  When it
passes a spell's end, the spell is closed: it leaves the state and is appended to
the table of closed spells, once.  The state holds open spells only.

An uplink that is later than allowed still counts.  If it touches closed spells,
they are taken back, merged with it, and closed again; the table keeps a line for
each spell taken back, so whoever has read it can follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.functions.timeutil import plus_seconds
from fleetlog.operators.presence import with_ttl
from fleetlog.streaming.ingest import ingest_uplinks
from fleetlog.streaming.versions import read_version, versions, write_version

LATENESS_S = 3 * 3600
KEYS = ["network_id", "device_id"]
SPELLS = "network_id string, device_id string, spell_start timestamp, last_uplink timestamp, spell_end timestamp, uplinks long, ttl_s int"
CLOSED = f"{SPELLS}, batch_id long, taken_back boolean"
_COLUMNS = [c.split()[0] for c in SPELLS.split(", ")]
_BEGINNING = -(2**40)


def _at(second: int) -> Column:
    return F.timestamp_seconds(F.lit(second))


def open_spells(spark: SparkSession, path: str, before: int | None = None) -> tuple[DataFrame, int]:
    """Spells not yet closed, and the watermark in seconds.

    A version holds all open spells of the devices that its batch heard, so the
    newest version with a device speaks for it.  Spells that ended before the
    watermark have been closed since.
    """
    whole = versions(spark, f"{path}/open", before, "whole")[-1:]
    written = whole + [v for v in versions(spark, f"{path}/open", before) if not whole or v.batch > whole[0].batch]
    if not written:
        return spark.createDataFrame([], SPELLS), _BEGINNING
    parts = [read_version(spark, v, SPELLS).withColumn("_version", F.lit(v.batch)) for v in written]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    watermark = written[-1].marks[0]
    rows = rows.withColumn("_newest", F.max("_version").over(Window.partitionBy(*KEYS)))
    return rows.filter((F.col("_version") == F.col("_newest")) & (F.col("spell_end") > _at(watermark))).select(*_COLUMNS), watermark


def closed_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Every spell that was ever closed or taken back, in the batch where it was."""
    folders = [v.folder for v in versions(spark, f"{path}/closed", before)]
    return spark.read.schema(CLOSED).parquet(*folders) if folders else spark.createDataFrame([], CLOSED)


def closed_spells(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Closed spells but for those taken back in a later batch."""
    log = closed_log(spark, path, before)
    back = log.filter("taken_back").select(*KEYS, "spell_start", F.col("batch_id").alias("_back"))
    done = log.filter("not taken_back").join(back, [*KEYS, "spell_start"], "left").groupBy(*_COLUMNS, "batch_id").agg(F.max("_back").alias("_back"))
    return done.filter(F.col("_back").isNull() | (F.col("_back") <= F.col("batch_id"))).select(*_COLUMNS)


def merge_spells(items: DataFrame) -> DataFrame:
    """Join spells of a device that lie less than the timeout apart; single uplinks are spells too."""
    w = Window.partitionBy(*KEYS).orderBy("spell_start", "last_uplink")
    reached = F.max("last_uplink").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (plus_seconds(reached, F.col("ttl_s")) <= F.col("spell_start"))
    items = items.withColumn("_new", apart.cast("int")).withColumn("_id", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = items.groupBy(*KEYS, "_id").agg(
        F.min("spell_start").alias("spell_start"), F.max("last_uplink").alias("last_uplink"), F.sum("uplinks").alias("uplinks"), F.max("ttl_s").alias("ttl_s"))
    return merged.withColumn("spell_end", plus_seconds(F.col("last_uplink"), F.col("ttl_s"))).select(*_COLUMNS)


def advance(spark: SparkSession, new_frames: DataFrame, batch_id: int, networks: DataFrame | None, path: str, lateness_s: int = LATENESS_S) -> None:
    """Merge a batch's new frames into the open spells and close what the watermark has passed."""
    latest = new_frames.agg(F.floor(F.unix_micros(F.max("ts")) / 1_000_000)).first()[0]
    if latest is None:
        return
    known, before = open_spells(spark, path, batch_id)
    watermark = max(before, latest - lateness_s)
    heard = with_ttl(new_frames.select(*KEYS, "ts"), networks).select(
        *KEYS, F.col("ts").alias("spell_start"), F.col("ts").alias("last_uplink"), plus_seconds(F.col("ts"), F.col("ttl_s")).alias("spell_end"),
        F.lit(1).cast("long").alias("uplinks"), "ttl_s")
    # Only uplinks before the last watermark can touch a closed spell.
    late = heard.filter(F.col("last_uplink") < _at(before)).select(*KEYS, F.col("spell_start").alias("_ts"), F.col("spell_end").alias("_until"))
    first, last = late.agg(F.min("_ts"), F.max("_until")).first()
    back = None
    if first is not None:
        near = closed_spells(spark, path, batch_id).filter((F.col("spell_end") > F.lit(first)) & (F.col("spell_start") < F.lit(last))).alias("c")
        touched = [F.col(f"c.{k}") == F.col(f"l.{k}") for k in KEYS] + [F.col("_ts") < F.col("c.spell_end"), F.col("_until") > F.col("c.spell_start")]
        back = near.join(late.alias("l"), touched, "left_semi").persist()

    devices = heard.select(*KEYS).distinct()
    items = known.join(devices, KEYS, "left_semi").unionByName(heard)
    merged = merge_spells(items if back is None else items.unionByName(back)).persist()
    over = F.col("spell_end") <= _at(watermark)
    closing = merged.filter(over).unionByName(known.join(devices, KEYS, "left_anti").filter(over)).withColumn("taken_back", F.lit(False))
    if back is not None:
        closing = closing.unionByName(back.withColumn("taken_back", F.lit(True)))
    write_version(closing.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{path}/closed", batch_id)
    write_version(merged.filter(~over), f"{path}/open", batch_id, watermark)
    merged.unpersist()
    if back is not None:
        back.unpersist()


def presence_stream(
    spark: SparkSession,
    source_path: str,
    networks: DataFrame | None,
    spells_path: str,
    frames_path: str,
    rejects_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    lateness_s: int = LATENESS_S,
    compact_every: int = 20,
    available_now: bool = True,
):
    """Run ingest and keep the spells under ``spells_path`` current; returns the started query.

    Every ``compact_every`` batches the open spells are written as a whole, so a
    batch reads few folders of state.
    """

    def on_frames(new_frames: DataFrame, batch_id: int) -> None:
        advance(spark, new_frames, batch_id, networks, spells_path, lateness_s)
        if (batch_id + 1) % compact_every == 0:
            rows, watermark = open_spells(spark, spells_path, batch_id + 1)
            write_version(rows, f"{spells_path}/open", batch_id, watermark, prefix="whole")

    return ingest_uplinks(
        spark, source_path, frames_path, rejects_path, checkpoint_path,
        max_files_per_trigger=max_files_per_trigger, on_frames=on_frames, available_now=available_now)


def read_spells(spark: SparkSession, spells_path: str) -> DataFrame:
    """All spells so far; ``closed`` tells those that were handed on from those still open."""
    done = closed_spells(spark, spells_path).withColumn("closed", F.lit(True))
    return done.unionByName(open_spells(spark, spells_path)[0].withColumn("closed", F.lit(False)))
