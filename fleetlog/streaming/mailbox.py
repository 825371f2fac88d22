"""Command mailboxes kept current over the uplink stream.

A command waits in its recipient's mailbox until one of the recipient's uplinks
releases it.  Uplinks may land hours late, and a late one can change which device
an address reached, which command an uplink released, and all that follows.  So
the server's state is written down at regular marks in event time: who is
registered and which commands wait.  A batch goes back to the last mark before
its earliest uplink and works out everything from there on again, with the same
set-based operators as a batch job.  Its work grows with how late the uplinks
are, not with the history.

Every batch writes a version of the deliveries that replaces what earlier versions
say from its mark on.  Versions are new folders that name the batch and the mark;
a replayed batch writes another one, so a restart neither loses nor repeats a
command.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.timeutil import utc_day
from fleetlog.operators import mailbox, registry
from fleetlog.session import stored
from fleetlog.streaming.ingest import ingest_uplinks
from fleetlog.streaming.versions import Version, read_version, versions, write_version

MARK_S = 3600
DELIVERIES = ("network_id string, command_seq long, sender_id string, recipient_id string, body binary, queued_ts timestamp, "
              "delivery_seq long, delivery_type string, delivered_ts timestamp, wait_s double")
STATE = ("mark long, part string, network_id string, device_id string, ts timestamp, seq long, "
         f"entered {registry.PLACE}, sender_id string, body binary")
#: Stands for the start of a stream that has no mark yet, in seconds.
BEGINNING = -(2**40)


def resume_from(written: list[Version], earliest: int, mark_s: int) -> tuple[Version | None, int]:
    """The latest mark up to the second ``earliest`` whose state still holds, and the version that has it.

    A version's marks are where it starts and the last one it holds the state
    for; from its start on, nothing that earlier versions say holds any more.
    """
    for v in reversed(written):
        start, last = v.marks
        mark = min(earliest, last) // mark_s * mark_s
        if mark > start:
            return v, mark
        earliest = min(earliest, start)
    return None, BEGINNING


def _at(second: int) -> Column:
    return F.timestamp_seconds(F.lit(second))


def waiting_commands(state: DataFrame) -> DataFrame:
    """The commands that wait in ``state``, as :func:`mailbox.deliver_commands` takes them."""
    return state.filter("part = 'mailbox'").select(
        "network_id", "ts", "seq", F.col("sender_id").alias("device_id"), F.col("device_id").alias("target_device_id"), "body")


def deliveries_after(frames: DataFrame, kept: DataFrame, state: DataFrame | None) -> DataFrame:
    """Deliveries of all commands that wait in ``state`` or are sent in ``frames``; ``kept`` are the frames' registry stays."""
    aimed = registry.resolve_targets(frames, registry.spells_of(kept)).filter("target_id is not null")
    commands = aimed.join(frames.select("seq", "body"), "seq").select(
        "network_id", "ts", "seq", F.col("sender_id").alias("device_id"), F.col("target_id").alias("target_device_id"), "body")
    if state is not None:
        commands = commands.unionByName(waiting_commands(state))
    return mailbox.deliver_commands(frames, commands).select(
        "network_id", F.col("enqueue_seq").alias("command_seq"), "sender_id", "recipient_id", "body", F.col("enqueued_ts").alias("queued_ts"),
        F.col("release_seq").alias("delivery_seq"), F.col("release_type").alias("delivery_type"), "delivered_ts", "wait_s")


def states(kept: DataFrame, found: DataFrame, start: int, last: int, mark_s: int) -> DataFrame:
    """Who is registered and which commands wait at each mark after ``start`` up to ``last``.

    A mark's state is that before any uplink from the mark on.  An uplink speaks
    for its device until the next one or the eviction, a command waits until its
    delivery.
    """

    def marks(since: str, *until: str) -> Column:
        floor = lambda t: F.floor(F.unix_micros(t) / (mark_s * 1_000_000)).cast("long") * mark_s
        first, end = F.greatest(floor(F.col(since)), F.lit(start)) + mark_s, F.least(F.lit(last), *[floor(F.col(u)) for u in until])
        return F.explode(F.when(end >= first, F.sequence(first, end, F.lit(mark_s).cast("long")))).alias("mark")

    nothing = lambda kind, name: F.lit(None).cast(kind).alias(name)
    devices = kept.select(
        marks("ts", "following.ts", "evicted.ts"), F.lit("registry").alias("part"), "network_id", "device_id", "ts", "seq", "entered",
        nothing("string", "sender_id"), nothing("binary", "body"))
    queues = found.select(
        marks("queued_ts", "delivered_ts"), F.lit("mailbox").alias("part"), "network_id", F.col("recipient_id").alias("device_id"),
        F.col("queued_ts").alias("ts"), F.col("command_seq").alias("seq"), nothing(registry.PLACE, "entered"), "sender_id", "body")
    return devices.unionByName(queues)


def advance(spark: SparkSession, new_frames: DataFrame, batch_id: int, networks: DataFrame | None, frames_path: str, path: str, mark_s: int = MARK_S) -> None:
    """Bring deliveries and states up to date with the frames that a batch added to the frames table."""
    first, last = new_frames.agg(*[F.floor(F.unix_micros(f("ts")) / 1_000_000) for f in (F.min, F.max)]).first()
    if first is None:
        return
    written = versions(spark, f"{path}/state", before=batch_id)
    holder, start = resume_from(written, first, mark_s)
    last = max([last // mark_s * mark_s, *[v.marks[1] for v in written]])
    frames = spark.read.parquet(frames_path)
    state = registered = None
    if holder is not None:
        frames = frames.filter((F.col("date") >= utc_day(_at(start))) & (F.col("ts") >= _at(start)))
        state = read_version(spark, holder, STATE).filter(F.col("mark") == start)
        registered = state.filter("part = 'registry'")
    kept = stored(registry.stays(frames, networks, registered), "registry-stays")
    done = write_version(deliveries_after(frames, kept, state), f"{path}/deliveries", batch_id, start)
    found = read_version(spark, done, DELIVERIES)
    write_version(states(kept, found, start, last, mark_s), f"{path}/state", batch_id, start, last)


def read_deliveries(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """One row per queued command, with its delivery if there was one.

    A version speaks for what it saw delivered before any later version starts.
    Later versions hold everything else again.
    """
    settled = versions(spark, f"{path}/deliveries", before, "settled")[-1:]
    written = settled + [v for v in versions(spark, f"{path}/deliveries", before) if not settled or v.batch > settled[0].batch]
    parts, until = [], None
    for v in reversed(written):
        if until is None or v.marks[0] < until:
            rows = read_version(spark, v, DELIVERIES)
            parts.append(rows if until is None else rows.filter(F.col("delivered_ts") < _at(until)))
            until = v.marks[0] if until is None else min(until, v.marks[0])
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], DELIVERIES)


def mailbox_stream(
    spark: SparkSession,
    source_path: str,
    networks: DataFrame | None,
    path: str,
    frames_path: str,
    rejects_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    mark_s: int = MARK_S,
    compact_every: int = 50,
    available_now: bool = True,
):
    """Run ingest and keep the deliveries under ``path`` current; returns the started query.

    Every ``compact_every`` batches the versions so far are written as one, so a
    read opens few folders.
    """

    def on_frames(new_frames: DataFrame, batch_id: int) -> None:
        advance(spark, new_frames, batch_id, networks, frames_path, path, mark_s)
        if (batch_id + 1) % compact_every == 0:
            write_version(read_deliveries(spark, path, batch_id + 1), f"{path}/deliveries", batch_id, BEGINNING, prefix="settled")

    return ingest_uplinks(
        spark, source_path, frames_path, rejects_path, checkpoint_path,
        max_files_per_trigger=max_files_per_trigger, on_frames=on_frames, available_now=available_now)
