"""The presence registry of the message server, worked out from uplinks alone.

A device enters the registry with an uplink and stays until a roster request (a
DISCOVER of any device of its network) finds it silent for longer than the
network's timeout.  The order of entry decides which device an ambiguous address
reaches and in which order rosters list their peers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions import ordering
from fleetlog.functions.frames import device_address
from fleetlog.functions.timeutil import plus_seconds
from fleetlog.operators.presence import with_ttl
from fleetlog.session import stored

#: What a command without a body carries, in hex.
EMPTY_BODY = "42"
_DEVICE = ["network_id", "device_id"]


PLACE = "struct<ts:timestamp,seq:bigint>"


def stays(frames: DataFrame, networks: DataFrame | None, registered: DataFrame | None = None) -> DataFrame:
    """Each uplink with ``entered``, the place of its spell's first uplink, and ``evicted``, the request that ended the spell with it.

    ``following`` is the place of the device's next uplink.  ``registered`` holds
    the devices in the registry before the first of ``frames``, by their last
    uplink: ``network_id, device_id, ts, seq, entered``.  These uplinks are
    returned too.
    """
    base = frames.select("network_id", "device_id", "ts", "seq", "message_type", F.lit(None).cast(PLACE).alias("known"))
    if registered is not None:
        base = base.unionByName(registered.select("network_id", "device_id", "ts", "seq", F.lit(None).cast("string").alias("message_type"), F.col("entered").alias("known")))
    base = with_ttl(base, networks)
    order = Window.partitionBy(*_DEVICE).orderBy("ts", "seq")
    # Only a device that stays silent for the timeout can be evicted.  The request that does it is the first one at or
    # after its uplink plus the timeout: both are numbered in one scan over the requests.
    due_at = plus_seconds(F.col("ts"), F.col("ttl_s"))
    silent = base.withColumn("following", F.lead(F.struct("ts", "seq")).over(order)).filter(F.col("following").isNull() | (F.col("following.ts") >= due_at))
    own = ["ts", "seq", "device_id", "following"]
    requests = base.filter(F.col("message_type") == "DISCOVER").select(
        "network_id", F.col("ts").alias("at"), F.col("seq").alias("place"), F.lit(1).alias("counts"), "ts", "seq", "device_id", F.lit(None).cast(PLACE).alias("following"))
    due = stored(silent.select(
        "network_id", due_at.alias("at"), F.when(F.col("ttl_s") > 0, F.lit(-1)).otherwise(F.col("seq")).alias("place"), F.lit(0).alias("counts"), *own), "silences")
    line = ordering.running_sum(requests.unionByName(due), ["network_id"], "at", ["place", "counts"], F.col("counts"), "n")
    numbered = line.filter("counts = 1").select("network_id", "n", F.struct("ts", "seq").alias("request"))
    ended = line.filter("counts = 0").select("network_id", *own, (F.col("n") + 1).alias("n")).join(numbered, ["network_id", "n"])
    ended = ended.filter(F.col("following").isNull() | (F.col("request") < F.col("following")))
    # Each eviction stands in its device's line right after the last uplink before it.
    uplinks = base.select(*_DEVICE, "ts", "seq", "known", F.lit(None).cast(PLACE).alias("request"), F.lit(None).cast(PLACE).alias("following"))
    kept = uplinks.unionByName(ended.select(*_DEVICE, "ts", "seq", F.lit(None).cast(PLACE).alias("known"), "request", "following"))
    order = order.orderBy("ts", "seq", F.col("request").isNotNull())
    kept = kept.withColumns({
        "_next": F.lead(F.struct("ts", "seq", "request", "following")).over(order),
        "_start": F.when(F.lag("seq").over(order).isNull() | F.lag("request").over(order).isNotNull(), F.coalesce("known", F.struct("ts", "seq")))})
    kept = kept.withColumn("entered", F.last("_start", ignorenulls=True).over(order)).filter("request is null")
    evicted = F.col("_next.request")
    following = F.when(evicted.isNotNull(), F.col("_next.following")).when(F.col("_next").isNotNull(), F.struct(F.col("_next.ts").alias("ts"), F.col("_next.seq").alias("seq")))
    return kept.select(*_DEVICE, "ts", "seq", "entered", evicted.alias("evicted"), following.alias("following"))


def registry_spells(frames: DataFrame, networks: DataFrame | None = None) -> DataFrame:
    """One row per stay of a device in the registry: when it entered, was last heard and was evicted.

    The eviction columns are null for a device still registered at the end.
    """
    return spells_of(stays(frames, networks))


def spells_of(kept: DataFrame) -> DataFrame:
    """:func:`registry_spells` from :func:`stays`."""
    spells = kept.groupBy(*_DEVICE, "entered").agg(
        F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("uplinks"), F.max("evicted").alias("evicted"))
    return spells.select(
        "network_id", "device_id", F.col("entered.seq").alias("entered_seq"), F.col("entered.ts").alias("entered_ts"), "last_seen", "uplinks",
        F.col("evicted.seq").alias("evicted_seq"), F.col("evicted.ts").alias("evicted_ts"))


def resolve_targets(frames: DataFrame, spells: DataFrame) -> DataFrame:
    """The device each COMMAND was aimed at: of those registered with its address, the one registered longest.

    ``candidates`` above 1 marks an ambiguous address; without candidates
    ``target_id`` is null.
    """
    commands = frames.filter(F.col("message_type") == "COMMAND").select("seq", "network_id", "ts", F.col("device_id").alias("sender_id"), "target_address")
    spells = spells.withColumn("address", device_address(F.col("device_id"))).filter("address is not null")
    devices = spells.select("network_id", "device_id", F.col("address").alias("target_address")).distinct()
    # Each command meets every device of its address once, in that device's own line of spells.
    sent = commands.join(devices, ["network_id", "target_address"]).select(
        *_DEVICE, F.struct("ts", "seq").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("struct<entered:struct<ts:timestamp,seq:bigint>,evicted:struct<ts:timestamp,seq:bigint>>").alias("spell"))
    evicted = F.when(F.col("evicted_seq").isNotNull(), F.struct(F.col("evicted_ts").alias("ts"), F.col("evicted_seq").alias("seq")))
    entered = F.struct(F.col("entered_ts").alias("ts"), F.col("entered_seq").alias("seq"))
    stays = spells.select(*_DEVICE, entered.alias("at"), F.lit(0).alias("kind"), F.struct(entered.alias("entered"), evicted.alias("evicted")).alias("spell"))
    line = Window.partitionBy(*_DEVICE).orderBy("at", "kind")
    met = sent.unionByName(stays).withColumn("spell", F.last("spell", ignorenulls=True).over(line)).filter("kind = 1")
    met = met.filter(F.col("spell").isNotNull() & (F.col("spell.evicted").isNull() | (F.col("spell.evicted") > F.col("at"))))
    found = met.groupBy(F.col("at.seq").alias("seq")).agg(F.min_by("device_id", "spell.entered").alias("target_id"), F.count(F.lit(1)).alias("candidates"))
    return commands.join(found, "seq", "left").withColumn("candidates", F.coalesce("candidates", F.lit(0)).cast("bigint"))


def in_registry_order(members: DataFrame, kept: DataFrame, device: str = "peer_id", seen: str = "peer_last_seen") -> DataFrame:
    """``members`` with ``entered``, the place in the registry that a device had when it was last seen; ``kept`` are the frames' :func:`stays`.

    Members are peers of a roster, or uplinks from which rosters are yet to be made.
    """
    # Of uplinks at one moment, the last one tells.
    last = kept.filter(F.col("following").isNull() | (F.col("following.ts") > F.col("ts")))
    entry = last.select("network_id", F.col("device_id").alias(device), F.col("ts").alias(seen), "entered")
    return members.join(entry, ["network_id", device, seen], "left")


def build_rosters(members: DataFrame) -> DataFrame:
    """ROSTER frames: byte 0x80, then the two address bytes of each addressable peer in order of ``entered``."""
    peers = F.sort_array(F.collect_list(F.when(F.col("address").isNotNull(), F.struct("entered", "address"))))
    within = ["bucket"] if "bucket" in members.columns else []
    rosters = members.groupBy("request_seq", *within, "network_id", "requester_id", "request_ts").agg(peers.alias("peers"))
    packed = F.unhex(F.concat(F.lit("80"), F.array_join("peers.address", "")))
    return rosters.select("network_id", "request_seq", "requester_id", "request_ts", packed.alias("roster"))


def decode_rosters(rosters: DataFrame) -> DataFrame:
    """The numbered peer addresses of each roster frame, as the requesting device shows them; none for a frame without peers."""
    digits = F.lower(F.hex("roster"))
    peers = F.regexp_extract_all(F.substring(digits, 3, 1 << 30), F.lit("([0-9a-f]{4})"), 1)
    return rosters.filter(digits.startswith("80")).select(
        "network_id", "request_seq", F.col("requester_id").alias("recipient_id"), F.posexplode(peers).alias("peer_index", "address"))


def downlink_outbox(rosters: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Broker messages for what devices are sent: topic ``v3/<network>@ttn/devices/<id>/down/push`` and a JSON body.

    A DISCOVER that releases a queued command gets the command in place of its
    roster.  The body holds port 1, the payload in base64 and priority NORMAL.
    """
    commands = deliveries.filter("release_seq is not null").select(
        "network_id", F.col("delivered_ts").alias("ts"), F.col("release_seq").alias("seq"), F.col("recipient_id").alias("device_id"),
        F.concat(F.unhex(F.lit("03")), F.coalesce("body", F.unhex(F.lit(EMPTY_BODY)))).alias("payload"))
    lists = rosters.select("network_id", F.col("request_ts").alias("ts"), F.col("request_seq").alias("seq"), F.col("requester_id").alias("device_id"), F.col("roster").alias("payload"))
    sent = lists.join(commands.select("seq"), "seq", "left_anti").unionByName(commands)
    text = F.regexp_replace(F.base64("payload"), r"\s", "")
    message = F.struct(F.lit(1).alias("f_port"), text.alias("frm_payload"), F.lit("NORMAL").alias("priority"))
    topic = F.concat(F.lit("v3/"), "network_id", F.lit("@ttn/devices/"), "device_id", F.lit("/down/push"))
    return sent.select("network_id", "ts", "seq", topic.alias("topic"), F.to_json(F.struct(F.array(message).alias("downlinks"))).alias("value"))
