"""Device presence: last seen, activity intervals and spells, active counts, rosters.

A device is active from each valid uplink until its next uplink or the
network's presence timeout (``presence_ttl_s``, 300 s when unset).  Per-device
windows are bounded by how often one radio may transmit.  Counting active
devices uses a difference array over time (never pairs of rows), and roster
membership joins requests to intervals on ``(network_id, time bucket)`` with
the bucket as wide as the timeout, so each interval meets at most two buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions import ordering
from fleetlog.functions.frames import device_address
from fleetlog.functions.timeutil import plus_seconds, seconds_between, utc_day
from fleetlog.sources.uplinks import FRAMES_SQL

DEFAULT_TTL_S = 300

# Places before and after every uplink of the same moment, in an order by (ts, seq).
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1


def with_ttl(frames: DataFrame, networks: DataFrame | None) -> DataFrame:
    """Add ``ttl_s``: the network's presence timeout, or the 300 s default.

    ``networks`` is a registry dimension; Spark broadcasts it when its file
    statistics show it is small and shuffles it otherwise.
    """
    if networks is None:
        return frames.withColumn("ttl_s", F.lit(DEFAULT_TTL_S))
    ttl = networks.select("network_id", F.col("presence_ttl_s").alias("_ttl"))
    return frames.join(ttl, on="network_id", how="left").withColumn(
        "ttl_s", F.coalesce(F.col("_ttl"), F.lit(DEFAULT_TTL_S)).cast("int")
    ).drop("_ttl")


def _device_window() -> Window:
    return Window.partitionBy("network_id", "device_id").orderBy("ts", "seq")


def device_last_seen(frames: DataFrame) -> DataFrame:
    """Latest valid uplink per device and network; every frame type is a sign of life."""
    return frames.groupBy("network_id", "device_id").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.max_by("seq", F.struct("ts", "seq")).alias("last_seq"),
        F.count(F.lit(1)).alias("uplinks"),
    )


def presence_intervals(frames: DataFrame, networks: DataFrame | None = None) -> DataFrame:
    """One interval ``[start_ts, end_ts)`` per valid uplink: until the next uplink or the timeout."""
    d = with_ttl(frames.select("seq", "network_id", "device_id", "ts"), networks)
    nxt = F.lead("ts").over(_device_window())
    timeout = plus_seconds(F.col("ts"), F.col("ttl_s"))
    return d.select(
        "seq", "network_id", "device_id", F.col("ts").alias("start_ts"),
        F.least(F.coalesce(nxt, timeout), timeout).alias("end_ts"),
    )


def presence_spells(frames: DataFrame, networks: DataFrame | None = None) -> DataFrame:
    """Spells of presence: a new spell starts at every gap of at least the timeout.

    ``spell_end`` is the last uplink plus the timeout.
    """
    d = with_ttl(frames.select("seq", "network_id", "device_id", "ts"), networks)
    w = _device_window()
    gap = seconds_between(F.col("ts"), F.lag("ts").over(w))
    d = d.withColumn("_new", F.when(gap.isNull() | (gap >= F.col("ttl_s")), 1).otherwise(0))
    d = d.withColumn("_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    g = d.groupBy("network_id", "device_id", "_spell").agg(
        F.min("ts").alias("spell_start"), F.max("ts").alias("last_uplink"),
        F.count(F.lit(1)).alias("uplinks"), F.first("ttl_s").alias("_ttl"),
    )
    return g.select(
        "network_id", "device_id", "spell_start", "last_uplink",
        plus_seconds(F.col("last_uplink"), F.col("_ttl")).alias("spell_end"), "uplinks",
    )


def _ceil_minute(ts: Column) -> Column:
    step = 60_000_000
    return F.timestamp_micros((-F.floor(-F.unix_micros(ts) / F.lit(step))).cast("bigint") * F.lit(step))


def active_devices_per_minute(frames: DataFrame, networks: DataFrame | None = None) -> DataFrame:
    """Active devices at the start of every minute from a network's first to last valid uplink.

    Each interval adds +1 at the first minute mark it covers and -1 at the
    first mark past its end; a running sum over the minute grid (one row per
    network and minute, so bounded by the time span) gives the count.
    """
    iv = presence_intervals(frames, networks)
    first = _ceil_minute(F.col("start_ts"))
    stop = _ceil_minute(F.col("end_ts"))
    edges = iv.select(
        "network_id", "start_ts",
        F.when(stop > first, F.array(F.struct(first.alias("minute"), F.lit(1).alias("d")),
                                     F.struct(stop.alias("minute"), F.lit(-1).alias("d")))).alias("_e"),
    )
    deltas = edges.select("network_id", F.explode("_e").alias("_x")).groupBy("network_id", F.col("_x.minute").alias("minute")).agg(
        F.sum("_x.d").alias("d")
    )
    span = edges.groupBy("network_id").agg(F.min("start_ts").alias("_a"), F.max("start_ts").alias("_b"))
    grid = span.select(
        "network_id",
        F.explode(
            F.sequence(_floor_minute(F.col("_a")), _floor_minute(F.col("_b")), F.expr("INTERVAL 1 MINUTE"))
        ).alias("minute"),
    )
    g = grid.join(deltas, on=["network_id", "minute"], how="left")
    w = Window.partitionBy("network_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select("network_id", "minute", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint").alias("active"))


def _floor_minute(ts: Column) -> Column:
    step = 60_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("bigint") * F.lit(step))


def approx_active_devices_daily(frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per network and UTC day (HyperLogLog++, mergeable)."""
    d = frames.withColumn("day", utc_day(F.col("ts")))
    return d.groupBy("network_id", "day").agg(F.approx_count_distinct("device_id", rsd).alias("devices"))


def polling_intervals(frames: DataFrame, long_gap_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Gap statistics between consecutive valid uplinks per device, and gaps past the timeout."""
    gap = seconds_between(F.col("ts"), F.lag("ts").over(_device_window()))
    d = frames.select("network_id", "device_id", "ts", "seq").withColumn("gap", gap)
    g = d.groupBy("network_id", "device_id").agg(
        F.count(F.lit(1)).alias("uplinks"),
        F.min("gap").alias("min_gap_s"),
        F.median("gap").alias("median_gap_s"),
        F.avg("gap").alias("mean_gap_s"),
        F.max("gap").alias("max_gap_s"),
        F.count_if(F.col("gap") >= long_gap_s).alias("long_gaps"),
    )
    return g.filter(F.col("uplinks") >= 2)


def _bucket(ts: Column, ttl_s: Column) -> Column:
    return F.floor(F.unix_micros(ts) / (F.greatest(ttl_s, F.lit(1)).cast("bigint") * F.lit(1_000_000))).cast("bigint")


def roster_as_of(frames: DataFrame, networks: DataFrame | None = None, requests: DataFrame | None = None, peer_columns: Sequence[str] = ()) -> DataFrame:
    """For each DISCOVER request, the other devices active at that moment.

    A peer's latest valid uplink at or before the request, in ``(ts, seq)``
    order, must be later than ``request ts - ttl``.  A request without peers
    gives one row with null peer columns.  ``requests`` defaults to every valid
    DISCOVER uplink.

    ``peer_columns`` names further columns of ``frames`` to give of each peer's
    uplink.  With them comes ``bucket``, the stretch of time of the request: rows
    of one network and bucket are in one task, so grouping by both moves none.
    """
    base = with_ttl(frames.select("seq", "network_id", "device_id", "ts", "message_type", *peer_columns), networks)
    w = _device_window()
    lined = base.select(
        "network_id", "device_id", "ts", "seq", "ttl_s", *peer_columns, F.lead("ts").over(w).alias("n_ts"), F.lead("seq").over(w).alias("n_seq"))
    if requests is None:
        requests = base.filter(F.col("message_type") == "DISCOVER")
    else:
        requests = with_ttl(requests.select("seq", "network_id", "device_id", "ts"), networks)
    req = requests.select(
        "network_id", F.col("seq").alias("request_seq"), F.col("device_id").alias("requester_id"),
        F.col("ts").alias("request_ts"), "ttl_s", _bucket(F.col("ts"), F.col("ttl_s")).alias("bucket"))

    # An uplink is its device's latest until the next one, and counts until the timeout: it is needed in the buckets of that time only.
    ends = F.least(F.coalesce("n_ts", plus_seconds(F.col("ts"), F.col("ttl_s"))), plus_seconds(F.col("ts"), F.col("ttl_s")))
    first, last = _bucket(F.col("ts"), F.col("ttl_s")), _bucket(ends, F.col("ttl_s"))
    iv = lined.filter(F.col("ttl_s") > 0).select(
        F.col("network_id").alias("_network"), F.col("device_id").alias("peer_id"), F.col("ts").alias("peer_last_seen"), F.col("seq").alias("u_seq"),
        "n_ts", "n_seq", *peer_columns, F.explode(F.sequence(first, last)).alias("_bucket"))

    u_ts = F.col("peer_last_seen")
    after_u = (u_ts < F.col("request_ts")) | ((u_ts == F.col("request_ts")) & (F.col("u_seq") <= F.col("request_seq")))
    before_next = F.col("n_ts").isNull() | (F.col("n_ts") > F.col("request_ts")) | (
        (F.col("n_ts") == F.col("request_ts")) & (F.col("n_seq") > F.col("request_seq"))
    )
    fresh = F.unix_micros(u_ts) > F.unix_micros("request_ts") - F.col("ttl_s").cast("bigint") * F.lit(1_000_000)
    # The bucket comes first, as rows are sorted faster by numbers than by names that begin alike.
    here = (F.col("bucket") == F.col("_bucket")) & (F.col("network_id") == F.col("_network"))
    # Each request is in one bucket, so an outer join keeps those without peers once.
    out = req.join(iv, here & after_u & before_next & fresh & (F.col("peer_id") != F.col("requester_id")), "left")
    return out.select(
        "network_id", "request_seq", "requester_id", "request_ts", "peer_id", "peer_last_seen",
        device_address(F.col("peer_id")).alias("address"), *peer_columns, *(["bucket"] if peer_columns else []),
    )


def roster_check(frames: DataFrame, networks: DataFrame | None = None) -> DataFrame:
    """Per DISCOVER request: expected peers, addressable peers, success and the roster frame size.

    The peers are those of :func:`roster_as_of`, but only their numbers are
    worked out: a running count that rises where a device becomes active and
    falls where it times out.
    """
    base = with_ttl(frames.select("seq", "network_id", "device_id", "ts", "message_type"), networks).withColumn(
        "addressed", device_address(F.col("device_id")).isNotNull().cast("int"))
    w, ttl = _device_window(), F.col("ttl_s")
    lapsed = lambda other, later, earlier: other.isNull() | (seconds_between(later, earlier) >= ttl)
    before, after = F.lag("ts").over(w), F.lead("ts").over(w)
    lined = base.withColumns({"starts": lapsed(before, F.col("ts"), before), "ends": lapsed(after, after, F.col("ts"))})

    def change(rows: DataFrame, ts: Column, place: Column, by: int) -> DataFrame:
        return rows.select("network_id", ts.alias("ts"), place.alias("place"), F.lit(by == 0).alias("asks"), F.lit(by).alias("expected"),
                           (F.col("addressed") * by).alias("found"), F.col("seq").alias("request_seq"), "addressed", "ttl_s")

    # At one moment, timeouts count first, and a request after its own uplink.
    active = lined.filter(ttl > 0)
    events = change(active.filter("starts"), F.col("ts"), F.col("seq"), 1).unionByName(
        change(active.filter("ends"), plus_seconds(F.col("ts"), ttl), F.lit(-1).cast("long"), -1)).unionByName(
        change(lined.filter(F.col("message_type") == "DISCOVER"), F.col("ts"), F.col("seq"), 0))
    counted = ordering.running_sums(events, ["network_id"], "ts", ["place", "asks"], {"expected": F.col("expected"), "found": F.col("found")})
    own = (ttl > 0).cast("int")
    g = counted.filter("asks").select(
        "network_id", "request_seq", (F.col("expected") - own).alias("expected"), (F.col("found") - own * F.col("addressed")).alias("found"))
    return g.select(
        "network_id", "request_seq", "expected", "found",
        ((F.col("found") > 0) | (F.col("expected") == 0)).alias("success"),
        (F.lit(1) + F.lit(2) * F.col("found")).cast("int").alias("roster_size_bytes"),
    )


def roster_accuracy(frames: DataFrame, networks: DataFrame | None = None) -> DataFrame:
    """How well rosters name the devices that can be reached, per network with requests.

    A command reaches a device only at its next uplink.  So a device other than
    the requester is reachable if it sends within the timeout after the request,
    and it is listed if it has an address and sent within the timeout before.
    Each device is listed, reachable or both over stretches of time.  Running
    counts of the open stretches give the numbers at each request, so no pairs
    of requests and devices are built.
    """
    base = with_ttl(frames.select("seq", "network_id", "device_id", "ts", "message_type"), networks).withColumn(
        "addressed", device_address(F.col("device_id")).isNotNull().cast("int"))
    w, ttl = _device_window(), F.col("ttl_s")
    before, after = F.lag("ts").over(w), F.lead("ts").over(w)
    base = base.withColumns({"since": seconds_between(F.col("ts"), before), "until": seconds_between(after, F.col("ts"))})
    quiet = lambda gap: F.col(gap).isNull() | (F.col(gap) >= ttl)
    # In a silence shorter than two timeouts, the device is both listed and reachable in the middle.
    meets = lambda gap: F.coalesce(F.col(gap) < 2 * ttl, F.lit(False)).cast("int")
    active, a = base.filter(ttl > 0), F.col("addressed")
    first, last, none = active.filter(quiet("since")), active.filter(quiet("until")), F.lit(0)

    def change(rows: DataFrame, ts: Column, place: Column, listed: Column, reachable: Column, both: Column, asks: bool = False) -> DataFrame:
        own = F.when((ttl > 0) & ~quiet("until"), 1).otherwise(0)
        return rows.select(
            "network_id", ts.alias("ts"), place.cast("long").alias("place"), F.lit(asks).alias("asks"), listed.alias("listed"), reachable.alias("reachable"),
            both.alias("both"), F.when(ttl > 0, a).otherwise(0).alias("own_listed"), own.alias("own_reachable"))

    # At one moment, timeouts count first, then uplinks in order, each before its own request, and last what begins just after it.
    events = [
        change(first, F.col("ts"), F.col("seq"), a, none, a),
        change(last, F.col("ts"), F.col("seq"), none, F.lit(-1), -a),
        change(first, plus_seconds(F.col("ts"), -ttl), F.lit(_AFTER_ALL), none, F.lit(1), a * meets("since")),
        change(last, plus_seconds(F.col("ts"), ttl), F.lit(_BEFORE_ALL), -a, none, -a * meets("until")),
        change(base.filter(F.col("message_type") == "DISCOVER"), F.col("ts"), F.col("seq"), none, none, none, asks=True),
    ]
    counted = ordering.running_sums(
        reduce(DataFrame.unionByName, events), ["network_id"], "ts", ["place", "asks"], {n: F.col(n) for n in ("listed", "reachable", "both")})
    own_both = F.col("own_listed") * F.col("own_reachable")
    g = counted.filter("asks").groupBy("network_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("listed") - F.col("own_listed")).alias("listed"),
        F.sum(F.col("reachable") - F.col("own_reachable")).alias("reachable"),
        F.sum(F.col("both") - own_both).alias("both"),
    )
    share = lambda of: F.when(F.col(of) > 0, F.lit(100.0) * F.col("both") / F.col(of))
    return g.select(
        "network_id", "requests", "listed", "reachable", (F.col("listed") - F.col("both")).alias("false_positives"),
        (F.col("reachable") - F.col("both")).alias("false_negatives"), share("listed").alias("precision_pct"), share("reachable").alias("recall_pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over an ``uplinks`` view (and ``networks``/``devices`` where named).

DEVICE_LAST_SEEN_SQL = FRAMES_SQL + r"""
SELECT network_id, device_id, min(ts) AS first_seen, max(ts) AS last_seen, arg_max(seq, (ts, seq)) AS last_seq,
       CAST(count(*) AS BIGINT) AS uplinks
FROM frames GROUP BY ALL
"""

PRESENCE_INTERVALS_SQL = FRAMES_SQL + r""",
t AS (SELECT f.*, coalesce(n.presence_ttl_s, 300) AS ttl FROM frames f LEFT JOIN networks n ON f.network_id = n.network_id)
SELECT seq, network_id, device_id, ts AS start_ts,
       least(coalesce(lead(ts) OVER (PARTITION BY network_id, device_id ORDER BY ts, seq), ts + to_seconds(ttl)),
             ts + to_seconds(ttl)) AS end_ts
FROM t
"""

POLLING_INTERVALS_SQL = FRAMES_SQL + r""",
g AS (SELECT network_id, device_id,
             (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY network_id, device_id ORDER BY ts, seq))) / 1e6 AS gap
      FROM frames)
SELECT network_id, device_id, CAST(count(*) AS BIGINT) AS uplinks, min(gap) AS min_gap_s, median(gap) AS median_gap_s,
       avg(gap) AS mean_gap_s, max(gap) AS max_gap_s, CAST(count(*) FILTER (WHERE gap >= 300) AS BIGINT) AS long_gaps
FROM g GROUP BY ALL HAVING count(*) >= 2
"""

_TTL_FRAMES = FRAMES_SQL + r""",
tf AS (SELECT f.*, coalesce(n.presence_ttl_s, 300) AS ttl FROM frames f LEFT JOIN networks n ON f.network_id = n.network_id)"""

ROSTER_AS_OF_SQL = _TTL_FRAMES + r""",
req AS (SELECT network_id, seq AS request_seq, device_id AS requester_id, ts AS request_ts, ttl FROM tf WHERE message_type = 'DISCOVER'),
m AS (SELECT r.request_seq, f.device_id AS peer_id, max(f.ts) AS peer_last_seen
      FROM req r JOIN tf f ON f.network_id = r.network_id AND f.device_id <> r.requester_id
       AND f.ts > r.request_ts - to_seconds(r.ttl)
       AND (f.ts < r.request_ts OR (f.ts = r.request_ts AND f.seq <= r.request_seq))
      GROUP BY ALL)
SELECT r.network_id, r.request_seq, r.requester_id, r.request_ts, m.peer_id, m.peer_last_seen,
       CASE WHEN regexp_full_match(m.peer_id, 'eui-.*[0-9A-Fa-f]{4}') THEN lower(right(m.peer_id, 4)) END AS address
FROM req r LEFT JOIN m ON r.request_seq = m.request_seq
"""

ROSTER_CHECK_SQL = "WITH roster AS (" + ROSTER_AS_OF_SQL.strip() + r""")
SELECT network_id, request_seq, CAST(count(peer_id) AS BIGINT) AS expected, CAST(count(address) AS BIGINT) AS found,
       count(address) > 0 OR count(peer_id) = 0 AS success, CAST(1 + 2 * count(address) AS INTEGER) AS roster_size_bytes
FROM roster GROUP BY network_id, request_seq
"""

ROSTER_ACCURACY_SQL = "WITH roster AS (" + ROSTER_AS_OF_SQL.strip() + "),\nreach AS (" + _TTL_FRAMES + r"""
  SELECT DISTINCT r.seq AS request_seq, f.device_id AS peer_id
  FROM tf r JOIN tf f ON r.message_type = 'DISCOVER' AND f.network_id = r.network_id AND f.device_id <> r.device_id
   AND f.ts < r.ts + to_seconds(r.ttl) AND (f.ts > r.ts OR (f.ts = r.ts AND f.seq > r.seq))),
req AS (SELECT DISTINCT network_id, request_seq FROM roster),
pairs AS (SELECT coalesce(l.request_seq, c.request_seq) AS request_seq, l.peer_id IS NOT NULL AS listed, c.peer_id IS NOT NULL AS reachable
          FROM (SELECT * FROM roster WHERE address IS NOT NULL) l FULL JOIN reach c ON l.request_seq = c.request_seq AND l.peer_id = c.peer_id),
g AS (SELECT network_id, count(DISTINCT r.request_seq) AS requests, count(*) FILTER (WHERE listed) AS listed, count(*) FILTER (WHERE reachable) AS reachable,
             count(*) FILTER (WHERE listed AND NOT reachable) AS false_positives, count(*) FILTER (WHERE reachable AND NOT listed) AS false_negatives
      FROM req r LEFT JOIN pairs p ON r.request_seq = p.request_seq GROUP BY network_id)
SELECT *, 100.0 * (listed - false_positives) / nullif(listed, 0) AS precision_pct,
       100.0 * (reachable - false_negatives) / nullif(reachable, 0) AS recall_pct
FROM g
"""

ACTIVE_DEVICES_PER_MINUTE_SQL = _TTL_FRAMES + r""",
iv AS (SELECT network_id, device_id, ts AS s,
              least(coalesce(lead(ts) OVER (PARTITION BY network_id, device_id ORDER BY ts, seq), ts + to_seconds(ttl)),
                    ts + to_seconds(ttl)) AS e
       FROM tf),
span AS (SELECT network_id, date_trunc('minute', min(ts)) AS a, date_trunc('minute', max(ts)) AS b FROM tf GROUP BY 1),
grid AS (SELECT network_id, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute FROM span)
SELECT g.network_id, g.minute, CAST(count(DISTINCT iv.device_id) AS BIGINT) AS active
FROM grid g LEFT JOIN iv ON iv.network_id = g.network_id AND iv.s <= g.minute AND g.minute < iv.e
GROUP BY g.network_id, g.minute
"""
