"""What each device's radio does on air: time on air, lost frames, and the spreading factor its signal allows.

Windows run per device.  A radio's duty cycle bounds how many uplinks one device
can send in an hour, and the running windows here never span more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.energy import average_current_ma, battery_days
from fleetlog.operators.energy import OBSERVED_BATTERY_LIFE_SQL, observed_battery_life, with_profile
from fleetlog.sources.uplinks import FRAMES_SQL, UPLINK_FIELDS_SQL

#: Lowest SNR in dB at which a gateway still receives each spreading factor.
NEEDED_SNR_DB = {7: -7.5, 8: -10.0, 9: -12.5, 10: -15.0, 11: -17.5, 12: -20.0}
#: Reserve kept above the needed SNR, for fading.
MARGIN_DB = 10.0

DEFAULT_BANDWIDTH_HZ = 125_000
#: Bytes that the network protocol adds to a frame's payload.
HEADER_BYTES = 13
_HOUR_US = 3_600_000_000


def airtime_s(spreading_factor: Column, bandwidth_hz: Column, payload_bytes: Column) -> Column:
    """Seconds on air of an uplink by its label (``SF7`` to ``SF12``); null for any other label.

    A preamble of 12.25 symbols and the payload in whole blocks of 5 symbols
    (coding rate 4/5) after the first 8.  Symbols above 16 ms use the low data
    rate mode, which carries fewer bits.
    """
    sf = F.when(spreading_factor.isin(*[f"SF{n}" for n in NEEDED_SNR_DB]), F.substring(spreading_factor, 3, 2).cast("int"))
    symbol_s = F.pow(F.lit(2.0), sf) / F.when(bandwidth_hz > 0, bandwidth_hz).otherwise(F.lit(DEFAULT_BANDWIDTH_HZ))
    slow = F.when(symbol_s > 0.016, 1).otherwise(0)
    blocks = F.ceil((8 * (payload_bytes + HEADER_BYTES) - 4 * sf + 44) / (4 * sf - 8 * slow))
    return symbol_s * (F.lit(20.25) + 5 * blocks)


def device_airtime(frames: DataFrame) -> DataFrame:
    """Time on air per device, and the share of its busiest hour that it spent sending.

    The busiest hour is any hour that ends with an uplink, not a clock hour, as
    duty-cycle limits hold at every moment.  Needs frames with ``bandwidth_hz``.
    """
    d = frames.select(
        "network_id", "device_id", F.unix_micros("ts").alias("_us"),
        airtime_s(F.col("spreading_factor"), F.col("bandwidth_hz"), F.col("payload_size_bytes")).alias("_air"),
    )
    hour = Window.partitionBy("network_id", "device_id").orderBy("_us").rangeBetween(1 - _HOUR_US, Window.currentRow)
    d = d.withColumn("_hour", F.when(F.col("_air").isNotNull(), F.sum("_air").over(hour)))
    return d.groupBy("network_id", "device_id").agg(
        F.count(F.lit(1)).alias("uplinks"),
        F.count("_air").alias("timed_uplinks"),
        F.sum("_air").alias("airtime_s"),
        (F.max("_hour") * 100 / 3600).alias("peak_hour_pct"),
    )


def radio_frame_loss(uplinks: DataFrame) -> DataFrame:
    """Frames of each device that never reached the server, by the gaps in its frame counter.

    ``uplinks`` are parsed uplinks with ``f_cnt``, which a device raises by one
    for every new frame.  An equal counter is a repeat; a lower one is a restart,
    at which nothing counts as lost.
    """
    before = F.lag("f_cnt").over(Window.partitionBy("network_id", "device_id").orderBy("ts", "seq"))
    d = uplinks.filter(F.col("f_cnt").isNotNull()).select("network_id", "device_id", (F.col("f_cnt") - before).alias("_step"))
    g = d.groupBy("network_id", "device_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("_step") == 0).alias("repeats"),
        F.count_if(F.col("_step") < 0).alias("restarts"),
        F.coalesce(F.sum(F.when(F.col("_step") > 0, F.col("_step") - 1)), F.lit(0)).alias("lost"),
    )
    return g.withColumn("loss_pct", F.lit(100.0) * F.col("lost") / (F.col("frames") - F.col("repeats") + F.col("lost")))


def best_snr(rx_metadata: Column) -> Column:
    """Highest SNR among the gateways that heard an uplink; null if none tells one."""
    return F.array_max(F.transform(rx_metadata, lambda g: g.getField("snr")))


def spreading_factor_advice(frames: DataFrame, devices: DataFrame, profiles: DataFrame) -> DataFrame:
    """The lowest spreading factor each device's signal allows, and its battery life with it.

    One gateway is enough to receive an uplink, so ``best_snr`` of the frames
    counts.  SF12 is advised where the signal is too weak for any; a device
    without a known SNR gets no advice.
    """
    snr = frames.groupBy("network_id", "device_id").agg(F.median("best_snr").alias("snr_median"))
    advised = F.when(F.col("snr_median").isNotNull(), F.lit("SF12"))
    for sf, need in sorted(NEEDED_SNR_DB.items(), reverse=True):
        advised = F.when(F.col("snr_median") >= need + MARGIN_DB, F.lit(f"SF{sf}")).otherwise(advised)
    used = observed_battery_life(frames, devices, profiles).join(snr, ["network_id", "device_id"]).withColumn("advised_sf", advised)
    interval_s = F.when(F.col("median_gap_s") > 0, F.col("median_gap_s"))
    ma = average_current_ma(F.col("tx_ma"), F.col("tx_s"), interval_s)
    return with_profile(used, profiles, "advised_sf").select(
        "network_id", "device_id", "snr_median", "observed_sf", "advised_sf", "battery_days",
        battery_days(F.col("capacity_mah"), ma).alias("advised_days"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over an ``uplinks`` view (and ``devices``/``power_profiles`` where named).

DEVICE_AIRTIME_SQL = FRAMES_SQL + r""",
s AS (SELECT network_id, device_id, ts, payload_size_bytes + 13 AS p,
             CASE WHEN spreading_factor IN ('SF7', 'SF8', 'SF9', 'SF10', 'SF11', 'SF12') THEN CAST(substr(spreading_factor, 3) AS INTEGER) END AS f,
             CASE WHEN bandwidth_hz > 0 THEN bandwidth_hz ELSE 125000 END AS b
      FROM frames),
a AS (SELECT network_id, device_id, ts,
             2 ** f / b * (20.25 + 5 * ceil((8 * p - 4 * f + 44) / (4 * f - CASE WHEN 2 ** f / b > 0.016 THEN 8 ELSE 0 END))) AS air
      FROM s),
h AS (SELECT x.network_id, x.device_id, x.ts, sum(y.air) AS air
      FROM (SELECT DISTINCT network_id, device_id, ts FROM a WHERE air IS NOT NULL) x
      JOIN a y ON x.network_id = y.network_id AND x.device_id = y.device_id AND y.ts <= x.ts AND y.ts > x.ts - INTERVAL 1 HOUR
      GROUP BY ALL),
peak AS (SELECT network_id, device_id, max(air) / 36 AS peak_hour_pct FROM h GROUP BY ALL)
SELECT network_id, device_id, count(*) AS uplinks, count(air) AS timed_uplinks, sum(air) AS airtime_s, any_value(peak_hour_pct) AS peak_hour_pct
FROM a LEFT JOIN peak USING (network_id, device_id) GROUP BY ALL
"""

RADIO_FRAME_LOSS_SQL = UPLINK_FIELDS_SQL + r""",
c AS (SELECT network_id, device_id, f_cnt - lag(f_cnt) OVER (PARTITION BY network_id, device_id ORDER BY ts, seq) AS step
      FROM fields WHERE NOT bad_json AND device_id <> '' AND f_cnt IS NOT NULL),
g AS (SELECT network_id, device_id, count(*) AS frames, count(*) FILTER (WHERE step = 0) AS repeats, count(*) FILTER (WHERE step < 0) AS restarts,
             CAST(coalesce(sum(step - 1) FILTER (WHERE step > 0), 0) AS BIGINT) AS lost
      FROM c GROUP BY ALL)
SELECT *, 100.0 * lost / (frames - repeats + lost) AS loss_pct FROM g
"""

SPREADING_FACTOR_ADVICE_SQL = "WITH life AS (" + OBSERVED_BATTERY_LIFE_SQL.strip() + "),\nheard AS (" + FRAMES_SQL + r"""
  SELECT network_id, device_id,
         (SELECT max(CAST(json_extract(e, '$.snr') AS DOUBLE)) FROM unnest(CAST(rx_metadata AS JSON[])) t(e)) AS snr
  FROM frames),
m AS (SELECT network_id, device_id, median(snr) AS snr_median FROM heard GROUP BY ALL),
advice AS (SELECT *, CASE WHEN snr_median >= 2.5 THEN 'SF7' WHEN snr_median >= 0 THEN 'SF8' WHEN snr_median >= -2.5 THEN 'SF9'
                          WHEN snr_median >= -5 THEN 'SF10' WHEN snr_median >= -7.5 THEN 'SF11' WHEN snr_median IS NOT NULL THEN 'SF12' END AS advised_sf
           FROM m)
SELECT a.network_id, a.device_id, snr_median, observed_sf, advised_sf, battery_days,
       CASE WHEN median_gap_s > 0 THEN capacity_mah / ((tx_ma * tx_s + 0.01 * (median_gap_s - tx_s - 0.1) + 12 * 0.1) / median_gap_s) / 24 END AS advised_days
FROM advice a JOIN life l ON a.network_id = l.network_id AND a.device_id = l.device_id LEFT JOIN power_profiles p ON advised_sf = p.spreading_factor
"""
