"""Event-log metrics: message mix, roster and delivery rates, delay statistics, the report.

Every operator is one ``groupBy().agg()`` over the log (map-side partial
aggregation, one shuffle of per-group partials).  ``by`` lists the grouping
columns; ``[]`` pools every row.  Rates keep the server analysis's own
definitions, quirks included, with corrected rates beside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.stats import t975
from fleetlog.functions.timeutil import utc_day
from fleetlog.sources.event_log import EVENT_LOG_SQL

NETWORK = ("network_id",)
SERVER = "SERVER"


def _is(kind: str) -> Column:
    return F.col("message_type") == kind


def from_device() -> Column:
    """Rows not sent by the server (a missing source counts as a device)."""
    return ~F.col("source_device_id").eqNullSafe(F.lit(SERVER))


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den``, or 0 when ``den`` is 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * num, den.cast("double")), F.lit(0.0))


def delay_s() -> Column:
    """End-to-end delay in seconds on ACK rows that carry one, else null."""
    return F.when(_is("ACK") & F.col("end_to_end_delay_ms").isNotNull(), F.col("end_to_end_delay_ms") / F.lit(1000.0))


def select_messages(log: DataFrame, message_type: str, success: bool | None = None, with_delay: bool = False) -> DataFrame:
    """Rows of one message type, optionally by success flag and with a delay (``delay_s``)."""
    d = log.filter(_is(message_type))
    if success is not None:
        d = d.filter(F.col("success") == F.lit(success))
    if with_delay:
        d = d.filter(F.col("end_to_end_delay_ms").isNotNull()).withColumn("delay_s", F.col("end_to_end_delay_ms") / F.lit(1000.0))
    return d


def select_ack_delays(log: DataFrame) -> DataFrame:
    """The delays: one row per ACK with a delay, in seconds."""
    return select_messages(log, "ACK", with_delay=True).select(
        "network_id", "ts", "source_device_id", "spreading_factor", "session_id", "delay_s"
    )


def message_type_counts(log: DataFrame, by: Sequence[str] = NETWORK) -> DataFrame:
    """Rows per message type, with the group's total, most frequent first."""
    by = list(by)
    counts = log.groupBy(*by, "message_type").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return counts.withColumn("total", total).orderBy(*by, F.desc("n"), "message_type")


def _roster_aggs() -> list[Column]:
    disc = F.count_if(_is("DISCOVER"))
    ros = F.count_if(_is("ROSTER"))
    answered = F.count_distinct(F.when(_is("ROSTER"), F.col("session_id")))
    return [
        disc.alias("discover_count"),
        ros.alias("roster_count"),
        F.count_if(_is("ROSTER") & F.col("success")).alias("roster_success_count"),
        pct(ros, disc).alias("roster_response_pct"),
        pct(answered, disc).alias("answered_pct"),
    ]


def roster_response_rate(log: DataFrame, by: Sequence[str] = NETWORK) -> DataFrame:
    """ROSTER rows per DISCOVER (each roster is logged twice, so this can pass 100),
    and ``answered_pct`` from distinct answered sessions."""
    return log.groupBy(*by).agg(*_roster_aggs())


def _delivery_aggs() -> list[Column]:
    cmd = F.count_if(_is("COMMAND"))
    ack = F.count_if(_is("ACK"))
    up_cmd = F.count_if(_is("COMMAND") & from_device())
    return [
        cmd.alias("command_count"),
        ack.alias("ack_count"),
        pct(ack, cmd).alias("delivery_pct"),
        up_cmd.alias("uplink_command_count"),
        pct(ack, up_cmd).alias("uplink_delivery_pct"),
    ]


def delivery_rate(log: DataFrame, by: Sequence[str] = NETWORK) -> DataFrame:
    """ACK rows per COMMAND row (server downlinks included, as the analysis defines it)
    and the corrected rate over device-sent commands."""
    return log.groupBy(*by).agg(*_delivery_aggs())


def delivery_rate_by_sf(log: DataFrame, by: Sequence[str] = NETWORK) -> DataFrame:
    """ACKs per COMMAND within each non-null SF label; ACKs count under their own SF."""
    d = log.filter(F.col("spreading_factor").isNotNull() & (_is("COMMAND") | _is("ACK")))
    g = d.groupBy(*by, "spreading_factor").agg(
        F.count_if(_is("COMMAND")).alias("commands"), F.count_if(_is("ACK")).alias("acks")
    )
    return g.filter(F.col("commands") > 0).withColumn("delivery_pct", F.lit(100.0) * F.col("acks") / F.col("commands"))


def command_resolution_rate(log: DataFrame, by: Sequence[str] = NETWORK) -> DataFrame:
    """Share of device-sent commands whose target address resolved."""
    d = log.filter(_is("COMMAND") & from_device())
    g = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("device_commands"),
        F.count_if(F.col("success")).alias("resolved"),
        F.count_if(F.col("target_device_id") == F.col("source_device_id")).alias("self_targeted"),
    )
    return g.withColumn("resolved_pct", F.lit(100.0) * F.col("resolved") / F.col("device_commands"))


def _median(d: Column, exact: bool) -> Column:
    """Exact median (buffers each group's values), or a mergeable sketch for very large groups."""
    return F.median(d) if exact else F.percentile_approx(d, 0.5, 10000).cast("double")


def _delay_aggs(d: Column, exact: bool = True) -> list[Column]:
    return [
        F.count(d).alias("delay_n"),
        F.avg(d).alias("delay_mean_s"),
        _median(d, exact).alias("delay_median_s"),
        F.stddev_samp(d).alias("delay_sd_s"),
        F.min(d).alias("delay_min_s"),
        F.max(d).alias("delay_max_s"),
    ]


def delay_summary(log: DataFrame, by: Sequence[str] = NETWORK, exact_median: bool = True) -> DataFrame:
    """Count, mean, median, sample deviation and extremes of delay; groups without delays get no row.

    ``exact_median=False`` swaps the exact median for a percentile sketch.
    """
    return select_ack_delays(log).groupBy(*by).agg(*_delay_aggs(F.col("delay_s"), exact_median))


def ci_columns(n: Column, mean: Column, sd: Column) -> list[Column]:
    t = F.when(n > 1, t975(n - 1))
    half = F.when(sd > 0, t * sd / F.sqrt(n.cast("double")))
    return [t.alias("t_quantile"), (mean - half).alias("ci_low_s"), (mean + half).alias("ci_high_s")]


def delay_confidence_interval(log: DataFrame, by: Sequence[str] = NETWORK) -> DataFrame:
    """95% Student-t interval of mean delay; not clamped, null for one delay or zero spread."""
    g = select_ack_delays(log).groupBy(*by).agg(
        F.count("delay_s").alias("n"), F.avg("delay_s").alias("mean_s"), F.stddev_samp("delay_s").alias("sd_s")
    )
    return g.select(*by, "n", "mean_s", "sd_s", *ci_columns(F.col("n"), F.col("mean_s"), F.col("sd_s")))


def delay_by_sf(log: DataFrame, by: Sequence[str] = NETWORK) -> DataFrame:
    """Mean, sample deviation and count of delay per SF of the ACK row, with first appearance."""
    d = select_ack_delays(log).filter(F.col("spreading_factor").isNotNull())
    return d.groupBy(*by, "spreading_factor").agg(
        F.count("delay_s").alias("n"),
        F.avg("delay_s").alias("mean_s"),
        F.stddev_samp("delay_s").alias("sd_s"),
        F.min("ts").alias("first_seen"),
    )


def _signal_aggs() -> list[Column]:
    keep = F.col("rssi_raw").isNotNull() & F.col("snr_raw").isNotNull()
    r = F.when(keep, F.col("rssi"))
    s = F.when(keep, F.col("snr"))
    return [
        F.count(r).alias("rssi_n"), F.avg(r).alias("rssi_mean"), F.stddev_samp(r).alias("rssi_sd"),
        F.min(r).alias("rssi_min"), F.max(r).alias("rssi_max"),
        F.count(s).alias("snr_n"), F.avg(s).alias("snr_mean"), F.stddev_samp(s).alias("snr_sd"),
        F.min(s).alias("snr_min"), F.max(s).alias("snr_max"),
    ]


REPORT_COLUMNS = [
    "network_id", "rows", "roster_response_pct", "answered_pct", "delivery_pct", "uplink_delivery_pct",
    "delay_n", "delay_mean_s", "delay_median_s", "delay_sd_s", "delay_min_s", "delay_max_s",
    "ci_low_s", "ci_high_s", "rssi_n", "rssi_mean", "rssi_sd", "snr_n", "snr_mean", "snr_sd",
]


def experiment_report(log: DataFrame, by: Sequence[str] = NETWORK, exact_median: bool = True) -> DataFrame:
    """One row per group: rows, roster and delivery rates, delay statistics with 95% interval, signal.

    A single scan and a single aggregation compute every column;
    ``exact_median=False`` swaps the exact median for a percentile sketch.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), *_roster_aggs(), *_delivery_aggs(), *_delay_aggs(delay_s(), exact_median),
            *_signal_aggs()]
    g = log.groupBy(*by).agg(*aggs)
    ci = ci_columns(F.col("delay_n"), F.col("delay_mean_s"), F.col("delay_sd_s"))
    g = g.select(*g.columns, *ci[1:])
    return g.select(*by, *[c for c in REPORT_COLUMNS if c != "network_id"])


def network_kpi_daily(log: DataFrame) -> DataFrame:
    """Per network and UTC day: rows, roster and delivery rates, and delay."""
    d = log.filter(F.col("ts").isNotNull()).withColumn("day", utc_day(F.col("ts")))
    dl = delay_s()
    return d.groupBy("network_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        pct(F.count_if(_is("ROSTER")), F.count_if(_is("DISCOVER"))).alias("roster_response_pct"),
        pct(F.count_if(_is("ACK")), F.count_if(_is("COMMAND"))).alias("delivery_pct"),
        F.count(dl).alias("delay_n"),
        F.avg(dl).alias("delay_mean_s"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over a ``server_log`` view.

_LOG = f"WITH log AS ({EVENT_LOG_SQL})"
_DEVICE = "source_device_id IS DISTINCT FROM 'SERVER'"

SELECT_ACK_DELAYS_SQL = f"""{_LOG}
SELECT network_id, ts, source_device_id, spreading_factor, session_id, end_to_end_delay_ms / 1000.0 AS delay_s
FROM log WHERE message_type = 'ACK' AND end_to_end_delay_ms IS NOT NULL
"""

MESSAGE_TYPE_COUNTS_SQL = f"""{_LOG}
SELECT network_id, message_type, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(count(*)) OVER (PARTITION BY network_id) AS BIGINT) AS total
FROM log GROUP BY network_id, message_type
"""

ROSTER_RESPONSE_RATE_SQL = f"""{_LOG}
SELECT network_id,
  CAST(count(*) FILTER (WHERE message_type = 'DISCOVER') AS BIGINT) AS discover_count,
  CAST(count(*) FILTER (WHERE message_type = 'ROSTER') AS BIGINT) AS roster_count,
  CAST(count(*) FILTER (WHERE message_type = 'ROSTER' AND success) AS BIGINT) AS roster_success_count,
  coalesce(100.0 * count(*) FILTER (WHERE message_type = 'ROSTER')
           / nullif(count(*) FILTER (WHERE message_type = 'DISCOVER'), 0), 0) AS roster_response_pct,
  coalesce(100.0 * count(DISTINCT session_id) FILTER (WHERE message_type = 'ROSTER')
           / nullif(count(*) FILTER (WHERE message_type = 'DISCOVER'), 0), 0) AS answered_pct
FROM log GROUP BY network_id
"""

DELIVERY_RATE_SQL = f"""{_LOG}
SELECT network_id,
  CAST(count(*) FILTER (WHERE message_type = 'COMMAND') AS BIGINT) AS command_count,
  CAST(count(*) FILTER (WHERE message_type = 'ACK') AS BIGINT) AS ack_count,
  coalesce(100.0 * count(*) FILTER (WHERE message_type = 'ACK')
           / nullif(count(*) FILTER (WHERE message_type = 'COMMAND'), 0), 0) AS delivery_pct,
  CAST(count(*) FILTER (WHERE message_type = 'COMMAND' AND {_DEVICE}) AS BIGINT) AS uplink_command_count,
  coalesce(100.0 * count(*) FILTER (WHERE message_type = 'ACK')
           / nullif(count(*) FILTER (WHERE message_type = 'COMMAND' AND {_DEVICE}), 0), 0) AS uplink_delivery_pct
FROM log GROUP BY network_id
"""

DELIVERY_RATE_BY_SF_SQL = f"""{_LOG}
SELECT network_id, spreading_factor,
  CAST(count(*) FILTER (WHERE message_type = 'COMMAND') AS BIGINT) AS commands,
  CAST(count(*) FILTER (WHERE message_type = 'ACK') AS BIGINT) AS acks,
  100.0 * count(*) FILTER (WHERE message_type = 'ACK') / count(*) FILTER (WHERE message_type = 'COMMAND') AS delivery_pct
FROM log WHERE spreading_factor IS NOT NULL
GROUP BY network_id, spreading_factor
HAVING count(*) FILTER (WHERE message_type = 'COMMAND') > 0
"""

COMMAND_RESOLUTION_RATE_SQL = f"""{_LOG}
SELECT network_id, CAST(count(*) AS BIGINT) AS device_commands,
  CAST(count(*) FILTER (WHERE success) AS BIGINT) AS resolved,
  CAST(count(*) FILTER (WHERE target_device_id = source_device_id) AS BIGINT) AS self_targeted,
  100.0 * count(*) FILTER (WHERE success) / count(*) AS resolved_pct
FROM log WHERE message_type = 'COMMAND' AND {_DEVICE}
GROUP BY network_id
"""

_DELAYS = f"""{_LOG},
delays AS (SELECT network_id, ts, source_device_id, spreading_factor, session_id, end_to_end_delay_ms / 1000.0 AS delay_s
           FROM log WHERE message_type = 'ACK' AND end_to_end_delay_ms IS NOT NULL)"""

DELAY_SUMMARY_SQL = f"""{_DELAYS}
SELECT network_id, CAST(count(delay_s) AS BIGINT) AS delay_n, avg(delay_s) AS delay_mean_s,
       median(delay_s) AS delay_median_s, stddev_samp(delay_s) AS delay_sd_s,
       min(delay_s) AS delay_min_s, max(delay_s) AS delay_max_s
FROM delays GROUP BY network_id
"""

# Student-t 0.975 quantile as a SQL expression of the degrees of freedom ``v``.
T975_SQL = (
    "CASE WHEN {v} < 1 THEN NULL WHEN {v} <= 30 THEN ["
    "12.706204736, 4.302652730, 3.182446305, 2.776445105, 2.570581836, 2.446911851, 2.364624252, 2.306004135, "
    "2.262157163, 2.228138852, 2.200985160, 2.178812830, 2.160368656, 2.144786688, 2.131449546, 2.119905299, "
    "2.109815578, 2.100922040, 2.093024054, 2.085963447, 2.079613845, 2.073873068, 2.068657610, 2.063898562, "
    "2.059538553, 2.055529439, 2.051830516, 2.048407142, 2.045229642, 2.042272456][CAST({v} AS INTEGER)] "
    "ELSE 1.959963984540054 + 2.372271230298562 / {v} + 2.8224986157396112 / ({v} * {v}) "
    "+ 2.555849679507722 / ({v} * {v} * {v}) + 1.5895340533938225 / ({v} * {v} * {v} * {v}) END"
)

DELAY_CONFIDENCE_INTERVAL_SQL = f"""{_DELAYS},
g AS (SELECT network_id, CAST(count(delay_s) AS BIGINT) AS n, avg(delay_s) AS mean_s, stddev_samp(delay_s) AS sd_s
      FROM delays GROUP BY network_id),
t AS (SELECT *, CASE WHEN n > 1 THEN {T975_SQL.format(v="(n - 1)")} END AS t_quantile FROM g)
SELECT network_id, n, mean_s, sd_s, t_quantile,
       mean_s - CASE WHEN sd_s > 0 THEN t_quantile * sd_s / sqrt(n) END AS ci_low_s,
       mean_s + CASE WHEN sd_s > 0 THEN t_quantile * sd_s / sqrt(n) END AS ci_high_s
FROM t
"""

DELAY_BY_SF_SQL = f"""{_DELAYS}
SELECT network_id, spreading_factor, CAST(count(delay_s) AS BIGINT) AS n, avg(delay_s) AS mean_s,
       stddev_samp(delay_s) AS sd_s, min(ts) AS first_seen
FROM delays WHERE spreading_factor IS NOT NULL GROUP BY network_id, spreading_factor
"""

EXPERIMENT_REPORT_SQL = f"""{_LOG},
g AS (
  SELECT network_id, CAST(count(*) AS BIGINT) AS rows,
    coalesce(100.0 * count(*) FILTER (WHERE message_type = 'ROSTER')
             / nullif(count(*) FILTER (WHERE message_type = 'DISCOVER'), 0), 0) AS roster_response_pct,
    coalesce(100.0 * count(DISTINCT session_id) FILTER (WHERE message_type = 'ROSTER')
             / nullif(count(*) FILTER (WHERE message_type = 'DISCOVER'), 0), 0) AS answered_pct,
    coalesce(100.0 * count(*) FILTER (WHERE message_type = 'ACK')
             / nullif(count(*) FILTER (WHERE message_type = 'COMMAND'), 0), 0) AS delivery_pct,
    coalesce(100.0 * count(*) FILTER (WHERE message_type = 'ACK')
             / nullif(count(*) FILTER (WHERE message_type = 'COMMAND' AND {_DEVICE}), 0), 0) AS uplink_delivery_pct,
    CAST(count(d) AS BIGINT) AS delay_n, avg(d) AS delay_mean_s, median(d) AS delay_median_s,
    stddev_samp(d) AS delay_sd_s, min(d) AS delay_min_s, max(d) AS delay_max_s,
    CAST(count(r) AS BIGINT) AS rssi_n, avg(r) AS rssi_mean, stddev_samp(r) AS rssi_sd,
    CAST(count(s) AS BIGINT) AS snr_n, avg(s) AS snr_mean, stddev_samp(s) AS snr_sd
  FROM (SELECT *,
          CASE WHEN message_type = 'ACK' AND end_to_end_delay_ms IS NOT NULL THEN end_to_end_delay_ms / 1000.0 END AS d,
          CASE WHEN rssi_raw IS NOT NULL AND snr_raw IS NOT NULL THEN rssi END AS r,
          CASE WHEN rssi_raw IS NOT NULL AND snr_raw IS NOT NULL THEN snr END AS s
        FROM log) x
  GROUP BY network_id)
SELECT network_id, rows, roster_response_pct, answered_pct, delivery_pct, uplink_delivery_pct,
  delay_n, delay_mean_s, delay_median_s, delay_sd_s, delay_min_s, delay_max_s,
  delay_mean_s - CASE WHEN delay_n > 1 AND delay_sd_s > 0
                      THEN ({T975_SQL.format(v="(delay_n - 1)")}) * delay_sd_s / sqrt(delay_n) END AS ci_low_s,
  delay_mean_s + CASE WHEN delay_n > 1 AND delay_sd_s > 0
                      THEN ({T975_SQL.format(v="(delay_n - 1)")}) * delay_sd_s / sqrt(delay_n) END AS ci_high_s,
  rssi_n, rssi_mean, rssi_sd, snr_n, snr_mean, snr_sd
FROM g
"""

NETWORK_KPI_DAILY_SQL = f"""{_LOG}
SELECT network_id, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
  coalesce(100.0 * count(*) FILTER (WHERE message_type = 'ROSTER')
           / nullif(count(*) FILTER (WHERE message_type = 'DISCOVER'), 0), 0) AS roster_response_pct,
  coalesce(100.0 * count(*) FILTER (WHERE message_type = 'ACK')
           / nullif(count(*) FILTER (WHERE message_type = 'COMMAND'), 0), 0) AS delivery_pct,
  CAST(count(*) FILTER (WHERE message_type = 'ACK' AND end_to_end_delay_ms IS NOT NULL) AS BIGINT) AS delay_n,
  avg(end_to_end_delay_ms / 1000.0) FILTER (WHERE message_type = 'ACK') AS delay_mean_s
FROM log WHERE ts IS NOT NULL GROUP BY network_id, CAST(ts AS DATE)
"""
