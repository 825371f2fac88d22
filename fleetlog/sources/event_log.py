"""Event log sources and sinks: captured log lines in, typed log out, CSV both ways."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.functions import ordering
from fleetlog.functions.timeutil import epoch_seconds_to_ts
from fleetlog.schemas import CSV_LOG_SCHEMA, LOG_COLUMNS, RAW_LOG_SCHEMA

# The server writes local wall-clock time with milliseconds.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def finite_number(text: Column) -> Column:
    """Trimmed text as a double; null unless it is a finite number."""
    v = F.trim(text).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_local_timestamp(text: Column) -> Column:
    """Trimmed 'yyyy-MM-dd HH:mm:ss.SSS' text as a zone-less timestamp; null otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def _whole_number(text: Column, type_name: str) -> Column:
    t = F.trim(text)
    return F.coalesce(t.try_cast(type_name), finite_number(text).try_cast(type_name))


def load_event_logs(raw: DataFrame, number_rows: bool = True, bucket_seconds: int = 60) -> DataFrame:
    """Typed, cleaned event log from captured log lines (all fields text).

    Blank lines are dropped, a line repeated exactly within a capture is kept
    once, and text becomes typed columns; junk numbers become null while
    ``rssi_raw``/``snr_raw`` keep the original text.  ``ts`` comes from the
    server's epoch timestamp.  With ``number_rows``, ``seq`` numbers each
    capture's rows from 1 in ``ts`` order (a skew-safe bucketed scan).
    """
    lines = raw.select(*RAW_LOG_SCHEMA.fieldNames()).filter(F.col("message_type").isNotNull()).dropDuplicates()
    log = lines.select(
        F.col("capture").alias("network_id"),
        parse_local_timestamp(F.col("timestamp")).alias("timestamp"),
        F.col("message_type"),
        F.col("source_device_id"),
        F.col("target_device_id"),
        F.when(F.col("success") == "True", F.lit(True)).when(F.col("success") == "False", F.lit(False)).alias("success"),
        F.col("spreading_factor"),
        finite_number(F.col("rssi")).alias("rssi"),
        finite_number(F.col("snr")).alias("snr"),
        _whole_number(F.col("end_to_end_delay_ms"), "bigint").alias("end_to_end_delay_ms"),
        F.col("session_id"),
        _whole_number(F.col("payload_size_bytes"), "int").alias("payload_size_bytes"),
        finite_number(F.col("server_timestamp")).alias("server_timestamp"),
        F.col("rssi").alias("rssi_raw"),
        F.col("snr").alias("snr_raw"),
    ).withColumn("ts", epoch_seconds_to_ts(F.col("server_timestamp")))
    if number_rows:
        log = ordering.row_number(
            log,
            ["network_id"],
            "ts",
            ["message_type", "source_device_id", "target_device_id", "session_id", "server_timestamp", "rssi_raw", "snr_raw"],
            "seq",
            bucket_seconds=bucket_seconds,
        )
    else:
        log = log.withColumn("seq", F.lit(None).cast("bigint"))
    return log.select(
        "network_id", "timestamp", "message_type", "source_device_id", "target_device_id", "success",
        "spreading_factor", "rssi", "snr", "end_to_end_delay_ms", "session_id", "payload_size_bytes",
        "server_timestamp", "ts", "seq", "rssi_raw", "snr_raw",
    )


def read_event_log_csv(spark: SparkSession, paths: str | Sequence[str], line_breaks: bool = True) -> DataFrame:
    """Scan headered server CSV logs as captured lines; the file stem names the capture.

    Use with :func:`load_event_logs`.  Reads with an explicit all-text schema,
    so nothing is inferred and junk stays visible.  Quoted values may hold line
    breaks; without ``line_breaks`` they may not, and large files are read in
    parts.
    """
    df = (
        spark.read.schema(CSV_LOG_SCHEMA)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return df.select(stem.alias("capture"), *LOG_COLUMNS)


def _csv_fields(log: DataFrame) -> DataFrame:
    """The log as the server's twelve text fields; nulls stay null (written empty)."""
    def num(c: str) -> Column:
        v = F.col(c)
        whole = (v == F.floor(v)) & (F.abs(v) < F.lit(1e15))
        return F.when(v.isNotNull(), F.when(whole, F.format_string("%d", v.cast("bigint"))).otherwise(v.cast("string")))

    return log.select(
        "network_id",
        F.date_format(F.col("timestamp"), TIMESTAMP_FORMAT).alias("timestamp"),
        "message_type",
        "source_device_id",
        "target_device_id",
        F.when(F.col("success"), F.lit("True")).when(~F.col("success"), F.lit("False")).alias("success"),
        "spreading_factor",
        num("rssi").alias("rssi"),
        num("snr").alias("snr"),
        F.col("end_to_end_delay_ms").cast("string").alias("end_to_end_delay_ms"),
        "session_id",
        F.col("payload_size_bytes").cast("string").alias("payload_size_bytes"),
        F.format_string("%.6f", F.col("server_timestamp")).alias("server_timestamp"),
    )


def write_event_log_csv(log: DataFrame, path: str) -> None:
    """Append the log as headered CSV, one ``network_id=<id>`` folder per network.

    Columns follow the server's fixed order; booleans are ``True``/``False``
    and nulls are empty fields.  Existing files are kept.  Rows are range
    partitioned by ``(network_id, ts)``: each writer task covers a time range
    of few networks, and a large network is split over many tasks.
    """
    (
        _csv_fields(log.repartitionByRange("network_id", "ts"))
        .write.mode("append")
        .partitionBy("network_id")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_event_log(log: DataFrame, path: str) -> None:
    """Append the typed log as Parquet partitioned by ``network_id``.

    Range partitioning on ``(network_id, ts)`` keeps each network's files in
    time order and splits a large network over many writer tasks.
    """
    log.repartitionByRange("network_id", "ts").write.mode("append").partitionBy("network_id").parquet(path)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed log written by :func:`write_event_log`, in the log's column order."""
    from fleetlog.schemas import EVENT_LOG_SCHEMA

    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(path).select(*EVENT_LOG_SCHEMA.fieldNames())


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_event_log_csv` back as text, with ``network_id``."""
    schema = T.StructType(list(CSV_LOG_SCHEMA.fields) + [T.StructField("network_id", T.StringType())])
    df = spark.read.schema(schema).option("header", "true").option("multiLine", "true").csv(path)
    return df.select("network_id", *LOG_COLUMNS)


def export_folder(path: str, network_id: str) -> str:
    """Folder that holds one network's exported CSV files."""
    return os.path.join(path, f"network_id={network_id}")


# Reference SQL (DuckDB) for the typed log, over a ``server_log`` view; other
# reference queries embed it as their ``log`` input.
EVENT_LOG_SQL = r"""
SELECT
  capture AS network_id,
  CASE WHEN regexp_full_match(trim(timestamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
       THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS timestamp,
  message_type, source_device_id, target_device_id,
  CASE success WHEN 'True' THEN true WHEN 'False' THEN false END AS success,
  spreading_factor,
  CASE WHEN isfinite(try_cast(trim(rssi) AS DOUBLE)) THEN try_cast(trim(rssi) AS DOUBLE) END AS rssi,
  CASE WHEN isfinite(try_cast(trim(snr) AS DOUBLE)) THEN try_cast(trim(snr) AS DOUBLE) END AS snr,
  coalesce(try_cast(trim(end_to_end_delay_ms) AS BIGINT),
           CASE WHEN isfinite(try_cast(trim(end_to_end_delay_ms) AS DOUBLE))
                THEN try_cast(trunc(try_cast(trim(end_to_end_delay_ms) AS DOUBLE)) AS BIGINT) END) AS end_to_end_delay_ms,
  session_id,
  coalesce(try_cast(trim(payload_size_bytes) AS INTEGER),
           CASE WHEN isfinite(try_cast(trim(payload_size_bytes) AS DOUBLE))
                THEN try_cast(trunc(try_cast(trim(payload_size_bytes) AS DOUBLE)) AS INTEGER) END) AS payload_size_bytes,
  CASE WHEN isfinite(try_cast(trim(server_timestamp) AS DOUBLE)) THEN try_cast(trim(server_timestamp) AS DOUBLE) END AS server_timestamp,
  make_timestamp(CAST(round(CASE WHEN isfinite(try_cast(trim(server_timestamp) AS DOUBLE))
                              THEN try_cast(trim(server_timestamp) AS DOUBLE) END * 1000000) AS BIGINT)) AS ts,
  rssi AS rssi_raw,
  snr AS snr_raw
FROM (SELECT DISTINCT * FROM server_log WHERE message_type IS NOT NULL)
"""

LOAD_EVENT_LOGS_SQL = f"""
SELECT network_id, timestamp, message_type, source_device_id, target_device_id, success, spreading_factor,
       rssi, snr, end_to_end_delay_ms, session_id, payload_size_bytes, server_timestamp, ts,
       CAST(row_number() OVER (PARTITION BY network_id ORDER BY ts NULLS LAST) AS BIGINT) AS seq,
       rssi_raw, snr_raw
FROM ({EVENT_LOG_SQL}) log
"""


def event_log_quality_report(raw: DataFrame) -> DataFrame:
    """How dirty each capture's lines are: blank, repeated, padded or bad timestamps, junk signal text."""
    blank = F.col("message_type").isNull()
    ts_text = F.trim(F.col("timestamp"))
    bad_ts = ts_text.isNull() | parse_local_timestamp(F.col("timestamp")).isNull()

    def junk(c: str) -> Column:
        return F.col(c).isNotNull() & finite_number(F.col(c)).isNull()

    cols = RAW_LOG_SCHEMA.fieldNames()
    per_line = raw.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    nb = ~blank
    c = F.col("_c")
    first_last = finite_number(F.col("server_timestamp"))
    g = per_line.groupBy("capture").agg(
        F.sum(c).alias("lines"),
        F.sum(F.when(blank, c).otherwise(0)).alias("blank_lines"),
        F.sum(F.when(nb, c - 1).otherwise(0)).alias("repeated_lines"),
        F.sum(F.when(nb & (F.col("timestamp") != ts_text), c).otherwise(0)).alias("padded_timestamps"),
        F.sum(F.when(nb & bad_ts, c).otherwise(0)).alias("bad_timestamps"),
        F.sum(F.when(nb & junk("rssi"), c).otherwise(0)).alias("junk_rssi"),
        F.sum(F.when(nb & junk("snr"), c).otherwise(0)).alias("junk_snr"),
        F.min(first_last).alias("_first"),
        F.max(first_last).alias("_last"),
    )
    return g.select(
        "capture", *[F.col(k).cast("bigint").alias(k) for k in
                     ("lines", "blank_lines", "repeated_lines", "padded_timestamps", "bad_timestamps", "junk_rssi", "junk_snr")],
        epoch_seconds_to_ts(F.col("_first")).alias("first_ts"), epoch_seconds_to_ts(F.col("_last")).alias("last_ts"),
    )


EVENT_LOG_QUALITY_REPORT_SQL = r"""
WITH l AS (SELECT *, count(*) OVER (PARTITION BY capture, timestamp, message_type, source_device_id, target_device_id,
                                     success, spreading_factor, rssi, snr, end_to_end_delay_ms, session_id,
                                     payload_size_bytes, server_timestamp) AS c,
                  row_number() OVER (PARTITION BY capture, timestamp, message_type, source_device_id, target_device_id,
                                     success, spreading_factor, rssi, snr, end_to_end_delay_ms, session_id,
                                     payload_size_bytes, server_timestamp) AS k
           FROM server_log)
SELECT capture, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE message_type IS NULL) AS BIGINT) AS blank_lines,
  CAST(count(*) FILTER (WHERE message_type IS NOT NULL AND k > 1) AS BIGINT) AS repeated_lines,
  CAST(count(*) FILTER (WHERE message_type IS NOT NULL AND timestamp <> trim(timestamp)) AS BIGINT) AS padded_timestamps,
  CAST(count(*) FILTER (WHERE message_type IS NOT NULL AND (trim(timestamp) IS NULL
        OR NOT regexp_full_match(trim(timestamp), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
        OR try_cast(trim(timestamp) AS TIMESTAMP) IS NULL)) AS BIGINT) AS bad_timestamps,
  CAST(count(*) FILTER (WHERE message_type IS NOT NULL AND rssi IS NOT NULL
        AND NOT coalesce(isfinite(try_cast(trim(rssi) AS DOUBLE)), false)) AS BIGINT) AS junk_rssi,
  CAST(count(*) FILTER (WHERE message_type IS NOT NULL AND snr IS NOT NULL
        AND NOT coalesce(isfinite(try_cast(trim(snr) AS DOUBLE)), false)) AS BIGINT) AS junk_snr,
  make_timestamp(CAST(round(min(CASE WHEN isfinite(try_cast(trim(server_timestamp) AS DOUBLE))
                 THEN try_cast(trim(server_timestamp) AS DOUBLE) END) * 1000000) AS BIGINT)) AS first_ts,
  make_timestamp(CAST(round(max(CASE WHEN isfinite(try_cast(trim(server_timestamp) AS DOUBLE))
                 THEN try_cast(trim(server_timestamp) AS DOUBLE) END) * 1000000) AS BIGINT)) AS last_ts
FROM l GROUP BY capture
"""
