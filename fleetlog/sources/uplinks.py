"""Uplink sources: landed envelopes to parsed uplinks, decoded frames and rejects.

Landed rows may repeat (a redelivered copy keeps its ``seq``), so every
operator here keeps each ``seq`` once.  Parsing happens before the
de-duplicating shuffle, so only narrow decoded columns cross the network,
never the JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions import frames as fr
from fleetlog.schemas import CORRUPT_COLUMN, ENVELOPE_SCHEMA, RAW_UPLINK_SCHEMA

# Validation steps in the order the server applies them; the first failure names the reject.
REJECT_REASONS = ("bad_json", "missing_device", "missing_payload", "bad_base64", "unknown_type")


def read_uplinks(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed uplinks ``(seq, network_id, ts, topic, value)`` from Parquet or JSON-lines files.

    With ``streaming`` the same files are read as a stream with the explicit schema.
    """
    if streaming:
        from fleetlog.sources.tables import stream_source_path

        reader = spark.readStream.schema(RAW_UPLINK_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.format(fmt).load(stream_source_path(spark, path))
    return spark.read.schema(RAW_UPLINK_SCHEMA).format(fmt).load(path)


def from_kafka_records(records: DataFrame, network_id: Column | None = None) -> DataFrame:
    """Adapt a Kafka-shaped ``(value, timestamp, offset, topic)`` frame to landed uplinks."""
    topic = F.col("topic").cast("string")
    net = network_id if network_id is not None else F.regexp_extract(topic, r"^v3/([^@/]+)", 1)
    return records.select(
        F.col("offset").cast("bigint").alias("seq"),
        net.alias("network_id"),
        F.col("timestamp").cast("timestamp").alias("ts"),
        topic.alias("topic"),
        F.col("value").cast("string").alias("value"),
    )


# Optimisation fence: a constant that Spark treats as non-deterministic.  It is
# computed right above the JSON parse and kept as a de-duplication key, so
# predicates on parsed fields are evaluated on the parsed struct and never
# pushed below the parse (where each would parse the text again).
_FENCE = "_parse_fence"


def _fence() -> Column:
    return F.spark_partition_id() * 0


_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(value: Column, parsed_corrupt: Column | None = None) -> Column:
    """Whether the whole text is one JSON object.

    Spark's parser stops after the first value and takes what follows for
    granted.  So the text must also be the only item of a list and the only
    field of an object; text that closes one of these early breaks the other.
    ``parsed_corrupt`` is what an earlier strict parse could not read, if there
    was one: only then is the grammar checked again, without regard to types.
    """
    broken = F.from_json(value, f"{CORRUPT_COLUMN} string, _none string", _STRICT).getField(CORRUPT_COLUMN).isNotNull()
    if parsed_corrupt is not None:
        broken = F.when(parsed_corrupt.isNotNull(), broken).otherwise(F.lit(False))
    framed = value.rlike(r'\A\s*\{\s*["}]') & value.rlike(r"\}\s*\z")
    one_item = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    one_field = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), value, F.lit("}")))) == 1
    return F.coalesce(framed & ~broken & one_item & one_field, F.lit(False))


def _envelope(raw: DataFrame) -> DataFrame:
    """Parse each envelope once and derive every field and check the operators need."""
    env = F.from_json(F.col("value"), ENVELOPE_SCHEMA, _STRICT)
    d = raw.select("seq", "network_id", "ts", env.alias("_env"), F.col("value"))
    bad_json = F.col("_env").isNull() | ~is_json_object(F.col("value"), F.col("_env").getField(CORRUPT_COLUMN))
    up = F.col("_env.uplink_message")
    device = F.col("_env.end_device_ids.device_id")
    text = up.getField("frm_payload")
    payload = fr.strict_base64_decode(text)
    rx = up.getField("rx_metadata")
    first = F.get(rx, 0)
    lora = up.getField("settings").getField("data_rate").getField("lora")
    return d.select(
        "seq",
        "network_id",
        "ts",
        _fence().alias(_FENCE),
        bad_json.alias("_bad_json"),
        device.alias("device_id"),
        text.alias("payload_text"),
        payload.alias("payload"),
        first.getField("rssi").alias("rssi"),
        first.getField("snr").alias("snr"),
        F.when(rx.isNull(), F.lit(0)).otherwise(F.size(rx)).cast("int").alias("gateway_count"),
        fr.sf_label(lora).alias("spreading_factor"),
        rx.alias("rx_metadata"),
        up.getField("f_cnt").alias("f_cnt"),
        lora.getField("bandwidth").alias("bandwidth_hz"),
    )


def _reason(d: DataFrame) -> Column:
    code = fr.byte_at(F.col("payload"), 0)
    no_device = F.col("device_id").isNull() | (F.col("device_id") == "")
    no_payload = F.col("payload_text").isNull() | (F.col("payload_text") == "")
    return (
        F.when(F.col("_bad_json"), F.lit("bad_json"))
        .when(no_device, F.lit("missing_device"))
        .when(no_payload, F.lit("missing_payload"))
        .when(F.col("payload").isNull() | (F.octet_length("payload") == 0), F.lit("bad_base64"))
        .when(~code.isin(*fr.UPLINK_TYPES), F.lit("unknown_type"))
    )


_CODE = "_reject_code"


def _reason_from_code(code: Column) -> Column:
    expr = F.lit(None).cast("string")
    for i, name in enumerate(REJECT_REASONS, start=1):
        expr = F.when(code == i, F.lit(name)).otherwise(expr)
    return expr


def classify_uplinks(raw: DataFrame) -> DataFrame:
    """Every landed row with its parsed fields, ``type_code`` and ``reject_reason`` (null if valid).

    ``_reject_code`` carries the same verdict as an integer (0 when valid,
    else the position of the reason).  Not de-duplicated: copies of one
    ``seq`` are identical, so callers keep one row per ``seq`` after
    narrowing to the columns they need.
    """
    d = _envelope(raw)
    d = d.withColumn("type_code", fr.byte_at(F.col("payload"), 0)).withColumn("reject_reason", _reason(d))
    code = F.lit(0)
    for i, name in reversed(list(enumerate(REJECT_REASONS, start=1))):
        code = F.when(F.col("reject_reason") == name, F.lit(i)).otherwise(code)
    return d.withColumn(_CODE, code)


def _once_per_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``, keeping the verdict as the aggregate ``_reject_code``.

    Copies of a ``seq`` are exact, so their parsed rows are equal: grouping
    on every parsed column keeps one, as a hash aggregate with map-side
    combining.  Filters on the verdict then sit above the aggregate and
    cannot be pushed below the JSON parse, where they would repeat the
    parse for every field they use.
    """
    keys = [c for c in df.columns if c != _CODE]
    return df.groupBy(*keys).agg(F.max(_CODE).alias(_CODE)).drop(_FENCE)


def parse_uplinks(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flattened envelopes: one row per distinct ``seq`` that parses and names a device.

    ``payload`` is the strictly decoded ``frm_payload`` (null if absent, empty or
    malformed); signal comes from the first listed gateway, not the strongest.
    ``extra`` names further fields of :func:`classify_uplinks` to keep.
    """
    d = classify_uplinks(raw).select(
        "seq", "network_id", "ts", "device_id", "payload_text",
        F.when(F.octet_length("payload") > 0, F.col("payload")).alias("payload"),
        "spreading_factor", "rssi", "snr", "gateway_count", *(extra or []), _CODE, _FENCE,
    )
    d = _once_per_seq(d)
    return d.filter(~F.col(_CODE).isin(1, 2)).drop(_CODE)


def decode_frames(uplinks: DataFrame) -> DataFrame:
    """Decode type byte, size, COMMAND target address and body of parsed uplinks of 1+ bytes.

    Any type code is kept; unlisted codes are named ``UNKNOWN_<decimal>``.
    """
    d = uplinks.filter(F.octet_length("payload") >= 1)
    code = fr.byte_at(F.col("payload"), 0)
    d = d.withColumn("type_code", code)
    return d.select(
        "seq", "network_id", "device_id", "type_code",
        fr.type_name(F.col("type_code")).alias("message_type"),
        F.octet_length("payload").cast("int").alias("payload_size_bytes"),
        fr.command_target_address(F.col("payload"), F.col("type_code")).alias("target_address"),
        fr.command_body(F.col("payload"), F.col("type_code")).alias("body"),
        F.lower(F.hex("payload")).alias("payload_hex"),
    )


FRAME_COLUMNS = [
    "seq", "network_id", "ts", "device_id", "payload", "type_code", "message_type", "payload_size_bytes",
    "rssi", "snr", "spreading_factor", "target_address", "body",
]


def to_frames(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid rows of :func:`classify_uplinks` shaped as frames (not de-duplicated)."""
    d = classified.filter(F.col(_CODE) == 0)
    cols = [
        "seq", "network_id", "ts", "device_id", "payload", "type_code",
        fr.type_name(F.col("type_code")).alias("message_type"),
        F.octet_length("payload").cast("int").alias("payload_size_bytes"),
        "rssi", "snr", "spreading_factor",
        fr.command_target_address(F.col("payload"), F.col("type_code")).alias("target_address"),
        fr.command_body(F.col("payload"), F.col("type_code")).alias("body"),
    ]
    return d.select(*cols, *(extra or []))


def _narrow(classified: DataFrame, extra: list[str] | None) -> DataFrame:
    cols = ["seq", "network_id", "ts", "device_id", "payload", "type_code", "rssi", "snr", "spreading_factor", _CODE, _FENCE]
    return classified.select(*cols, *(extra or []))


def valid_uplinks(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Decoded frames of valid uplinks, each ``seq`` once (the frames table)."""
    return to_frames(_once_per_seq(_narrow(classify_uplinks(raw), extra)), extra)


def to_rejects(classified: DataFrame) -> DataFrame:
    """Invalid rows of :func:`classify_uplinks` with their first failing check (not de-duplicated)."""
    reason = _reason_from_code(F.col(_CODE))
    return classified.filter(F.col(_CODE) > 0).select(
        "seq", "network_id", "ts", reason.alias("reject_reason"),
        F.when(F.col(_CODE) == len(REJECT_REASONS), F.col("type_code")).alias("type_code"),
    )


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejects to a quarantine table partitioned by UTC date of ``ts``."""
    from fleetlog.functions.timeutil import utc_day

    rejects.withColumn("date", utc_day(F.col("ts"))).write.mode("append").partitionBy("date").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejects of a quarantine table; none if nothing was ever rejected."""
    kinds = "seq long, network_id string, ts timestamp, reject_reason string, type_code int"
    return spark.read.schema(f"{kinds}, date date").parquet(path).select("seq", "network_id", "ts", "reject_reason", "type_code")


def uplink_rejects(raw: DataFrame) -> DataFrame:
    """Every distinct ``seq`` the server would ignore, with the first reason it fails."""
    c = classify_uplinks(raw).select("seq", "network_id", "ts", "type_code", _CODE, _FENCE)
    return to_rejects(_once_per_seq(c))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over an ``uplinks`` view.  ``UPLINK_FIELDS_SQL`` parses
# each distinct ``seq`` once; ``FRAMES_SQL`` keeps the valid ones as frames.

UPLINK_FIELDS_SQL = r"""
WITH u AS (SELECT DISTINCT ON (seq) seq, network_id, timezone('UTC', ts) AS ts, value FROM uplinks),
j AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM u),
f AS (SELECT seq, network_id, ts, j IS NULL AS bad_json,
             json_extract_string(j, '$.end_device_ids.device_id') AS device_id,
             json_extract_string(j, '$.uplink_message.frm_payload') AS payload_text,
             CAST(json_extract(j, '$.uplink_message.rx_metadata[0].rssi') AS DOUBLE) AS rssi,
             CAST(json_extract(j, '$.uplink_message.rx_metadata[0].snr') AS DOUBLE) AS snr,
             CAST(coalesce(json_array_length(j, '$.uplink_message.rx_metadata'), 0) AS INTEGER) AS gateway_count,
             json_extract(j, '$.uplink_message.settings.data_rate.lora') AS lora,
             json_extract(j, '$.uplink_message.rx_metadata') AS rx_metadata,
             TRY_CAST(json_extract(j, '$.uplink_message.f_cnt') AS BIGINT) AS f_cnt
      FROM j),
p AS (SELECT *, CASE WHEN payload_text <> '' AND regexp_full_match(payload_text,
                     '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN from_base64(payload_text) END AS payload,
             CASE WHEN lora IS NULL OR json_type(lora) = 'NULL' THEN NULL
                  ELSE 'SF' || coalesce(json_extract_string(lora, '$.spreading_factor'), '') END AS spreading_factor
      FROM f),
fields AS (SELECT *, CASE WHEN octet_length(payload) > 0 THEN CAST(('0x' || substr(hex(payload), 1, 2)) AS INTEGER) END AS type_code,
                  CASE WHEN bad_json THEN 'bad_json'
                       WHEN device_id IS NULL OR device_id = '' THEN 'missing_device'
                       WHEN payload_text IS NULL OR payload_text = '' THEN 'missing_payload'
                       WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'bad_base64'
                       WHEN CAST(('0x' || substr(hex(payload), 1, 2)) AS INTEGER) NOT IN (1, 2, 3, 4) THEN 'unknown_type'
                  END AS reject_reason
           FROM p)"""

FRAMES_SQL = UPLINK_FIELDS_SQL + r""",
frames AS (
  SELECT seq, network_id, ts, device_id, payload, type_code,
         CASE type_code WHEN 1 THEN 'KEEPALIVE' WHEN 2 THEN 'DISCOVER' WHEN 3 THEN 'COMMAND' WHEN 4 THEN 'ACK' END AS message_type,
         CAST(octet_length(payload) AS INTEGER) AS payload_size_bytes, rssi, snr, spreading_factor,
         CASE WHEN type_code = 3 AND octet_length(payload) >= 3 THEN lower(substr(hex(payload), 3, 4)) END AS target_address,
         CASE WHEN type_code = 3 AND octet_length(payload) > 3 THEN unhex(substr(hex(payload), 7))
              WHEN type_code = 3 AND octet_length(payload) = 3 THEN unhex('42') END AS body,
         rx_metadata, TRY_CAST(json_extract(lora, '$.bandwidth') AS DOUBLE) AS bandwidth_hz
  FROM fields WHERE reject_reason IS NULL)"""

PARSE_UPLINKS_SQL = UPLINK_FIELDS_SQL + r"""
SELECT seq, network_id, ts, device_id, payload_text, CASE WHEN octet_length(payload) > 0 THEN payload END AS payload,
       spreading_factor, rssi, snr, gateway_count
FROM fields WHERE NOT bad_json AND device_id IS NOT NULL AND device_id <> ''
"""

DECODE_FRAMES_SQL = UPLINK_FIELDS_SQL + r"""
SELECT seq, network_id, device_id, type_code,
       CASE type_code WHEN 1 THEN 'KEEPALIVE' WHEN 2 THEN 'DISCOVER' WHEN 3 THEN 'COMMAND' WHEN 4 THEN 'ACK'
                      WHEN 128 THEN 'ROSTER' ELSE 'UNKNOWN_' || type_code END AS message_type,
       CAST(octet_length(payload) AS INTEGER) AS payload_size_bytes,
       CASE WHEN type_code = 3 AND octet_length(payload) >= 3 THEN lower(substr(hex(payload), 3, 4)) END AS target_address,
       CASE WHEN type_code = 3 AND octet_length(payload) > 3 THEN unhex(substr(hex(payload), 7))
            WHEN type_code = 3 AND octet_length(payload) = 3 THEN unhex('42') END AS body,
       lower(hex(payload)) AS payload_hex
FROM fields WHERE NOT bad_json AND device_id IS NOT NULL AND device_id <> '' AND octet_length(payload) >= 1
"""

UPLINK_REJECTS_SQL = UPLINK_FIELDS_SQL + r"""
SELECT seq, network_id, ts, reject_reason, CASE WHEN reject_reason = 'unknown_type' THEN type_code END AS type_code
FROM fields WHERE reject_reason IS NOT NULL
"""

REFERENCE_SQL = {
    "parse_uplinks": PARSE_UPLINKS_SQL,
    "decode_frames": DECODE_FRAMES_SQL,
    "uplink_rejects": UPLINK_REJECTS_SQL,
}
