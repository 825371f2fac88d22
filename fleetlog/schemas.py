"""Explicit schemas: uplink envelopes, captured log lines and the typed event log."""

from __future__ import annotations

from pyspark.sql import types as T

# The envelope fields the server reads.  Fields not listed are skipped by the
# JSON reader; the corrupt-record column flags text that does not parse.
CORRUPT_COLUMN = "_corrupt_record"

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("end_device_ids", T.StructType([T.StructField("device_id", T.StringType())])),
        T.StructField(
            "uplink_message",
            T.StructType(
                [
                    T.StructField("frm_payload", T.StringType()),
                    T.StructField("f_cnt", T.LongType()),
                    T.StructField(
                        "rx_metadata",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("gateway_ids", T.StructType([T.StructField("gateway_id", T.StringType())])),
                                    T.StructField("rssi", T.DoubleType()),
                                    T.StructField("snr", T.DoubleType()),
                                ]
                            )
                        ),
                    ),
                    T.StructField(
                        "settings",
                        T.StructType(
                            [
                                T.StructField(
                                    "data_rate",
                                    T.StructType(
                                        [
                                            T.StructField(
                                                "lora",
                                                T.StructType(
                                                    [
                                                        T.StructField("spreading_factor", T.IntegerType()),
                                                        T.StructField("bandwidth", T.DoubleType()),
                                                    ]
                                                ),
                                            )
                                        ]
                                    ),
                                )
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

# Landed uplinks: one row per delivery of an envelope.
RAW_UPLINK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("network_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The twelve columns of the server's CSV log, in the server's fixed order.
LOG_COLUMNS = [
    "timestamp",
    "message_type",
    "source_device_id",
    "target_device_id",
    "success",
    "spreading_factor",
    "rssi",
    "snr",
    "end_to_end_delay_ms",
    "session_id",
    "payload_size_bytes",
    "server_timestamp",
]

# Captured log lines: every field as text, plus the capture (network) name.
RAW_LOG_SCHEMA = T.StructType(
    [T.StructField("capture", T.StringType())] + [T.StructField(c, T.StringType()) for c in LOG_COLUMNS]
)
CSV_LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])

# Typed event log.
EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("network_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("source_device_id", T.StringType()),
        T.StructField("target_device_id", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("spreading_factor", T.StringType()),
        T.StructField("rssi", T.DoubleType()),
        T.StructField("snr", T.DoubleType()),
        T.StructField("end_to_end_delay_ms", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("payload_size_bytes", T.IntegerType()),
        T.StructField("server_timestamp", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("rssi_raw", T.StringType()),
        T.StructField("snr_raw", T.StringType()),
    ]
)
