"""Wire-format expressions: frame type names, addresses, spreading-factor labels, base64."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Frame type codes of the radio protocol (byte 0 of a frame).
KEEPALIVE, DISCOVER, COMMAND, ACK, ROSTER = 1, 2, 3, 4, 128
TYPE_NAMES = {KEEPALIVE: "KEEPALIVE", DISCOVER: "DISCOVER", COMMAND: "COMMAND", ACK: "ACK", ROSTER: "ROSTER"}
UPLINK_TYPES = (KEEPALIVE, DISCOVER, COMMAND, ACK)

# Body of a queued command whose uplink carried no body bytes.
DEFAULT_COMMAND_BODY_HEX = "42"

# Padded standard base64: whole 4-character groups, '=' only as final padding.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# The 16-bit radio address is the last four hex digits of an 'eui-' device id.
ADDRESS_PATTERN = r"^eui-.*[0-9A-Fa-f]{4}$"


def strict_base64_decode(text: Column) -> Column:
    """Decoded bytes of padded standard base64 text; null for empty or malformed text."""
    ok = text.isNotNull() & (F.length(text) > 0) & text.rlike(STRICT_BASE64)
    return F.when(ok, F.try_to_binary(text, F.lit("base64")))


def byte_at(payload: Column, index: int) -> Column:
    """Unsigned value of byte ``index`` (0-based) of a binary column, null past the end."""
    return F.when(
        F.octet_length(payload) > index,
        F.conv(F.hex(F.substring(payload, index + 1, 1)), 16, 10).cast("int"),
    )


def type_name(code: Column) -> Column:
    """Message type name of a frame type code; unlisted codes become UNKNOWN_<decimal>."""
    expr = F.concat(F.lit("UNKNOWN_"), code.cast("string"))
    for value, name in TYPE_NAMES.items():
        expr = F.when(code == value, F.lit(name)).otherwise(expr)
    return F.when(code.isNotNull(), expr)


def command_target_address(payload: Column, code: Column) -> Column:
    """Four lower-case hex digits of bytes 1-2 of a COMMAND frame of 3+ bytes."""
    return F.when((code == COMMAND) & (F.octet_length(payload) >= 3), F.lower(F.hex(F.substring(payload, 2, 2))))


def command_body(payload: Column, code: Column) -> Column:
    """Bytes 3 onward of a COMMAND frame of 3+ bytes, or the default body byte."""
    size = F.octet_length(payload)
    return F.when(
        (code == COMMAND) & (size >= 3),
        F.when(size > 3, F.substring(payload, 4, 2147483647)).otherwise(
            F.unhex(F.lit(DEFAULT_COMMAND_BODY_HEX))
        ),
    )


def sf_label(lora: Column) -> Column:
    """'SF<n>' from a LoRa data-rate struct; bare 'SF' without a number; null without LoRa."""
    sf = lora.getField("spreading_factor")
    return F.when(lora.isNotNull(), F.concat(F.lit("SF"), F.coalesce(sf.cast("string"), F.lit(""))))


def device_address(device_id: Column) -> Column:
    """Lower-case 16-bit address of an 'eui-' id ending in four hex digits, else null."""
    return F.when(device_id.rlike(ADDRESS_PATTERN), F.lower(F.substring(device_id, -4, 4)))
