"""Column expressions for the schema-registry wire frame.

A framed value is one magic byte (0), a big-endian signed 32-bit schema id,
then the encoded body.  All parsing stays in JVM built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def magic_byte(value: str | Column) -> Column:
    """The first byte as 0..255; null for a null or empty value."""
    v = _col(value)
    return F.when(F.octet_length(v) >= 1, F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int"))


def schema_id(value: str | Column) -> Column:
    """Bytes 2..5 as a big-endian signed int; null when the value is under five bytes."""
    v = _col(value)
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)
    return F.when(F.octet_length(v) >= 5, signed.cast("int"))


def body(value: str | Column) -> Column:
    """Bytes from the sixth on; null when the value is under five bytes."""
    v = _col(value)
    return F.when(F.octet_length(v) >= 5, F.substring(v, 6, 2147483647))


def framed(value: str | Column) -> Column:
    """True when the value has at least five bytes and magic byte 0."""
    v = _col(value)
    return F.coalesce((F.octet_length(v) >= 5) & (magic_byte(v) == 0), F.lit(False))


def frame_header_reason(value: str | Column) -> Column:
    """'short' or 'bad_magic' for a value that is not framed; null otherwise."""
    v = _col(value)
    return F.when(F.octet_length(v) < 5, F.lit("short")).when(magic_byte(v) != 0, F.lit("bad_magic"))


def frame(schema_id_value: int | Column, payload: str | Column) -> Column:
    """Prefix an encoded body with byte 0 and a 4-byte big-endian schema id."""
    sid = schema_id_value if isinstance(schema_id_value, Column) else F.lit(int(schema_id_value))
    header_hex = F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.concat(F.unhex(header_hex), _col(payload))
