"""4-byte big-endian two's-complement integers on the wire, and 32-bit wrap-around."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2**31
_TWO_32 = 2**32


def wrap_int32(x: Column) -> Column:
    """Reduce a 64-bit integer to signed 32 bits: ((x + 2^31) mod 2^32) - 2^31."""
    return (F.pmod(x.cast("long") + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")


def decode_int32(raw: Column) -> Column:
    """Value of a 4-byte big-endian signed integer; null for null or any other length."""
    unsigned = F.conv(F.hex(raw), 16, 10).cast("long")
    value = F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32)).otherwise(unsigned)
    return F.when(F.octet_length(raw) == 4, value.cast("int"))


def encode_int32(x: Column) -> Column:
    """4 big-endian bytes of a signed 32-bit integer (1 is 00000001, -2 is FFFFFFFE)."""
    low = x.cast("long").bitwiseAND(F.lit(_TWO_32 - 1))
    return F.unhex(F.lpad(F.hex(low), 8, "0"))
