"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tickline.functions.wire import decode_int32, encode_int32, wrap_int32
from tickline.functions.json import (
    json_kind,
    numeric_text_value,
)
from tickline.functions.time import floor_tick, epoch_micros

__all__ = [
    "decode_int32",
    "encode_int32",
    "wrap_int32",
    "json_kind",
    "numeric_text_value",
    "floor_tick",
    "epoch_micros",
]
