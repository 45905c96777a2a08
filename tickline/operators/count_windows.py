"""Count windows: sums of every ``size`` consecutive records, globally or per key.

Rows are numbered in order (see ``ordering.number_rows``), window n holds
numbers size*n .. size*n + size - 1, and each window is a partial-then-final
aggregate on (key, n), so a hot key is summed on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.wire import wrap_int32
from tickline.operators.ordering import number_rows


def _windows(df: DataFrame, value: str, order_by: Sequence[str], keys: Sequence[str], size: int) -> DataFrame:
    numbered = number_rows(df.where(F.col(value).isNotNull()), order_by, keys, name="_rn")
    return numbered.withColumn("window_no", F.floor(F.col("_rn") / F.lit(size)).cast("long")).groupBy(
        *keys, "window_no"
    ).agg(
        F.sum(F.col(value).cast("long")).alias("total"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(*[F.col(c) for c in order_by]), F.col("_rn")).alias("_first"),
    )


def count_window_sum(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    size: int = 10,
    wrap_int32_total: bool = False,
    key_name: str = "key",
    global_key: str = "sum",
) -> DataFrame:
    """One row per complete window: key, window_no, total (64-bit, or wrapped to 32 bits).

    Null values are dropped before numbering. With no keys, ``key`` is the
    constant ``global_key``; an incomplete last window emits nothing.
    """
    w = _windows(df, value, order_by, keys, size).where(F.col("_n") == size)
    total = wrap_int32(F.col("total")) if wrap_int32_total else F.col("total")
    key = F.col(keys[0]) if keys else F.lit(global_key)
    return w.select(key.alias(key_name), "window_no", total.alias("total"))


def pending_tail(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    keys: Sequence[str],
    size: int = 10,
) -> DataFrame:
    """Per key, the records after its last complete window: count, partial sum, first record."""
    w = _windows(df, value, order_by, keys, size).where(F.col("_n") < size)
    return w.select(
        *keys,
        F.col("_n").cast("int").alias("pending"),
        F.col("total").alias("partial"),
        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order_by],
    )
