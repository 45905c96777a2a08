"""A per-key gate: pass W rows, hold the next rows, release them together.

The cycle is W + max(R, 2) rows, because a one-row hold behaves as two: the
row that starts a hold counts as held, and release happens on the next
arrival. Rows at positions 1..W pass (released by themselves); the others are
released by the row at the cycle's last position, or stay held (null) when the
key's rows end first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.ordering import number_rows


def cycle_length(pass_n: int, hold_n: int) -> int:
    return pass_n + max(hold_n, 2)


def hold_and_release(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_id: str,
    pass_n: int = 2,
    hold_n: int = 3,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Adds ``position`` (1-based within the cycle) and ``released_by`` (the releasing row's id).

    Columns in ``carry`` are also given from the releasing row, as ``release_<name>``.
    A cycle has a fixed number of rows, so the release lookup partitions by
    (key, cycle) and never gathers a whole key.
    """
    c = cycle_length(pass_n, hold_n)
    numbered = number_rows(df, order_by, keys, name="_rn")
    d = numbered.withColumn("position", (F.pmod(F.col("_rn"), F.lit(c)) + 1).cast("int")).withColumn(
        "_cycle", F.floor(F.col("_rn") / F.lit(c))
    )
    w = Window.partitionBy(*keys, "_cycle")
    last = F.col("position") == c
    d = d.withColumn("_releaser", F.max(F.when(last, F.col(row_id))).over(w))
    for name in carry:
        d = d.withColumn(f"release_{name}", F.max(F.when(last, F.col(name))).over(w))
    released = F.when(F.col("position") <= pass_n, F.col(row_id)).otherwise(F.col("_releaser"))
    return d.withColumn("released_by", released).drop("_rn", "_cycle", "_releaser")
