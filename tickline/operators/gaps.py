"""Filling the gaps of a series with straight lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.ordering import number_rows, rows_frame

PIECE = 1 << 16


def fill_gaps(points: DataFrame, keys: Sequence[str], pos: str, value: str, size: int | None = None, piece: int = PIECE) -> DataFrame:
    """One row for every position between a key's first and last point; ``filled`` marks those that had none.

    ``points`` has one non-null value per key and position. Filled values lie on the line between the points around
    them, and never outside the two. A wide gap is written in pieces, so that no row holds all of its positions.
    """
    numbered = number_rows(points.select(*keys, pos, value), [pos], keys, name="_rn")
    ahead = lambda w: {"_p1": F.lead(pos, 1).over(w), "_v1": F.lead(value, 1).over(w)}
    lines = rows_frame(numbered, keys, "_rn", 0, 1, ahead, size).withColumnRenamed(pos, "_p0").withColumnRenamed(value, "_v0")
    end = F.coalesce(F.col("_p1") - 1, F.col("_p0"))
    pieces = lines.withColumn("_end", end).withColumn("_from", F.explode(F.sequence("_p0", "_end", F.lit(piece).cast("long"))))
    dense = pieces.withColumn(pos, F.explode(F.sequence("_from", F.least(F.col("_from") + (piece - 1), F.col("_end")))))
    on_line = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (F.col(pos) - F.col("_p0")) / (F.col("_p1") - F.col("_p0"))
    within = F.greatest(F.least("_v0", "_v1"), F.least(F.greatest("_v0", "_v1"), on_line))
    filled = F.col(pos) > F.col("_p0")
    return dense.select(*keys, pos, F.when(filled, within).otherwise(F.col("_v0")).alias(value), filled.alias("filled"))
