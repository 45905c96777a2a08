"""Runs of flagged rows merged into incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.ordering import number_rows, running_scan


def merge_runs(df: DataFrame, keys: Sequence[str], ts: str, row_id: str, bad: str, size: int | None = None) -> DataFrame:
    """One row per unbroken run of ``bad`` rows of a key, by time and id: ``first``, ``last``, ``ended_at``, ``alarms``, ``peak_difference``.

    Rows are told apart by how many good rows their key had before them. A run and the good row that ends it share
    that number, so one aggregate with partial sums finds both, however long the run is.
    """
    numbered = number_rows(df, [ts, row_id], keys, name="_rn").withColumn("_good", (~F.col(bad)).cast("int"))
    runs = running_scan(numbered, keys, "_rn", "_good", "_run", "sum", inclusive=False, size=size)
    at = F.when(F.col(bad), F.struct(F.col(ts).alias("at"), F.col(row_id).alias("id")))
    found = runs.groupBy(*keys, "_run").agg(
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.max(F.when(~F.col(bad), F.col(ts))).alias("ended_at"),
        F.count(F.when(F.col(bad), 1)).alias("alarms"),
        F.max(F.when(F.col(bad), F.col("difference"))).alias("peak_difference"),
    )
    return found.where("alarms > 0").drop("_run")
