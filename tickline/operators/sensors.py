"""Sensor operators: moving averages over the last N readings, as-of lookups and
deviation verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.ordering import number_rows, rows_frame, running_scan


def moving_average(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    size: int = 10,
    average: str = "average",
    window: str = "window",
    position: str | None = None,
) -> DataFrame:
    """Per row, the mean and the list (oldest first) of the key's last ``size`` values, itself included.

    With no keys all rows share one window. The frame is evaluated per (key,
    block) with a ``size - 1`` row margin, so neither a busy key nor the global
    sequence lands in one task. ``position`` keeps each row's 0-based place
    within its key under that name.
    """
    numbered = number_rows(df, order_by, keys, name="_rn")

    def cols(w):
        frame = w.rowsBetween(-(size - 1), 0)
        return {average: F.avg(value).over(frame), window: F.collect_list(value).over(frame)}

    framed = rows_frame(numbered, keys, "_rn", size - 1, 0, cols)
    return framed.withColumnRenamed("_rn", position) if position else framed.drop("_rn")


def asof_latest(
    probes: DataFrame,
    updates: DataFrame,
    time_probe: str,
    time_update: str,
    value: str,
    probe_id: Sequence[str],
    update_id: Sequence[str],
    keys: Sequence[str] = (),
    default: float | None = 0.0,
    out: str | None = None,
) -> DataFrame:
    """Give each probe row the latest ``value`` of ``updates`` at or before its time.

    Ties in time put updates before probes; look-back is unbounded; probes with
    no earlier update get ``default``. The inputs are tagged and unioned, numbered
    per key in (time, tag, id) order and forward-filled block by block.
    """
    out = out or value
    keys = list(keys)
    ids = [f"_id{i}" for i in range(max(len(probe_id), len(update_id)))]
    carried = [f for f in probes.schema.fields if f.name not in keys]

    def tagged(df, t, tag, id_cols, is_probe):
        cols = [F.col(k) for k in keys] + [F.col(t).alias("_t"), F.lit(tag).alias("_tag")]
        for i, name in enumerate(ids):
            cols.append((F.col(id_cols[i]) if i < len(id_cols) else F.lit(None)).alias(name))
        cols.append((F.lit(None) if is_probe else F.col(value)).cast("double").alias("_v"))
        for f in carried:
            cols.append((F.col(f.name) if is_probe else F.lit(None).cast(f.dataType)).alias(f"_x_{f.name}"))
        return df.select(*cols)

    u = tagged(updates, time_update, 0, update_id, False)
    p = tagged(probes, time_probe, 1, probe_id, True)
    both = u.unionByName(p)
    numbered = number_rows(both, ["_t", "_tag", *ids], keys, name="_rn")
    filled = running_scan(numbered, keys, "_rn", "_v", "_f", how="last", inclusive=True)
    found = (F.coalesce(F.col("_f"), F.lit(default)) if default is not None else F.col("_f")).alias(out)
    # Probe rows carry their own columns through the scan, so no join back to the probes is needed.
    by_name = {k: F.col(k) for k in keys} | {f.name: F.col(f"_x_{f.name}").alias(f.name) for f in carried}
    return filled.where(F.col("_tag") == 1).select(*[by_name[c] for c in probes.columns], found)


def classify_deviation(df: DataFrame, a: str, b: str, k: str, difference: str = "difference", flag: str = "coherent") -> DataFrame:
    """``difference = |a - b|``; a row is incoherent only when difference > k, strictly.

    A null difference (missing reading) is coherent, and so is a difference equal to k.
    """
    d = F.abs(F.col(a) - F.col(b))
    return df.withColumn(difference, d).withColumn(flag, F.coalesce(~(F.col(difference) > F.col(k)), F.lit(True)))
