"""Loading with validation: each loader returns (clean, quarantine) DataFrames.

Quarantined rows keep their columns and get a ``reason``, so nothing read is
silently lost; ``write_loaded`` persists both sides from one scan of the input.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickline.functions.wire import decode_int32


@dataclass(frozen=True)
class Loaded:
    """Tables written by a load, and how many rows went into each."""

    clean: str
    quarantine: str
    clean_rows: int
    quarantined_rows: int


def write_loaded(marked: DataFrame, folder: str, both: bool = False) -> Loaded:
    """Writes rows without a ``reason`` to the clean table in ``folder`` and the others to the quarantine table.

    Both are written in one pass, which also counts them. With ``both``, quarantined rows are in the clean table too.
    """
    clean, quarantine = F.col("reason").isNull() | F.lit(both), F.col("reason").isNotNull()
    seen = Observation()
    counted = marked.observe(seen, F.count_if(clean).alias("clean"), F.count_if(quarantine).alias("quarantine"))
    tables = F.array_compact(F.array(F.when(clean, "clean"), F.when(quarantine, "quarantine")))
    counted.withColumn("table", F.explode(tables)).write.partitionBy("table").parquet(folder)
    return Loaded(os.path.join(folder, "table=clean"), os.path.join(folder, "table=quarantine"), seen.get["clean"], seen.get["quarantine"])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result as a Parquet table."""
    df.write.mode(mode).parquet(path)


def mark_access_log(log: DataFrame, low: int = 1, high: int = 100) -> DataFrame:
    """Adds the ``reason`` why a line is not usable: no page, or one outside ``low`` to ``high``; null if it is."""
    page = F.col("page_id")
    return log.withColumn("reason", F.when(page.isNull(), "null_page").when(~page.between(low, high), "page_out_of_range"))


def load_access_log(log: DataFrame, low: int = 1, high: int = 100) -> tuple[DataFrame, DataFrame]:
    """Split the access log into usable accesses and lines with a missing or out-of-range page.

    Repeated lines stay, each as its own access.
    """
    ok = F.col("page_id").isNotNull() & F.col("page_id").between(low, high)
    clean = log.where(ok)
    quarantine = log.where(~ok | F.col("page_id").isNull()).withColumn(
        "reason",
        F.when(F.col("page_id").isNull(), F.lit("null_page")).otherwise(F.lit("page_out_of_range")),
    )
    return clean, quarantine


def mark_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Distinct reports, with the ``reason`` where the parent can't be read."""
    return heartbeats.dropDuplicates(["node", "received_at"]).withColumn("reason", F.when(F.col("parent").isNull(), "null_parent"))


def _split(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def load_heartbeats(heartbeats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct heartbeat reports, split into readable ones and those with a null parent.

    Copies share (node, received_at), so deduplicating on that pair removes
    repeated deliveries. Null-parent reports still prove a node was alive.
    """
    return _split(mark_heartbeats(heartbeats))


def mark_records(records: DataFrame) -> DataFrame:
    """Distinct records with their decoded value and raw bytes, and the ``reason`` where there is no value."""
    decoded = records.dropDuplicates(["partition", "offset"]).withColumn("value", decode_int32(F.col("value_raw")))
    return decoded.withColumn("reason", F.when(F.col("value_raw").isNull(), "tombstone").when(F.col("value").isNull(), "bad_length"))


def decode_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per distinct (partition, offset) with its 32-bit value decoded.

    A tombstone or a value that is not exactly 4 bytes decodes to null and is
    also quarantined with its raw bytes.
    """
    marked = mark_records(records)
    clean = marked.select("partition", "offset", "key", "value", "committed", "produced_at")
    quarantine = marked.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "committed", "produced_at", "value_raw", "reason")
    return clean, quarantine


def mark_series_points(points: DataFrame) -> DataFrame:
    """Distinct points, with the ``reason`` where the value is missing or not finite."""
    v = F.col("value")
    bad = F.when(v.isNull(), "null_value").when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), "non_finite")
    return points.dropDuplicates(["series_id", "pos"]).withColumn("reason", bad)


def load_series_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per distinct (series_id, pos) with a finite value; the rest quarantined."""
    return _split(mark_series_points(points))
