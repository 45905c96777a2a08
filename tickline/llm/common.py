"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.runtime import prepare, work_root

#: Characters that separate words and are stripped from lines: space and the ASCII controls 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Documents without an id count as one document after all others.
NO_ID = 2**63 - 1


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def columns(frame: DataFrame, *without: str) -> list[Column]:
    """All columns but those named ``without``, whatever signs their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in frame.columns if c not in without]


def durable(frame: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder, so that its work is done once and outlives executors."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def order_id(doc_id: Column | str) -> Column:
    """The id that orders documents: a missing id sorts last."""
    return F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(NO_ID)).cast("long")


def wide_hash(value: Column, salt: int = 1) -> tuple[Column, Column]:
    """Two 64-bit hashes of a value that together tell values apart at any corpus size."""
    return F.xxhash64(value), F.xxhash64(F.lit(salt), value)


def checked_broadcast(rows: DataFrame, most: int = 1_000_000, entries: Column | None = None) -> DataFrame:
    """Marks narrow rows for broadcasting if they are few enough; otherwise Spark joins them by a shuffle.

    Rows that hold lists count as one each plus the number of their ``entries``.
    """
    size = rows.count() if entries is None else rows.agg(F.sum(entries + 1)).first()[0] or 0
    return F.broadcast(rows) if size <= most else rows
