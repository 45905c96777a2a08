"""Sessions: a key's rows in order, parted where it paused for longer than a gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.ordering import number_rows, rows_frame, running_scan


def number_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: int,
    name: str = "session_no",
    size: int | None = None,
    then: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Add ``name``: 1 for the key's first session, one more after each pause of more than ``gap_seconds``.

    A pause of exactly that length stays within the session. Pauses are found per (key, block) and counted with a
    running sum carried from block to block, so that a busy key is never one task. ``position`` keeps each row's
    0-based place within its key under that name; columns in ``then`` order rows of the same time.
    """
    numbered = number_rows(df, [ts, *then], keys, name="_rn")
    paused = rows_frame(numbered, keys, "_rn", 1, 0, lambda w: {"_before": F.lag(ts, 1).over(w)}, size)
    pause = F.unix_micros(ts) - F.unix_micros("_before")
    opens = (F.col("_before").isNull() | (pause > gap_seconds * 1_000_000)).cast("int")
    found = running_scan(paused.withColumn("_opens", opens), keys, "_rn", "_opens", name, "sum", size=size).drop("_before", "_opens")
    return found.withColumnRenamed("_rn", position) if position else found.drop("_rn")


def page_sessions(sessions: DataFrame, user: str, ts: str, page: str, session: str = "session_no") -> DataFrame:
    """One row per session of a user: its time, its number of rows and different pages, and its first and last page.

    A null page counts as an access only. Of pages at the same time, the smallest is the entry and the largest the exit.
    """
    at = F.when(F.col(page).isNotNull(), F.struct(F.col(ts), F.col(page).alias("page")))
    per_page = sessions.groupBy(user, session, page).agg(  # first by page, so that different pages are counted without sets
        F.min(ts).alias("started_at"), F.max(ts).alias("ended_at"), F.count(F.lit(1)).alias("accesses"), F.min(at).alias("first"), F.max(at).alias("last")
    )
    found = per_page.groupBy(user, session).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("accesses").alias("accesses"),
        F.count(page).alias("pages"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    ends = [F.col("first.page").alias("entry_page"), F.col("last.page").alias("exit_page")]
    return found.select(user, F.col(session).cast("int").alias(session), "started_at", "ended_at", "accesses", "pages", *ends)
