"""Page flow: which page follows which within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.ordering import running_scan
from tickline.operators.sessions import number_sessions


def page_moves(log: DataFrame, user: str, ts: str, page: str, gap_seconds: int, size: int | None = None) -> DataFrame:
    """Per page and the page after it in a session: ``moves`` and their ``share`` of all steps of the page.

    A null next page stands for leaving. Accesses go by time, then page; neighbours with the same page are one
    step, and null pages are no steps but keep a session going. Each access looks back at the last page its user
    had, which is carried from block to block, so that a busy user is never one task. Those who leave are the steps
    that no move starts from, so no session is ever gathered.
    """
    sessions = number_sessions(log.select(user, ts, page), [user], ts, gap_seconds, size=size, then=[page], position="_at")
    seen = sessions.withColumn("_step", F.when(F.col(page).isNotNull(), F.struct("session_no", F.col(page).alias("page"))))
    steps = running_scan(seen, [user], "_at", "_step", "_before", inclusive=False, size=size).where(
        F.col("_step").isNotNull() & ~F.col("_before").eqNullSafe(F.col("_step"))
    )
    came_from = F.when(F.col("_before.session_no") == F.col("session_no"), F.col("_before.page"))
    # Few rows from here on: one for each pair of pages that occurs.
    pairs = steps.groupBy(came_from.alias("_from"), F.col(page).alias("_to")).agg(F.count(F.lit(1)).alias("n"))
    # Each pair is a step of the page it leads to, and a move from the page it starts at.
    sides = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("_to").alias("page_id"), F.lit(None).cast(log.schema[page].dataType).alias("next_page"), F.col("n").alias("steps"), F.lit(0).cast("long").alias("moves")),
                F.struct(F.col("_from").alias("page_id"), F.col("_to").alias("next_page"), F.lit(0).cast("long").alias("steps"), F.col("n").alias("moves")),
            )
        )
    ).where(F.col("page_id").isNotNull())
    totals = sides.groupBy("page_id").agg(F.sum("steps").alias("steps"), F.sum("moves").alias("gone_on"))
    onward = sides.where("moves > 0").select("page_id", "next_page", "moves")
    leaving = totals.where("steps > gone_on").select("page_id", F.lit(None).cast(log.schema[page].dataType).alias("next_page"), (F.col("steps") - F.col("gone_on")).alias("moves"))
    return onward.unionByName(leaving).join(totals, "page_id").select("page_id", "next_page", "moves", (F.col("moves") / F.col("steps")).alias("share"))
