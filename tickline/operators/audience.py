"""Traffic figures per hour and day, with exact numbers of different visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("accesses", "bytes_sent", "errors")


def audience(log: DataFrame) -> DataFrame:
    """``accesses``, ``visitors``, ``bytes_sent`` and ``errors`` per period and page, and per period for all pages (null).

    The log is summed per hour, page and visitor first. These sums, not the log, are then laid on their four
    levels (hour or day, one page or all), so a visitor is one row on each and visitors are counted without sets.
    """
    hourly = log.groupBy(F.date_trunc("hour", "accessed_at").alias("hour"), "page_id", "user_id").agg(
        F.count(F.lit(1)).alias("accesses"), F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_sent"), F.count(F.when(F.col("status") >= 400, 1)).alias("errors")
    )
    periods = [("hour", F.col("hour")), ("day", F.date_trunc("day", "hour"))]
    level = lambda period, start, all_pages: F.struct(
        F.lit(period).alias("period"),
        start.alias("period_start"),
        F.lit(all_pages).alias("all_pages"),
        (F.lit(None).cast(log.schema["page_id"].dataType) if all_pages else F.col("page_id")).alias("page"),
    )
    levels = F.inline(F.array(*[level(name, start, all_pages) for name, start in periods for all_pages in (True, False)]))
    laid = hourly.select("user_id", *MEASURES, levels).where(F.col("all_pages") | F.col("page").isNotNull())
    sums = [F.sum(m).alias(m) for m in MEASURES]
    per_visitor = laid.groupBy("period", "period_start", "page", "user_id").agg(*sums)
    found = per_visitor.groupBy("period", "period_start", "page").agg(F.count("user_id").alias("visitors"), *sums)
    return found.select("period", "period_start", F.col("page").alias("page_id"), "accesses", "visitors", "bytes_sent", "errors")
