"""Node registry rows as summaries of stretches of reports, which join without the reports themselves.

A summary knows its stretch's first and last parent, so the change between two stretches that follow each
other shows when they are joined. Reports without a parent count, but don't change it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.changes import detect_changes

#: What the registry says of a node.
FIELDS = ["root", "parent", "first_seen", "last_seen", "heartbeats", "changes"]


def summaries(reports: DataFrame, keys: Sequence[str] = ("node",)) -> DataFrame:
    """One row per key with ``FIELDS`` and ``first_parent``; ``reports`` are distinct, and the keys include ``node``."""
    keys, with_parent = list(keys), F.when(F.col("parent").isNotNull(), F.col("received_at"))
    found = reports.groupBy(*keys).agg(
        F.max_by("root", "received_at").alias("root"),
        F.min_by("parent", with_parent).alias("first_parent"),
        F.max_by("parent", with_parent).alias("parent"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.count(F.lit(1)).alias("heartbeats"),
    )
    labelled = detect_changes(reports.where("parent is not null"), "parent", keys, ["received_at"])
    changes = labelled.where("status = 'changed'").groupBy(*keys).agg(F.count(F.lit(1)).alias("changes"))
    return found.join(changes, keys, "left").na.fill(0, ["changes"])


def follow(before: DataFrame, after: DataFrame) -> DataFrame:
    """Registry rows of nodes in both, where all of a node's reports in ``after`` are newer than those in ``before``."""
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    changed = F.coalesce(a("parent") != b("first_parent"), F.lit(False)).cast("long")
    return before.alias("a").join(after.alias("b"), "node").select(
        "node",
        b("root").alias("root"),
        F.coalesce(b("parent"), a("parent")).alias("parent"),
        a("first_seen").alias("first_seen"),
        b("last_seen").alias("last_seen"),
        (a("heartbeats") + b("heartbeats")).alias("heartbeats"),
        (a("changes") + b("changes") + changed).alias("changes"),
    )


def registry_versions(reports: DataFrame, hour: str = "batch_hour") -> DataFrame:
    """The registry after each hour with reports: one row per such hour and node known by its end.

    Each hour's summary joins what the node's earlier hours came to. The window holds one row for each node and hour.
    """
    hourly = summaries(reports.withColumn(hour, F.date_trunc("hour", "received_at")), ["node", hour])
    last = reports.agg(F.date_trunc("hour", F.max("received_at"))).first()[0]
    hours = hourly.select(hour).distinct()
    known = hourly.groupBy("node").agg(F.min(hour).alias("since"))
    grid = known.select("node", F.explode(F.sequence("since", F.lit(last).cast("timestamp"), F.expr("interval 1 hour"))).alias(hour)).join(hours, hour, "left_semi")
    w = Window.partitionBy("node").orderBy(hour)
    before = F.last("parent", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    steps = grid.join(hourly, ["node", hour], "left").withColumn("between", F.coalesce(before != F.col("first_parent"), F.lit(False)).cast("long"))
    return steps.select(
        hour,
        "node",
        F.last("root", ignorenulls=True).over(w).alias("root"),
        F.last("parent", ignorenulls=True).over(w).alias("parent"),
        F.min("first_seen").over(w).alias("first_seen"),
        F.max("last_seen").over(w).alias("last_seen"),
        F.sum("heartbeats").over(w).alias("heartbeats"),
        F.sum(F.coalesce("changes", F.lit(0)) + F.col("between")).over(w).alias("changes"),
    )
