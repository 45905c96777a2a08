"""Alarm counts under many thresholds at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.sensors import asof_latest


def alarms_by_threshold(differences: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per site and threshold ``k``: ``observations``, ``alarms`` (differences above k) and ``alarm_share``.

    Rows are not judged once per threshold. Each finds the highest threshold below its difference (``site``,
    ``poll_id``, ``difference``), by the lookup that finds the latest update before a time. It then raises an alarm
    under that one and all lower ones, so a running sum over the thresholds gives every count.
    """
    highest = asof_latest(differences, thresholds, "difference", "k", "k", ["poll_id"], ["k"], default=None)
    passed = highest.groupBy("site", "k").agg(F.count(F.lit(1)).alias("n"))
    per_site = passed.groupBy("site").agg(F.sum("n").alias("observations"))
    # The result has a row for every site and threshold; both tables hold one row for each.
    grid = thresholds.crossJoin(per_site).join(passed, ["site", "k"], "left")
    from_top = Window.partitionBy("site").orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    found = grid.withColumn("alarms", F.coalesce(F.sum("n").over(from_top), F.lit(0)))
    return found.select("site", "k", "observations", "alarms", (F.col("alarms") / F.col("observations")).alias("alarm_share"))
