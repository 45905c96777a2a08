"""Ball arrivals in a four-player ring, throttled per player: two arrivals pass,
the next three are held and released together by the third."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators.gate import hold_and_release as gate
from tickline.runtime import prepare
from tickline.sources import read_table

PASS_N = 2
HOLD_N = 3


def gate_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "gate_arrivals")


def _gated(spark: SparkSession, tables_dir: str, *carry: str) -> DataFrame:
    arrivals = gate_arrivals(spark, tables_dir).select("seq", "player", *carry)
    return gate(arrivals, ["player"], ["seq"], "seq", PASS_N, HOLD_N, carry=carry)


def hold_and_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: its position in the player's cycle and the seq that releases it."""
    return _gated(spark, tables_dir).select("seq", "player", "position", "released_by")


def gate_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, the arrivals still held at the end."""
    g = _gated(spark, tables_dir).where(F.col("released_by").isNull())
    return g.groupBy("player").agg(F.count(F.lit(1)).cast("int").alias("held"), F.min("seq").alias("first_held_seq"))


def gate_hold_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, how long released held arrivals waited (seconds)."""
    g = _gated(spark, tables_dir, "arrived_at").where((F.col("position") > PASS_N) & F.col("released_by").isNotNull())
    wait = (F.unix_micros("release_arrived_at") - F.unix_micros("arrived_at")) / F.lit(1e6)
    return g.withColumn("wait", wait).groupBy("player").agg(
        F.count(F.lit(1)).alias("held_rows"), F.avg("wait").alias("mean_wait"), F.max("wait").alias("max_wait")
    )


# Reference SQL (DuckDB): cycle of 5 rows, positions 1-2 pass, 3-5 released by position 5.

_GATED = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY player ORDER BY seq) - 1 AS rn FROM gate_arrivals),
p AS (SELECT *, (rn % 5 + 1)::INTEGER AS position, rn // 5 AS cyc FROM n),
r AS (SELECT player, cyc, seq AS rel_seq, arrived_at AS rel_at FROM p WHERE position = 5),
g AS (SELECT p.*, CASE WHEN position <= 2 THEN p.seq ELSE r.rel_seq END AS released_by, r.rel_at
      FROM p LEFT JOIN r ON p.player = r.player AND p.cyc = r.cyc)
"""

HOLD_AND_RELEASE_SQL = _GATED + "SELECT seq, player, position, released_by FROM g"

GATE_BACKLOG_SQL = _GATED + """
SELECT player, count(*)::INTEGER AS held, min(seq) AS first_held_seq FROM g WHERE released_by IS NULL GROUP BY player
"""

GATE_HOLD_DELAYS_SQL = _GATED + """
SELECT player, count(*)::BIGINT AS held_rows,
       avg((epoch_us(rel_at) - epoch_us(arrived_at)) / 1e6) AS mean_wait,
       max((epoch_us(rel_at) - epoch_us(arrived_at)) / 1e6) AS max_wait
FROM g WHERE position > 2 AND released_by IS NOT NULL GROUP BY player
"""
