"""Heartbeat liveness on a fixed tick grid.

A report at time t belongs to tick b = floor((t - origin) / tick) + 1. At tick
k a node has missed k - b ticks, b being its latest report tick <= k, and is
alive while missed < max_missing. Reports are first reduced to one row per
(node, tick) — at most ``ticks`` rows per node, whatever the report rate — and
each node's report ticks become intervals [b, next b - 1]. All outputs derive
from these intervals; only per-tick outputs expand them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.time import floor_tick


@dataclass(frozen=True)
class TickGrid:
    origin_us: int
    tick_seconds: int = 60
    ticks: int = 2880
    max_missing: int = 3

    @property
    def tick_us(self) -> int:
        return self.tick_seconds * 1_000_000

    def tick_time(self, k) -> F.Column:
        return F.timestamp_micros(F.lit(self.origin_us) + k.cast("long") * F.lit(self.tick_us))


def report_ticks(reports: DataFrame, grid: TickGrid, node: str = "node", ts: str = "received_at") -> DataFrame:
    """One row per (node, tick b) with reports: its root and latest non-null parent in that tick."""
    b = floor_tick(F.col(ts), grid.origin_us, grid.tick_us)
    r = reports.withColumn("b", b).where(F.col("b").between(1, grid.ticks))
    return r.groupBy(node, "b").agg(
        F.max_by("root", ts).alias("root"),
        F.max_by("parent", F.when(F.col("parent").isNotNull(), F.col(ts))).alias("tick_parent"),
    )


def intervals(ticks: DataFrame, grid: TickGrid, node: str = "node") -> DataFrame:
    """Per node and report tick b: end = next report tick - 1 (or the last tick),
    the parent in force (latest non-null so far), the node's root and first tick.

    The window is partitioned by node over at most ``grid.ticks`` rows per node.
    """
    w = Window.partitionBy(node).orderBy("b")
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_run = w.rowsBetween(Window.unboundedPreceding, 0)
    return ticks.select(
        node,
        "b",
        F.coalesce(F.lead("b").over(w) - 1, F.lit(grid.ticks)).alias("e"),
        F.last("tick_parent", ignorenulls=True).over(w_run).alias("parent"),
        F.last("root").over(w_all).alias("root"),
        F.min("b").over(w_all).alias("first_b"),
        F.lead("b").over(w).isNull().alias("is_last"),
    )


def liveness(iv: DataFrame, grid: TickGrid, node: str = "node") -> DataFrame:
    """One row per node and tick from its first report tick to the last tick."""
    k = F.explode(F.sequence(F.col("b"), F.col("e"))).alias("k")
    x = iv.select(node, "root", "b", "parent", k)
    missed = (F.col("k") - F.col("b")).cast("int")
    return x.select(
        node,
        "root",
        F.col("k").cast("int").alias("tick"),
        grid.tick_time(F.col("k")).alias("tick_time"),
        missed.alias("missed"),
        (missed < grid.max_missing).alias("is_alive"),
        "parent",
    )


def snapshots(iv: DataFrame, grid: TickGrid, node: str = "node") -> DataFrame:
    """Per tick, the (node, parent) edge of every live node; only live ticks are expanded."""
    last_alive = F.least(F.col("e"), F.col("b") + grid.max_missing - 1)
    x = iv.select(node, "root", "parent", F.explode(F.sequence(F.col("b"), last_alive)).alias("k"))
    return x.select(
        F.col("k").cast("int").alias("tick"),
        grid.tick_time(F.col("k")).alias("tick_time"),
        "root",
        node,
        "parent",
    )


def snapshot_at(iv: DataFrame, grid: TickGrid, tick: int, node: str = "node") -> DataFrame:
    """The (node, parent) edges of one tick; intervals that do not cover it are never expanded."""
    live = iv.where((F.col("b") <= tick) & (F.least(F.col("e"), F.col("b") + grid.max_missing - 1) >= tick))
    return live.select(node, "root", "parent")


def last_live_tick(iv: DataFrame, grid: TickGrid) -> int | None:
    """The last tick with a live node; None without reports."""
    return iv.agg(F.max(F.least(F.col("e"), F.col("b") + grid.max_missing - 1))).first()[0]


def downtime(iv: DataFrame, grid: TickGrid, node: str = "node") -> DataFrame:
    """Maximal runs of dead ticks: from b + max_missing to the interval's end."""
    start = F.col("b") + grid.max_missing
    d = iv.where(F.col("e") >= start)
    return d.select(
        node,
        "root",
        start.cast("int").alias("down_from"),
        F.when(~F.col("is_last"), F.col("e")).cast("int").alias("down_to"),
        (F.col("e") - start + 1).cast("int").alias("ticks"),
    )


def availability(iv: DataFrame, grid: TickGrid, node: str = "node") -> DataFrame:
    """Per node: tracked ticks, alive ticks and their share."""
    alive = F.least(F.col("e") - F.col("b") + 1, F.lit(grid.max_missing))
    g = iv.groupBy(node).agg(
        F.first("root").alias("root"),
        (F.lit(grid.ticks) - F.min("b") + 1).cast("long").alias("tracked"),
        F.sum(alive).cast("long").alias("alive_ticks"),
    )
    return g.withColumn("availability", F.col("alive_ticks") / F.col("tracked"))


def root_counts(iv: DataFrame, grid: TickGrid, root: str = "root") -> DataFrame:
    """Per root and tick: live and tracked-but-dead nodes, by prefix sums of interval deltas.

    Each interval adds +1 alive at b and -1 after its last live tick; each node
    adds +1 tracked at its first tick. Rows per root are bounded by the tick count.
    """
    last_alive = F.least(F.col("e"), F.col("b") + grid.max_missing - 1)
    alive_delta = iv.select(root, F.col("b").alias("k"), F.lit(1).alias("da"), F.lit(0).alias("dt")).unionByName(
        iv.where(last_alive < grid.ticks).select(
            root, (last_alive + 1).alias("k"), F.lit(-1).alias("da"), F.lit(0).alias("dt")
        )
    )
    tracked_delta = iv.where(F.col("b") == F.col("first_b")).select(
        root, F.col("b").alias("k"), F.lit(0).alias("da"), F.lit(1).alias("dt")
    )
    deltas = alive_delta.unionByName(tracked_delta).groupBy(root, "k").agg(
        F.sum("da").alias("da"), F.sum("dt").alias("dt")
    )
    starts = deltas.groupBy(root).agg(F.min("k").alias("k0"))
    grid_rows = starts.select(root, F.explode(F.sequence(F.col("k0"), F.lit(grid.ticks))).alias("k"))
    filled = grid_rows.join(deltas, [root, "k"], "left").na.fill(0, ["da", "dt"])
    w = Window.partitionBy(root).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    out = filled.select(
        root,
        F.col("k").cast("int").alias("tick"),
        F.sum("da").over(w).cast("long").alias("alive"),
        F.sum("dt").over(w).cast("long").alias("_tracked"),
    )
    return out.select(root, "tick", "alive", (F.col("_tracked") - F.col("alive")).alias("dead"))
