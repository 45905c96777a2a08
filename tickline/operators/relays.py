"""How many nodes of a changing network send through each node.

A node keeps its parent for a stretch of ticks, so links are followed per stretch and not per tick: each hop
joins the chains with the stretches of the node they have come to, and keeps the ticks that both have. A
chain remembers its nodes and ends when it meets one again, so cycles end too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.liveness import TickGrid
from tickline.runtime import work_root


def link_stretches(iv: DataFrame, grid: TickGrid, node: str = "node") -> DataFrame:
    """The stretches of ticks ``f`` to ``t`` in which a node is alive and keeps its parent, from liveness intervals.

    The window holds at most ``grid.ticks`` rows for each node.
    """
    w = Window.partitionBy(node).orderBy("b")
    last_alive = F.least(F.col("e"), F.col("b") + grid.max_missing - 1)
    rows = iv.select(node, "parent", "b", last_alive.alias("t"))
    goes_on = (F.lag("t").over(w) == F.col("b") - 1) & F.lag("parent").over(w).eqNullSafe(F.col("parent"))
    opened = rows.withColumn("opens", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    return opened.withColumn("no", F.sum("opens").over(w)).groupBy(node, "no").agg(
        F.first("parent").alias("parent"), F.min("b").alias("f"), F.max("t").alias("t")
    ).drop("no")


def nodes_behind(links: DataFrame, node: str = "node") -> DataFrame:
    """``relay``, a ``node`` that reaches it over parent links, and the ticks ``f`` to ``t`` in which it does.

    One row for each stretch in which the whole chain is unchanged; the stretches of two nodes don't overlap. The
    number of rounds is the length of the longest chain.
    """
    work_root(links.sparkSession)
    links = links.select(F.col(node).alias("at"), F.col("parent").alias("onward"), F.col("f").alias("lf"), F.col("t").alias("lt")).checkpoint()
    chains = links.select(F.array("at").alias("chain"), F.col("onward").alias("to"), F.col("lf").alias("f"), F.col("lt").alias("t"))
    found = None
    while True:
        ahead = chains.where(F.col("to").isNotNull() & ~F.array_contains("chain", F.col("to")))
        meets = (F.col("to") == F.col("at")) & (F.col("f") <= F.col("lt")) & (F.col("lf") <= F.col("t"))
        chains = ahead.join(links, meets).select(
            F.array_append("chain", F.col("at")).alias("chain"), F.col("onward").alias("to"), F.greatest("f", "lf").alias("f"), F.least("t", "lt").alias("t")
        ).checkpoint()
        reached = chains.select(F.element_at("chain", -1).alias("relay"), F.element_at("chain", 1).alias(node), "f", "t")
        found = reached if found is None else found.unionByName(reached)
        if chains.isEmpty():
            return found


def relay_loads(behind: DataFrame) -> DataFrame:
    """Per relay: ticks with nodes behind it, the most at once and the first tick with that many, and the sum over all ticks.

    Nodes are added up where a stretch begins or ends, at most two rows for each relay and tick.
    """
    one = lambda at, n: F.struct(at.cast("long").alias("tick"), F.lit(n).alias("change"))
    steps = behind.select("relay", F.inline(F.array(one(F.col("f"), 1), one(F.col("t") + 1, -1)))).groupBy("relay", "tick").agg(F.sum("change").alias("change"))
    w = Window.partitionBy("relay").orderBy("tick")
    levels = steps.select("relay", "tick", F.sum("change").over(w).alias("load"), (F.lead("tick").over(w) - F.col("tick")).alias("ticks")).where("load > 0")
    best = F.max_by(F.struct("load", "tick"), F.struct("load", -F.col("tick")))
    return levels.groupBy("relay").agg(F.sum("ticks").alias("relay_ticks"), best.alias("peak"), F.sum(F.col("load") * F.col("ticks")).alias("node_ticks"))
