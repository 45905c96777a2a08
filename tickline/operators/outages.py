"""Which silent relay an outage comes from.

A node that can't be heard may be well: its reports go through its parent. So each outage is followed up its parent
links for as long as the next node is silent too, and the last one is the cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.liveness import TickGrid
from tickline.runtime import work_root


def outage_sources(iv: DataFrame, grid: TickGrid, node: str = "node") -> DataFrame:
    """One row per outage in the liveness intervals: ``down_from``, its ``cause`` and the ``hops`` to it.

    A relay counts as silent one missed tick before it counts as dead, since reports jitter. Links are those at
    the outage's first tick. Links that come back to a node already passed leave cause and hops null. Only
    silences are joined, never the ticks, and there is one round for each hop of the longest silent chain.
    """
    work_root(iv.sparkSession)
    iv = iv.select(node, "root", "parent", "b", "e").where(F.col("e") - F.col("b") >= grid.max_missing - 1).checkpoint()
    silent = iv.select(F.col(node).alias("at"), F.col("parent").alias("onward"), (F.col("b") + grid.max_missing - 1).alias("f"), F.col("e").alias("t"))
    down = F.col("b") + grid.max_missing
    open_ = iv.where(F.col("e") >= down).select(node, "root", down.alias("down_from"), F.array(node).alias("chain"), F.col("parent").alias("to"))
    found = None
    while True:
        step = open_.join(silent, (F.col("to") == F.col("at")) & F.col("down_from").between(F.col("f"), F.col("t")), "left")
        loops = F.array_contains("chain", F.col("at"))
        step = step.withColumn("state", F.when(F.col("at").isNull(), "cause").when(loops, "loop").otherwise("open")).checkpoint()
        is_cause = F.col("state") == "cause"
        ended = step.where("state <> 'open'").select(
            node,
            "root",
            F.col("down_from").cast("int").alias("down_from"),
            F.when(is_cause, F.element_at("chain", -1)).alias("cause"),
            F.when(is_cause, F.size("chain") - 1).alias("hops"),
        )
        found = ended if found is None else found.unionByName(ended)
        open_ = step.where("state = 'open'").select(node, "root", "down_from", F.array_append("chain", F.col("at")).alias("chain"), F.col("onward").alias("to"))
        if open_.isEmpty():
            return found
