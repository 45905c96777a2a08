"""Hop counts along parent links, by pointer jumping.

Each round replaces a node's pointer with its pointer's pointer and adds the
hops, so a chain of length d resolves in about log2(d) self-joins of the edge
table. Chains that reach a missing node or a null parent stay unresolved and
get a null depth; a chain whose hop count passes the number of nodes must loop,
so cycles are marked unresolved too. Rounds stop once no chain is open.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.runtime import work_root


def hop_depths(edges: DataFrame, node: str = "node", parent: str = "parent", root: str = "root") -> DataFrame:
    """Per node: depth = 1 when its parent is its root, else 1 + the parent's depth."""
    spark = edges.sparkSession
    work_root(spark)
    keep = [c for c in edges.columns if c != node]
    s = edges.select(
        F.col(node).alias("n"),
        F.col(parent).alias("ptr"),
        F.lit(1).cast("long").alias("hops"),
        F.when(F.col(parent) == F.col(root), F.lit(1).cast("long")).alias("depth"),
        F.col(parent).isNull().alias("dead"),
        F.struct(*[F.col(c) for c in keep]).alias("attrs"),
    ).checkpoint(eager=True)
    n = s.count()
    is_open = F.col("depth").isNull() & ~F.col("dead")
    for _ in range(max(1, math.ceil(math.log2(n + 1)) + 1)):
        if s.where(is_open).isEmpty():
            break
        a = s.alias("a")
        b = s.select("n", "ptr", "hops", "depth", "dead").alias("b")
        j = a.join(b, F.col("a.ptr") == F.col("b.n"), "left")
        open_ = F.col("a.depth").isNull() & ~F.col("a.dead")
        missing = F.col("b.n").isNull()
        step = open_ & ~missing
        hops = F.when(step, F.col("a.hops") + F.col("b.hops")).otherwise(F.col("a.hops"))
        s = j.select(
            F.col("a.n").alias("n"),
            F.when(step, F.col("b.ptr")).otherwise(F.col("a.ptr")).alias("ptr"),
            hops.alias("hops"),
            F.when(step & F.col("b.depth").isNotNull(), F.col("a.hops") + F.col("b.depth")).otherwise(F.col("a.depth")).alias("depth"),
            (
                F.col("a.dead")
                | (open_ & (missing | F.coalesce(F.col("b.dead"), F.lit(False))))
                | (open_ & F.col("b.depth").isNull() & (hops > F.lit(n)))
            ).alias("dead"),
            F.col("a.attrs").alias("attrs"),
        ).checkpoint(eager=True)
    return s.select(F.col("n").alias(node), *[F.col(f"attrs.{c}").alias(c) for c in keep], F.col("depth").cast("int").alias("depth"))
