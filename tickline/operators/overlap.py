"""How much the member sets of items overlap, such as the visitors of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.traffic import rank_within

#: Items of one member that meet in a task, on each side.
BLOCK = 64


def shared_members(rows: DataFrame, item: str, member: str, block: int = BLOCK) -> DataFrame:
    """For every two items with a common member: ``item`` < ``other`` and ``shared``, the number of common members.

    ``rows`` may repeat; null items and members don't count. A member's items are dealt to blocks, and each pair of
    blocks is joined by itself, so that the pairs of a busy member spread over many tasks.
    """
    seen = rows.select(F.col(item).alias("item"), F.col(member).alias("member")).where("item is not null and member is not null").distinct()
    sizes = seen.groupBy("member").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = seen.join(sizes, "member", "left").na.fill(1, ["blocks"]).withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("member", "item", F.col("own").alias("a"), every.alias("b"))
    right = dealt.select("member", F.col("item").alias("other"), every.alias("a"), F.col("own").alias("b"))
    pairs = left.join(right, ["member", "a", "b"]).where(F.col("item") < F.col("other"))
    return pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("shared"))


def most_alike(rows: DataFrame, item: str, member: str, k: int = 5) -> DataFrame:
    """For each item, the ``k`` others whose members overlap most with its own (shared over all members; ties by item).

    Returns ``item``, ``rank`` from 1, ``other``, ``shared`` and ``similarity``. Items without a shared member have no row.
    """
    sizes = rows.where(F.col(item).isNotNull() & F.col(member).isNotNull()).select(item, member).distinct().groupBy(F.col(item).alias("item")).count()
    shared = shared_members(rows, item, member)
    both = shared.unionByName(shared.select(F.col("other").alias("item"), F.col("item").alias("other"), "shared"))
    sized = both.join(sizes.withColumnRenamed("count", "n"), "item").join(sizes.select(F.col("item").alias("other"), F.col("count").alias("m")), "other")
    alike = sized.withColumn("similarity", F.col("shared") / (F.col("n") + F.col("m") - F.col("shared")))
    return rank_within(alike, ["item"], "similarity", "other", k).select("item", "rank", "other", "shared", "similarity")
