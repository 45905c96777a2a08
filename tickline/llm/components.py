"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import durable

#: Edges that a task should at least have, once every core has a task.
TASK_EDGES = 100_000


def _to_least(edges: DataFrame) -> DataFrame:
    """Each node's edges ``a, b`` beside the least node ``m`` among it and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (columns ``a, b``, long) can reach: ``node, component``.

    Alternates large and small stars: each node ties its larger neighbours, then its smaller ones, to the
    least node it knows, until nothing changes. That takes about log n rounds, also for long chains.
    A small graph is held in few partitions: each round shuffles several times, and every shuffle costs
    files and blocks by the number of its partitions.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = durable(ordered.distinct()), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b")).distinct()
        before = state
        tasks = max(edges.sparkSession.sparkContext.defaultParallelism, state[0] // TASK_EDGES)
        both = current.union(current.select("b", "a")).coalesce(tasks)
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = _to_least(large.coalesce(tasks).distinct().coalesce(tasks))
        tied = small.select("a", F.col("m").alias("b")).union(small.where("b != m").select("b", "m"))
        current = durable(tied.coalesce(tasks).distinct().coalesce(tasks))
