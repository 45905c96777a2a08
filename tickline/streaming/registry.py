"""The node registry, kept current by a stream of heartbeats."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.operators.registry import FIELDS, follow, summaries
from tickline.streaming.carry import carried
from tickline.streaming.runner import read_sink, versioned
from tickline.streaming.versions import Versions

REPORT = "node string, parent string, received_at timestamp, root string"
REGISTRY = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("root", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("heartbeats", T.LongType()),
    T.StructField("changes", T.LongType()),
])


class RegistryMerge:
    """Merges each micro-batch into the registry left by the one before; version = batch id.

    Where a node's new reports all follow its old ones, the summary of the new ones is added to its row. Only nodes
    with a late or repeated report are worked out anew, from the log of all reports, of which just the buckets (by a
    hash of the node) with such nodes are read. Applying a batch again, or splitting the feed differently, gives the
    same registry.
    """

    def __init__(self, root: str, buckets: int = 64):
        self.reports, self.registry, self.buckets = os.path.join(root, "reports"), Versions(os.path.join(root, "registry")), buckets

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark, bucket = batch.sparkSession, F.pmod(F.xxhash64("node"), F.lit(self.buckets)).cast("int")
        fresh = batch.select("node", "parent", "received_at", "root").dropDuplicates(["node", "received_at"]).withColumn("bucket", bucket)
        fresh.write.mode("overwrite").partitionBy("bucket").parquet(versioned(self.reports, batch_id))
        fresh = spark.read.schema(f"{REPORT}, bucket int").parquet(versioned(self.reports, batch_id))
        new = summaries(fresh).checkpoint()
        old = carried(spark, self.registry.path(batch_id - 1), REGISTRY, batch_id)
        late = new.join(old.select("node", F.col("last_seen").alias("upto")), "node").where("first_seen <= upto").select("node").checkpoint()
        added = new.join(old, "node", "left_anti").unionByName(follow(old, new.join(late, "node", "left_anti")), allowMissingColumns=True)
        rows = old.join(new, "node", "left_anti").unionByName(added.select("node", *FIELDS))
        if not late.isEmpty():
            rows = rows.join(late, "node", "left_anti").unionByName(self._anew(late, batch_id, bucket))
        self.registry.write(rows, batch_id)
        self.registry.forget(spark, batch_id - 1)

    def _anew(self, nodes: DataFrame, batch_id: int, bucket: F.Column) -> DataFrame:
        """Registry rows of some nodes from all their reports."""
        # At most ``buckets`` small integers reach the driver; they prune the log to those folders.
        held = [r[0] for r in nodes.select(bucket).distinct().collect()]
        log = nodes.sparkSession.read.schema(f"{REPORT}, batch_id int, bucket int").parquet(self.reports)
        log = log.where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(held)).join(nodes, "node", "left_semi")
        return summaries(log.dropDuplicates(["node", "received_at"])).select("node", *FIELDS)

    def current(self, spark: SparkSession) -> DataFrame:
        """The registry after the last micro-batch."""
        versions = read_sink(spark, self.registry.root, T.StructType([*REGISTRY.fields, T.StructField("batch_id", T.IntegerType())]))
        return versions.where(F.col("batch_id") == F.lit(versions.agg(F.max("batch_id")).first()[0])).drop("batch_id")
