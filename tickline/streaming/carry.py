"""Streaming jobs that run a batch operator per micro-batch with a carried state.

Micro-batch N reads the carry written by batch N-1, runs the batch operator on
the carry plus its new rows, and writes its output into ``out/batch_id=N`` and
its carry into ``carry/batch_id=N``, both by overwrite. Spark replays an
unfinished batch with the same id and input, so a replay rewrites the same
output and carry: output windows commit together with input progress.
The work inside a batch is the distributed batch operator, not one task.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.operators.ordering import number_rows
from tickline.streaming.runner import write_batch
from tickline.streaming.seen import SeenRows
from tickline.streaming.versions import Versions


def carried(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What the micro-batch before ``batch_id`` left at ``path``: empty for the first one, an error if it is lost."""
    return spark.read.schema(schema).parquet(path) if batch_id > 0 else spark.createDataFrame([], schema)


class GlobalCountWindows:
    """Global count-window sums over a stream with the unfinished remainder carried.

    ``order_by`` orders the records of a micro-batch. ``lanes`` and ``pos``
    identify a record (a topic's partition and offset). Carry: the pending
    records (fewer than ``size``, numbered before any new record), the next
    window number and the identities of all records taken. A record with a
    known identity is a copy and is dropped; any other is counted in the
    micro-batch that brings it, also when later ones came first.
    """

    def __init__(
        self,
        value: str,
        order_by: Sequence[str],
        size: int,
        out: str,
        carry: str,
        global_key: str = "sum",
        lanes: Sequence[str] = ("partition",),
        pos: str = "offset",
    ):
        self.value, self.order_by, self.size = value, list(order_by), size
        self.out, self.carry, self.global_key = out, Versions(carry), global_key
        self.seen = SeenRows(os.path.join(carry, "seen"), [*lanes, pos], pos)
        self.columns = list(dict.fromkeys([*self.order_by, *lanes, pos, value]))

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark, cols = batch.sparkSession, self.columns
        new = self.seen.take(batch.select(*cols).where(F.col(self.value).isNotNull()), batch_id)
        meta_schema = T.StructType([T.StructField("next_window", T.LongType())])
        pending = carried(spark, self.carry.path(batch_id - 1, "pending"), new.schema, batch_id)
        base = carried(spark, self.carry.path(batch_id - 1, "meta"), meta_schema, batch_id).first()["next_window"] if batch_id > 0 else 0
        tagged = pending.withColumn("_tag", F.lit(0)).unionByName(new.withColumn("_tag", F.lit(1)))
        numbered = number_rows(tagged, ["_tag", *self.order_by], name="_rn")
        total = numbered.count()
        complete = total // self.size
        windows = (
            numbered.where(F.col("_rn") < complete * self.size)
            .groupBy(F.floor(F.col("_rn") / self.size).alias("_w"))
            .agg(F.sum(F.col(self.value).cast("long")).alias("total"))
            .select(F.lit(self.global_key).alias("key"), (F.col("_w") + base).cast("long").alias("window_no"), "total")
        )
        write_batch(windows, self.out, batch_id)
        self.carry.write(numbered.where(F.col("_rn") >= complete * self.size).select(*cols), batch_id, "pending")
        self.carry.write(spark.createDataFrame([(base + complete,)], meta_schema), batch_id, "meta")
        self.carry.forget(spark, batch_id - 1)


class KeyedCountWindows:
    """Per-key count-window sums over a stream, each micro-batch a distributed batch job.

    ``order_by`` identifies a record and ends with a position that mostly grows
    (a topic's partition and offset). Carry: one summary row per key (records in
    its open window, their partial sum, the open window's number) and the
    identities of all records taken.

    A micro-batch drops the copies of records already taken,
    numbers the new records per key in ``order_by`` order with the skew-safe
    ``number_rows``, shifts each key's numbers by its carried count, and sums
    windows with a partial-then-final aggregate. A key's records are taken in
    arrival order across micro-batches, so no key has to fit in one task.
    """

    def __init__(self, value: str, key: str, order_by: Sequence[str], size: int, out: str, carry: str, publish=None):
        self.value, self.key, self.order_by, self.size = value, key, list(order_by), size
        self.seen = SeenRows(os.path.join(carry, "seen"), self.order_by, self.order_by[-1])
        self.out, self.carry, self.publish = out, Versions(carry), publish

    def _summary_schema(self, schema: T.StructType) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.key, schema[self.key].dataType),
                T.StructField("n", T.LongType()),
                T.StructField("partial", T.LongType()),
                T.StructField("window_no", T.LongType()),
            ]
        )

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        k, size = self.key, self.size
        cols = [k, *self.order_by, self.value]
        new = self.seen.take(batch.select(*cols).where(F.col(self.value).isNotNull()), batch_id)
        summary = carried(spark, self.carry.path(batch_id - 1, "summary"), self._summary_schema(new.schema), batch_id)
        numbered = number_rows(new, self.order_by, [k], name="_rn")

        sm = summary.select(F.col(k).alias("_sk"), "n", "partial", F.col("window_no").alias("_w0"))
        j = numbered.join(sm, numbered[k].eqNullSafe(sm["_sk"]), "left")
        n0 = F.coalesce(F.col("n"), F.lit(0))
        per_window = (
            j.withColumn("_rel", F.floor((n0 + F.col("_rn")) / F.lit(size)).cast("long"))
            .groupBy(k, "_rel")
            .agg(
                F.sum(F.col(self.value).cast("long")).alias("_s"),
                F.count(F.lit(1)).alias("_c"),
                F.first("n").alias("_n0"),
                F.first("partial").alias("_p0"),
                F.first("_w0").alias("_w0"),
            )
        )
        first = F.col("_rel") == 0
        windows = per_window.select(
            k,
            "_rel",
            (F.coalesce(F.col("_w0"), F.lit(0)) + F.col("_rel")).alias("window_no"),
            (F.col("_s") + F.when(first, F.coalesce(F.col("_p0"), F.lit(0))).otherwise(0)).alias("total"),
            (F.col("_c") + F.when(first, F.coalesce(F.col("_n0"), F.lit(0))).otherwise(0)).alias("count"),
        ).checkpoint(eager=True)
        complete = windows.where(F.col("count") == size).select(k, "window_no", "total")
        write_batch(complete, self.out, batch_id)
        if self.publish is not None:
            self.publish(complete, batch_id)

        last = windows.groupBy(k).agg(F.max_by(F.struct("window_no", "total", "count"), F.col("_rel")).alias("_l"))
        done = F.col("_l.count") == size
        touched = last.select(
            k,
            F.when(done, F.lit(0)).otherwise(F.col("_l.count")).cast("long").alias("n"),
            F.when(done, F.lit(0)).otherwise(F.col("_l.total")).cast("long").alias("partial"),
            (F.col("_l.window_no") + F.when(done, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("window_no"),
        )
        kept = summary.join(touched.select(F.col(k).alias("_tk")), summary[k].eqNullSafe(F.col("_tk")), "left_anti")
        self.carry.write(kept.unionByName(touched), batch_id, "summary")
        self.carry.forget(spark, batch_id - 1)
