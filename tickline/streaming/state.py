"""A stored table of each key's newest row, kept current by a stream."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.streaming.runner import read_sink
from tickline.streaming.versions import Versions


class NewestPerKey:
    """Per key, the row with the greatest ``order``, in whatever order and however often rows arrive.

    A deletion is a row like any other whose ``deleted`` is true: it stays as a marker, so that an older
    row that comes later can't bring its key back. A micro-batch only writes its own newest row of each key;
    every ``fold`` micro-batches these are merged into the table, and reading merges the few since then.
    """

    def __init__(self, root: str, keys: Sequence[str], order: Sequence[str], schema: T.StructType, fold: int = 8):
        self.keys, self.order, self.schema, self.fold = list(keys), list(order), schema, fold
        self.changes, self.table = Versions(os.path.join(root, "changes")), Versions(os.path.join(root, "table"))

    def newest(self, rows: DataFrame) -> DataFrame:
        """One row per key; partly merged before the shuffle, so a busy key is no large group."""
        row = F.struct(*[c for c in self.schema.fieldNames() if c not in self.keys])
        found = rows.groupBy(*self.keys).agg(F.max_by(row, F.struct(*self.order)).alias("_row"))
        return found.select(*self.keys, "_row.*").select(*self.schema.fieldNames())

    def _upto(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All keys, deleted ones included, after a micro-batch."""
        folded = (batch_id + 1) // self.fold * self.fold - 1
        log = read_sink(spark, self.changes.root, T.StructType([*self.schema.fields, T.StructField("batch_id", T.IntegerType())]))
        rows = log.where(F.col("batch_id").between(folded + 1, batch_id)).drop("batch_id")
        if folded >= 0:
            rows = rows.unionByName(spark.read.schema(self.schema).parquet(self.table.path(folded)))
        return self.newest(rows)

    def step(self, batch: DataFrame, batch_id: int) -> None:
        """Merges a micro-batch with the columns of ``schema``."""
        spark = batch.sparkSession
        self.changes.write(self.newest(batch), batch_id)
        if (batch_id + 1) % self.fold == 0:
            rows = self.newest(spark.read.schema(self.schema).parquet(self.changes.path(batch_id)).unionByName(self._upto(spark, batch_id - 1)))
            self.table.write(rows, batch_id)
        # The table after the last merge but one serves a micro-batch that is replayed.
        done = batch_id // self.fold * self.fold - 1
        self.changes.forget(spark, done + 1)
        self.table.forget(spark, done)

    def current(self, spark: SparkSession) -> DataFrame:
        """The keys that are not deleted, after the last micro-batch."""
        last = read_sink(spark, self.changes.root, T.StructType([T.StructField("batch_id", T.IntegerType())])).agg(F.max("batch_id")).first()[0]
        rows = self._upto(spark, last) if last is not None else spark.createDataFrame([], self.schema)
        return rows.where("not deleted").drop("deleted")
