"""Recognises rows that an earlier micro-batch has already taken."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.streaming.versions import Versions

#: Micro-batches after which the rows taken are remembered as ranges.
SETTLED = 16


class SeenRows:
    """Remembers the identities of all rows taken, in storage that doesn't grow with the feed.

    A row is a copy if its identity ``ids`` was taken before or came before in its own micro-batch. The last
    micro-batches (``settled`` to twice as many) keep one entry for each row, so their rows may come in any order.
    What is older is kept as one range of ``place`` for each lane (the other columns of ``ids``, such as a topic's
    partition): a row within its lane's range counts as a copy. A lane whose rows arrive in order, as a topic's
    partitions do, can be delivered again, or fall behind the others, at any time.
    """

    def __init__(self, folder: str, ids: Sequence[str], place: str, settled: int = SETTLED):
        self.ids, self.place, self.settled = list(ids), place, settled
        self.lanes = [c for c in self.ids if c != place]
        self.recent, self.ranges = Versions(os.path.join(folder, "recent")), Versions(os.path.join(folder, "ranges"))

    def _read(self, rows: DataFrame, first: int, last: int) -> DataFrame:
        """Identities taken by the micro-batches ``first`` to ``last``."""
        schema = T.StructType([rows.schema[c] for c in self.ids] + [T.StructField("batch_id", T.IntegerType())])
        log = rows.sparkSession.read.schema(schema).parquet(self.recent.root)
        return log.where(F.col("batch_id").between(first, last)).select(*self.ids)

    def _ranges(self, rows: DataFrame, version: int) -> DataFrame:
        """The range taken of each lane, as ``low`` and ``high``."""
        place = rows.schema[self.place].dataType
        schema = T.StructType([*[rows.schema[c] for c in self.lanes], T.StructField("low", place), T.StructField("high", place)])
        spark = rows.sparkSession
        return spark.read.schema(schema).parquet(self.ranges.path(version)) if version >= 2 * self.settled - 1 else spark.createDataFrame([], schema)

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``batch`` that are new, each once; a replay of the micro-batch gives the same rows."""
        spark, rows = batch.sparkSession, batch.dropDuplicates(self.ids)
        version = batch_id // self.settled * self.settled - 1  # the last one that has put rows into ranges
        if batch_id > 0:
            low, high = rows.agg(F.min(self.place), F.max(self.place)).first()
            log = self._read(rows, max(0, version - self.settled + 1), batch_id - 1)
            if low is not None:
                log = log.where(F.col(self.place).between(F.lit(low), F.lit(high)))
            rows = rows.join(log, self.ids, "left_anti")
        if version >= 2 * self.settled - 1:
            taken = self._ranges(rows, version).select(*[F.col(c).alias(f"_{c}") for c in self.lanes], "low", "high")
            within = [F.col(self.place).between(F.col("low"), F.col("high")), *[rows[c].eqNullSafe(taken[f"_{c}"]) for c in self.lanes]]
            rows = rows.join(taken, reduce(lambda a, b: a & b, within), "left_anti")
        rows = rows.checkpoint()
        self.recent.write(rows.select(*self.ids), batch_id)
        self.recent.forget(spark, version - self.settled + 1)
        self.ranges.forget(spark, version)
        if (batch_id + 1) % self.settled == 0 and batch_id >= 2 * self.settled - 1:
            self._settle(rows, batch_id)
        return rows

    def _settle(self, rows: DataFrame, batch_id: int) -> None:
        """Adds the identities of the stretch of micro-batches before the last one to the ranges."""
        old = self._read(rows, batch_id - 2 * self.settled + 1, batch_id - self.settled)
        ends = old.select(*self.lanes, F.col(self.place).alias("low"), F.col(self.place).alias("high"))
        found = self._ranges(rows, batch_id - self.settled).unionByName(ends).groupBy(*self.lanes).agg(F.min("low").alias("low"), F.max("high").alias("high"))
        self.ranges.write(found.where("low is not null"), batch_id)
