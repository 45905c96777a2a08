"""Ordered per-key operators over a stream, each micro-batch a distributed batch job.

A job runs the batch operator over the rows carried from the micro-batch before, followed by the new
rows in order. It returns the new rows' results and the rows that the next micro-batch needs. Every row
is taken once, in whatever order rows arrive; a row that comes after later ones is placed behind them.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.changes import detect_changes
from tickline.operators.gate import hold_and_release
from tickline.operators.sensors import moving_average
from tickline.streaming.runner import write_batch
from tickline.streaming.seen import SeenRows
from tickline.streaming.versions import Versions


class OrderedJob(ABC):
    """Results go to ``out/batch_id=N``, carried rows to ``carry/batch_id=N``; a replay overwrites both."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[str], ids: Sequence[str], out: str, carry: str):
        """``ids`` tells copies; its first column mostly grows with the feed."""
        self.keys, self.order_by, self.out = list(keys), list(order_by), out
        self.seen, self.carried = SeenRows(os.path.join(carry, "seen"), ids, ids[0]), Versions(os.path.join(carry, "rows"))
        self.order = ["_new", *self.order_by]

    def step(self, batch: DataFrame, batch_id: int) -> None:
        new = self.seen.take(batch, batch_id).withColumn("_new", F.lit(True))
        rows = self.extend(new)
        if batch_id > 0:
            before = rows.sparkSession.read.schema(rows.schema).parquet(self.carried.path(batch_id - 1))
            rows = before.withColumn("_new", F.lit(False)).unionByName(rows)
        found = self.run(rows).checkpoint()
        write_batch(self.results(found), self.out, batch_id)
        self.carried.write(self.kept(found).select(*rows.columns), batch_id)
        self.carried.forget(batch.sparkSession, batch_id - 1)

    def extend(self, rows: DataFrame) -> DataFrame:
        """Adds what a carried row has to remember."""
        return rows

    @abstractmethod
    def run(self, rows: DataFrame) -> DataFrame:
        """The batch operator, ordered by ``self.order`` within ``self.keys``."""

    def results(self, found: DataFrame) -> DataFrame:
        return found.where("_new").drop("_new")

    @abstractmethod
    def kept(self, found: DataFrame) -> DataFrame:
        """The rows to carry on."""


class ParentChanges(OrderedJob):
    """Labels each row against its key's row before; carries each key's last row."""

    def __init__(self, value: str, previous: str, *job, **named):
        super().__init__(*job, **named)
        self.value, self.previous = value, previous

    def run(self, rows: DataFrame) -> DataFrame:
        return detect_changes(rows, self.value, self.keys, self.order, previous=self.previous)

    def kept(self, found: DataFrame) -> DataFrame:
        row = F.struct(*[c for c in found.columns if c not in self.keys])
        return found.groupBy(*self.keys).agg(F.max_by(row, F.struct(*self.order)).alias("_last")).select(*self.keys, "_last.*")


class MovingAverage(OrderedJob):
    """The mean of each key's last ``size`` values; carries the last ``size - 1`` rows of each key."""

    def __init__(self, value: str, size: int, *job, **named):
        super().__init__(*job, **named)
        self.value, self.size = value, size

    def run(self, rows: DataFrame) -> DataFrame:
        return moving_average(rows, self.value, self.order, self.keys, self.size, position="_place")

    def results(self, found: DataFrame) -> DataFrame:
        return super().results(found).drop("_place")

    def kept(self, found: DataFrame) -> DataFrame:
        last = found.groupBy(*self.keys).agg(F.max("_place").alias("_last"))
        return found.join(last, self.keys).where(F.col("_place") > F.col("_last") - (self.size - 1))


class Gate(OrderedJob):
    """Emits a row when it passes or is released; carries the rows of each key's unfinished cycle."""

    def __init__(self, row_id: str, pass_n: int, hold_n: int, *job, **named):
        super().__init__(*job, **named)
        self.row_id, self.pass_n, self.hold_n = row_id, pass_n, hold_n

    def extend(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_sent", F.lit(False))

    def run(self, rows: DataFrame) -> DataFrame:
        # The releasing row marks its whole cycle as finished.
        rows = rows.withColumn("_finished", F.lit(True))
        return hold_and_release(rows, self.keys, self.order, self.row_id, self.pass_n, self.hold_n, carry=["_finished"])

    def results(self, found: DataFrame) -> DataFrame:
        return found.where("released_by is not null and not _sent").select(*self.keys, self.row_id, "position", "released_by")

    def kept(self, found: DataFrame) -> DataFrame:
        return found.where("release__finished is null").withColumn("_sent", F.col("released_by").isNotNull())
