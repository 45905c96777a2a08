"""Starting streams, sinks and changelog tables.

``run_available`` processes everything available and stops (trigger
availableNow); with the same checkpoint folder a later run resumes where the
previous one stopped. Update-mode results go to a changelog: each micro-batch
overwrites its own ``batch_id=N`` folder, so a replayed batch rewrites the same
rows and the latest value per key is read back with ``latest_per_key``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; with no ``processing_time``, drain the available input and wait for it."""
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise RuntimeError(f"stream {q.name} failed: {exc}")
    return q


def append_to_table(df: DataFrame, path: str, checkpoint: str, name: str | None = None) -> DataStreamWriter:
    """Exactly-once append into a Parquet table (the file sink's log commits with the checkpoint)."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    return w.queryName(name) if name else w


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows into ``path/batch_id=N``."""
    batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def changelog(df: DataFrame, path: str, checkpoint: str, mode: str = "update", name: str | None = None) -> DataStreamWriter:
    """Write changed rows of every micro-batch to a changelog table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.queryName(name) if name else w


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """A sink read back as a table; an empty table when nothing was written."""
    none = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*none.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return none


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The last written revision of each key in a changelog table."""
    log = read_sink(spark, path, T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*[f.name for f in schema.fields])


def versioned(root: str, version: int) -> str:
    return os.path.join(root, f"batch_id={version}")


def carry_stream(
    df: DataFrame,
    step: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> DataStreamWriter:
    """foreachBatch with a step that reads carry version N-1 and writes outputs and carry N."""
    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(step)
    return w.queryName(name) if name else w
