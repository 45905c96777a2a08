"""Sinks: console views, record topics and alarm outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickline.functions.wire import encode_int32, wrap_int32
from tickline.streaming.runner import append_to_table


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows of a batch result."""
    df.show(n, truncate=False)


def write_console(df: DataFrame, mode: str = "update", name: str | None = None) -> DataStreamWriter:
    """Print changed stream rows untruncated (start the returned writer)."""
    w = df.writeStream.outputMode(mode).format("console").option("truncate", False)
    return w.queryName(name) if name else w


def as_records(df: DataFrame, key: str = "key", total: str = "total") -> DataFrame:
    """(key, total) rows as output records: key text and the total as 4 big-endian bytes."""
    return df.select(F.col(key).cast("string").alias("key"), encode_int32(wrap_int32(F.col(total))).alias("value"))


def write_records(df: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Publish (key, total) rows to a Kafka topic, at least once.

    Rows that carry ``window_no`` also get it as a record header, so readers can
    drop the repeats that at-least-once delivery allows.
    """
    cols = [F.col("key").cast("string").alias("key"), encode_int32(wrap_int32(F.col("total"))).alias("value")]
    if "window_no" in df.columns:
        header = F.struct(F.lit("window_no").alias("key"), F.col("window_no").cast("string").cast("binary").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return (
        df.select(*cols)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("includeHeaders", "true")
        .option("checkpointLocation", checkpoint)
    )


def alarm_messages(alarms: DataFrame, topic: str) -> DataFrame:
    """Alarm rows as (topic, payload) messages, payload the alarm text."""
    return alarms.select(F.lit(topic).alias("topic"), F.col("message").alias("payload"), *alarms.columns)


def write_alarms(alarms: DataFrame, path: str, checkpoint: str, topic: str = "alarms") -> DataStreamWriter:
    """Append alarm messages to an alarm table exactly once (start the returned writer)."""
    return append_to_table(alarm_messages(alarms, topic), path, checkpoint)
