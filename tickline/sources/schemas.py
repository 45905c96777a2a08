"""Declared schemas of the input feeds; reads never infer types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "access_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("page_id", T.IntegerType()),
        T.StructField("accessed_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]),
    "page_visits": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("visit_ts", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "topic_records": T.StructType([
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value_raw", T.BinaryType()),
        T.StructField("committed", T.BooleanType()),
        T.StructField("produced_at", T.TimestampType()),
    ]),
    "mqtt_messages": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]),
    "weather_polls": T.StructType([
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]),
    "sites": T.StructType([
        T.StructField("site", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
    ]),
    "heartbeats": T.StructType([
        T.StructField("node", T.StringType()),
        T.StructField("parent", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("root", T.StringType()),
    ]),
    "series_points": T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "gate_arrivals": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("ball_id", T.LongType()),
        T.StructField("launcher", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]),
}


def _location(path_or_dir: str, name: str) -> str:
    if path_or_dir.endswith(".parquet") or os.path.isfile(path_or_dir):
        return path_or_dir
    return os.path.join(path_or_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of feed ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_location(tables_dir, name))


MAX_FILES_CONF = "tickline.stream.maxFilesPerTrigger"


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of feed ``name``: every ``name*.parquet`` file landing in ``source_dir``.

    A micro-batch takes all files that have landed, so a backlog runs as one distributed job and in one
    order. ``max_files_per_trigger`` or the ``tickline.stream.maxFilesPerTrigger`` setting limits the files.
    """
    limit = max_files_per_trigger or spark.conf.get(MAX_FILES_CONF, None)
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}*.parquet")
    return (reader.option("maxFilesPerTrigger", str(limit)) if limit else reader).parquet(source_dir)
