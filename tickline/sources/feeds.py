"""Readers for the landed feeds, batch or streaming, and the access log as CSV.

Each reader declares its schema, so a scan never pays for type inference and
column pruning and filters reach the files. ``stream=True`` turns a reader into
a file stream over a landing folder (see ``stream_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.json import json_kind, with_json
from tickline.sources.schemas import SCHEMAS, read_table, stream_table


def _feed(spark: SparkSession, path: str, name: str, stream: bool) -> DataFrame:
    return stream_table(spark, path, name) if stream else read_table(spark, path, name)


def read_access_log(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str | None = None,
    infer: bool = False,
) -> DataFrame:
    """The access log, from CSV with a header line or from Parquet.

    ``fmt`` is 'csv' or 'parquet'; by default it follows the file extension.
    CSV columns take the declared access-log schema (or ``schema``) by
    position, and the header line is skipped. ``infer=True`` infers CSV types
    instead, which costs an extra pass over the whole file.
    """
    fmt = fmt or ("csv" if path.lower().endswith((".csv", ".csv.gz")) else "parquet")
    if fmt == "parquet":
        return spark.read.schema(schema or SCHEMAS["access_log"]).parquet(path)
    reader = spark.read.option("header", True)
    if infer and schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema or SCHEMAS["access_log"]).csv(path)


def read_messages(spark: SparkSession, path: str, topic: str | None = None, stream: bool = False) -> DataFrame:
    """Broker messages (seq, received_at, sent_at, topic, payload), optionally of one topic."""
    msgs = _feed(spark, path, "mqtt_messages", stream)
    return msgs if topic is None else msgs.where(F.col("topic") == topic)


def with_tempk(polls: DataFrame, payload: str = "payload", out: str = "tempk") -> DataFrame:
    """Add ``out``: the payload's ``tempk`` when it is a JSON number, else null.

    The payload is parsed once into a projected column that later steps read.
    """
    d = with_json(polls, payload, "_v").withColumn("_t", F.try_variant_get(F.col("_v"), "$.tempk", "variant")).drop("_v")
    d = d.withColumn("_tk", json_kind(F.col("_t")))
    return d.withColumn(out, F.when(F.col("_tk") == "number", F.try_variant_get(F.col("_t"), "$", "double"))).drop("_t", "_tk")


def read_observations(
    spark: SparkSession,
    path: str,
    city: str | None = None,
    country: str | None = None,
    stream: bool = False,
) -> DataFrame:
    """Outside temperatures from successful weather polls, optionally for one place.

    A poll counts when its status is 200 and it has a payload. ``city`` is
    matched trimmed and without regard to case; ``country`` exactly. Returns
    poll_id, polled_at, city, country and tempk (null when not a number).
    """
    polls = _feed(spark, path, "weather_polls", stream)
    ok = polls.where((F.col("status") == 200) & F.col("payload").isNotNull())
    if city is not None:
        ok = ok.where(F.lower(F.regexp_replace(F.col("city"), r"^\s+|\s+$", "")) == F.lit(city.strip().lower()))
    if country is not None:
        ok = ok.where(F.col("country") == F.lit(country))
    return with_tempk(ok).select("poll_id", "polled_at", "city", "country", "tempk")


def read_heartbeats(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Heartbeat reports (node, parent, received_at, root) as delivered, copies included."""
    return _feed(spark, path, "heartbeats", stream)
