"""Keyed records as a topic delivers them: (partition, offset, key, 4-byte value).

``from_kafka_frame`` maps Spark's Kafka source schema onto the record feed's
schema, so the decoders and consumers run unchanged on a live topic.
``read_records`` reads a Kafka topic when the Kafka connector is on the
classpath, else the landed ``topic_records`` feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.sources.schemas import read_table, stream_table


def from_kafka_frame(kafka: DataFrame) -> DataFrame:
    """Kafka source rows as record-feed rows; with read_committed every row is committed."""
    return kafka.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").alias("value_raw"),
        F.lit(True).alias("committed"),
        F.col("timestamp").alias("produced_at"),
    )


def read_records(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    streaming: bool = True,
    starting: str = "earliest",
    committed_only: bool = True,
) -> DataFrame:
    """Records of ``topic`` at Kafka servers ``source``, or of the feed folder ``source``.

    A Kafka read starts at ``starting`` and, with ``committed_only``, reads with
    isolation level read_committed, so aborted transactions are skipped.
    """
    if topic is None:
        df = stream_table(spark, source, "topic_records") if streaming else read_table(spark, source, "topic_records")
        return df.where(F.col("committed")) if committed_only else df
    reader = spark.readStream if streaming else spark.read
    kafka = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", source)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("kafka.isolation.level", "read_committed" if committed_only else "read_uncommitted")
        .load()
    )
    return from_kafka_frame(kafka)
