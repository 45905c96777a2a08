"""The keyed record topic: decoding, read-committed views and ten-record sums.

Values arrive as 4-byte big-endian signed integers. A global consumer sums
every ten committed records in (produced_at, partition, offset) order; a
per-key consumer sums every ten records of a key in (partition, offset) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.wire import encode_int32, wrap_int32
from tickline.operators.count_windows import count_window_sum, pending_tail
from tickline.runtime import new_run_dir, prepare
from tickline.sources import decode_records, read_table
from tickline.sources.loaders import mark_records, write_loaded
from tickline.streaming.runner import read_sink

WINDOW = 10
GLOBAL_ORDER = ["produced_at", "partition", "offset"]
KEY_ORDER = ["partition", "offset"]


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "topic_records")


def records_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record with its decoded value (null when undecodable)."""
    clean, _ = decode_records(topic_records(spark, tables_dir))
    return clean


def write_records(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes all decoded records, and those without a value again as quarantine, in one pass; returns the decoded ones."""
    loaded = write_loaded(mark_records(topic_records(spark, tables_dir)), folder or new_run_dir(spark, "records"), both=True)
    return read_sink(spark, loaded.clean, records_decode(spark, tables_dir).schema)


def records_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value is a tombstone or not exactly 4 bytes."""
    _, quarantine = decode_records(topic_records(spark, tables_dir))
    return quarantine


def committed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a read-committed consumer sees: committed records with a decoded value."""
    d = records_decode(spark, tables_dir)
    return d.where(F.col("committed") & F.col("value").isNotNull()).select(
        "partition", "offset", "key", "value", "produced_at"
    )


def decoded_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a decoded value, committed or not (a reader without transactions)."""
    return records_decode(spark, tables_dir).where(F.col("value").isNotNull())


def global_ten_sums_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of every ten committed records across all keys, as 64-bit totals."""
    return count_window_sum(committed_records(spark, tables_dir), "value", GLOBAL_ORDER, (), WINDOW)


def global_ten_sums_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global ten-record sums wrapped to signed 32 bits, as an int consumer computes them."""
    return count_window_sum(
        committed_records(spark, tables_dir), "value", GLOBAL_ORDER, (), WINDOW, wrap_int32_total=True
    )


def per_key_ten_sums_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key (null keys as one group), sums of every ten records."""
    return count_window_sum(decoded_values(spark, tables_dir), "value", KEY_ORDER, ["key"], WINDOW)


def pending_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the records still waiting for a complete window."""
    return pending_tail(decoded_values(spark, tables_dir), "value", KEY_ORDER, ["key"], WINDOW)


def per_key_sum_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key sums as output records: the total wrapped to 32 bits and written as 4 wire bytes."""
    sums = per_key_ten_sums_batch(spark, tables_dir)
    return sums.select("key", "window_no", encode_int32(wrap_int32(F.col("total"))).alias("value_raw"))


def publish_key_sums(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the per-key sums as output records, those of a key together and in order; returns the table."""
    sums, folder = per_key_sum_records(spark, tables_dir), folder or new_run_dir(spark, "key_sums")
    sums.repartition("key", F.floor(F.col("window_no") / 100_000)).sortWithinPartitions("key", "window_no").write.parquet(folder)
    return read_sink(spark, folder, sums.schema)


def partition_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: offset range, distinct records, redelivered copies, aborted and undecodable records."""
    raw = topic_records(spark, tables_dir)
    per_record = raw.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("key").alias("key"),
        F.first("committed").alias("committed"),
        F.first(F.coalesce(F.octet_length("value_raw"), F.lit(-1))).alias("_len"),
    )
    return per_record.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        F.count(F.when(~F.col("committed"), 1)).alias("aborted"),
        F.count(F.when(F.col("_len") != 4, 1)).alias("undecodable"),
        F.countDistinct("key").alias("keys"),
    )


# Reference SQL (DuckDB). Values decode from hex; 2^31 = 2147483648, 2^32 = 4294967296.

_DECODED = """
WITH d AS (SELECT DISTINCT ON (partition, "offset") * FROM topic_records),
dec AS (
  SELECT partition, "offset", key, committed, produced_at,
         CASE WHEN octet_length(value_raw) = 4 THEN
           (CASE WHEN ('0x' || hex(value_raw))::BIGINT >= 2147483648
                 THEN ('0x' || hex(value_raw))::BIGINT - 4294967296
                 ELSE ('0x' || hex(value_raw))::BIGINT END)::INTEGER END AS value
  FROM d)
"""

RECORDS_DECODE_SQL = _DECODED + """
SELECT partition, "offset", key, value, committed, produced_at FROM dec
"""

COMMITTED_RECORDS_SQL = _DECODED + """
SELECT partition, "offset", key, value, produced_at FROM dec WHERE committed AND value IS NOT NULL
"""

GLOBAL_TEN_SUMS_SQL = _DECODED + """,
n AS (SELECT value, row_number() OVER (ORDER BY produced_at, partition, "offset") - 1 AS rn
      FROM dec WHERE committed AND value IS NOT NULL)
SELECT 'sum' AS key, (rn // 10)::BIGINT AS window_no, sum(value)::BIGINT AS total
FROM n GROUP BY rn // 10 HAVING count(*) = 10
"""

GLOBAL_TEN_SUMS_INT32_SQL = _DECODED + """,
n AS (SELECT value, row_number() OVER (ORDER BY produced_at, partition, "offset") - 1 AS rn
      FROM dec WHERE committed AND value IS NOT NULL)
SELECT 'sum' AS key, (rn // 10)::BIGINT AS window_no,
       (((sum(value)::HUGEINT + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)::INTEGER AS total
FROM n GROUP BY rn // 10 HAVING count(*) = 10
"""

PER_KEY_TEN_SUMS_SQL = _DECODED + """,
n AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY partition, "offset") - 1 AS rn
      FROM dec WHERE value IS NOT NULL)
SELECT key, (rn // 10)::BIGINT AS window_no, sum(value)::BIGINT AS total
FROM n GROUP BY key, rn // 10 HAVING count(*) = 10
"""

PENDING_RECORDS_SQL = _DECODED + """,
n AS (SELECT key, value, partition, "offset",
             row_number() OVER (PARTITION BY key ORDER BY partition, "offset") - 1 AS rn,
             count(*) OVER (PARTITION BY key) AS cnt
      FROM dec WHERE value IS NOT NULL)
SELECT key, count(*)::INTEGER AS pending, sum(value)::BIGINT AS partial,
       arg_min(partition, rn) AS first_partition, arg_min("offset", rn) AS first_offset
FROM n WHERE rn >= (cnt // 10) * 10 GROUP BY key
"""

PER_KEY_SUM_RECORDS_SQL = _DECODED + """,
n AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY partition, "offset") - 1 AS rn
      FROM dec WHERE value IS NOT NULL),
s AS (SELECT key, (rn // 10)::BIGINT AS window_no,
             ((sum(value)::HUGEINT % 4294967296) + 4294967296) % 4294967296 AS u
      FROM n GROUP BY key, rn // 10 HAVING count(*) = 10)
SELECT key, window_no, unhex(lpad(printf('%X', u::BIGINT), 8, '0')) AS value_raw FROM s
"""

PARTITION_OFFSET_AUDIT_SQL = """
WITH r AS (
  SELECT partition, "offset", count(*) AS n, any_value(key) AS key, any_value(committed) AS committed,
         any_value(coalesce(octet_length(value_raw), -1)) AS len
  FROM topic_records GROUP BY partition, "offset")
SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::BIGINT AS records, (sum(n) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE NOT committed)::BIGINT AS aborted,
       count(*) FILTER (WHERE len <> 4)::BIGINT AS undecodable,
       count(DISTINCT key)::BIGINT AS keys
FROM r GROUP BY partition
"""

TOPIC_KEY_STATE_SQL = _DECODED.replace("  FROM d)", "  FROM d WHERE value_raw IS NULL OR octet_length(value_raw) = 4)") + """
SELECT key, value, partition, "offset", produced_at FROM dec WHERE committed AND key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) = 1 AND value IS NOT NULL
"""
