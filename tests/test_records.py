import pytest
from pyspark.sql import functions as F

from tickline.functions.wire import decode_int32, encode_int32, wrap_int32
from tickline.operators.count_windows import count_window_sum
from tickline.plans import records as q
from tests.compare import assert_same

CASES = [
    (q.records_decode, q.RECORDS_DECODE_SQL),
    (q.committed_records, q.COMMITTED_RECORDS_SQL),
    (q.global_ten_sums_batch, q.GLOBAL_TEN_SUMS_SQL),
    (q.global_ten_sums_int32, q.GLOBAL_TEN_SUMS_INT32_SQL),
    (q.per_key_ten_sums_batch, q.PER_KEY_TEN_SUMS_SQL),
    (q.pending_records, q.PENDING_RECORDS_SQL),
    (q.per_key_sum_records, q.PER_KEY_SUM_RECORDS_SQL),
    (q.partition_offset_audit, q.PARTITION_OFFSET_AUDIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_wire_codec(spark):
    df = spark.createDataFrame(
        [(bytes.fromhex("00000001"),), (bytes.fromhex("FFFFFFFE"),), (bytes.fromhex("0001"),), (None,)], "b binary"
    )
    got = [r.v for r in df.select(decode_int32(F.col("b")).alias("v")).collect()]
    assert got == [1, -2, None, None]
    enc = spark.createDataFrame([(1,), (-2,), (2147483647,), (-2147483648,)], "x int")
    back = enc.select(decode_int32(encode_int32(F.col("x"))).alias("y")).collect()
    assert [r.y for r in back] == [1, -2, 2147483647, -2147483648]


def test_count_windows_small(spark):
    spark.conf.set("tickline.rangePartitions", "3")
    try:
        rows = [(i, "a" if i % 2 else "b", i) for i in range(1, 26)] + [(26, "a", None)]
        df = spark.createDataFrame(rows, "o long, k string, v int")
        glob = count_window_sum(df, "v", ["o"], (), 10).orderBy("window_no").collect()
        assert [(r.key, r.window_no, r.total) for r in glob] == [("sum", 0, 55), ("sum", 1, 155)]
        keyed = count_window_sum(df, "v", ["o"], ["k"], 10).orderBy("key").collect()
        assert [(r.key, r.total) for r in keyed] == [("a", 100), ("b", 110)]
        big = spark.createDataFrame([(i, 2147483647) for i in range(10)], "o long, v int")
        assert count_window_sum(big, "v", ["o"]).collect()[0].total == 21474836470
        assert count_window_sum(big, "v", ["o"], wrap_int32_total=True).collect()[0].total == -10
        nine = spark.createDataFrame([(i, 1) for i in range(9)] + [(9, None)], "o long, v int")
        assert count_window_sum(nine, "v", ["o"]).count() == 0
    finally:
        spark.conf.unset("tickline.rangePartitions")


def test_wrap_int32(spark):
    df = spark.createDataFrame([(2**31,), (-(2**31) - 1,), (5,)], "x long")
    assert [r.y for r in df.select(wrap_int32(F.col("x")).alias("y")).collect()] == [-(2**31), 2**31 - 1, 5]
