import time

from pyspark.sql import functions as F

from tickline.sources import SCHEMAS, decode_records, read_table
from tickline.sources.topics import from_kafka_frame, read_records
from tickline.sources.visits import visit_stream
from tickline.streaming.runner import run_available
from tickline.streaming.sinks import as_records, preview, write_console, write_records


def test_fixed_schemas_match_tables(spark, sf001):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, sf001, name)
        assert df.schema == schema
        assert df.limit(1).count() == 1


def test_kafka_frame_round_trip(spark):
    kafka = spark.createDataFrame(
        [(b"k1", bytes.fromhex("00000001"), 3, 7, None), (None, bytes.fromhex("FFFFFFFE"), 0, 1, None)],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    recs = from_kafka_frame(kafka)
    got = {r.offset: (r.key, r.value) for r in decode_records(recs)[0].collect()}
    assert got == {7: ("k1", 1), 1: (None, -2)}


def test_records_encode_decode(spark):
    df = spark.createDataFrame([("a", 0, 21474836470), ("b", 1, -2)], "key string, window_no long, total long")
    out = as_records(df).select("key", F.hex("value").alias("h")).collect()
    assert [(r.key, r.h) for r in out] == [("a", "FFFFFFF6"), ("b", "FFFFFFFE")]


def test_landed_records_committed_only(spark, sf001):
    df = read_records(spark, sf001, streaming=False)
    assert df.where(~F.col("committed")).count() == 0
    assert df.count() > 0


def test_visit_stream_range(spark):
    q = visit_stream(spark, rows_per_second=200, pages=100, seed=5).writeStream.format("memory").queryName("visits_probe").start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("visits_probe").count() < 50:
            time.sleep(0.5)
    finally:
        q.stop()
    rows = spark.table("visits_probe")
    assert rows.count() > 0
    lo, hi = rows.agg(F.min("value"), F.max("value")).collect()[0]
    assert 1 <= lo and hi <= 100


def test_console_sinks_and_record_writer(spark, tmp_path, capsys):
    # Made-up sums for the test.
    rows = spark.createDataFrame([("a", 0, 5), ("b", 1, 7)], "key string, window_no long, total long")
    preview(rows, 5)
    assert "window_no" in capsys.readouterr().out
    src = tmp_path / "in"
    rows.coalesce(1).write.parquet(str(src))
    stream = spark.readStream.schema(rows.schema).parquet(str(src))
    q = run_available(write_console(stream, mode="append", name="console_check").option("checkpointLocation", str(tmp_path / "ck")))
    assert q.lastProgress["numInputRows"] == 2
    writer = write_records(stream, "localhost:9092", "sums", str(tmp_path / "ck2"))
    assert writer is not None
