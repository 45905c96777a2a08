"""Feed readers: CSV access logs, one topic's messages, one place's observations,
streaming heartbeats and the alarm sink."""

import json
import math
import os
import shutil

from pyspark.sql import functions as F

from tickline.sources import read_access_log, read_heartbeats, read_messages, read_observations, read_table
from tickline.streaming.runner import read_sink, run_available
from tickline.streaming.sinks import write_alarms


def test_csv_access_log_declared_and_inferred(spark, tmp_path):
    # Made-up log lines for the test, with an empty page and an empty referrer.
    path = tmp_path / "access.csv"
    path.write_text(
        "user_id,page_id,accessed_at,status,bytes_sent,referrer,user_agent\n"
        "7,3,2026-05-04T00:00:01Z,200,512,,curl\n"
        "8,,2026-05-04T00:00:02Z,404,0,http://x,agent b\n"
        "7,100,2026-05-04T00:00:03Z,200,1024,http://y,curl\n"
    )
    declared = read_access_log(spark, str(path))
    assert dict(declared.dtypes)["page_id"] == "int"
    rows = sorted((r.user_id, r.page_id, r.status) for r in declared.collect())
    assert rows == [(7, 3, 200), (7, 100, 200), (8, None, 404)]
    inferred = read_access_log(spark, str(path), infer=True)
    assert inferred.count() == 3 and "page_id" in inferred.columns


def test_parquet_access_log_matches_table(spark, sf0001):
    a = read_access_log(spark, os.path.join(sf0001, "access_log.parquet"))
    assert a.count() == read_table(spark, sf0001, "access_log").count()


def test_messages_of_one_topic(spark, sf0001):
    pdf = read_table(spark, sf0001, "mqtt_messages").toPandas()
    topic = pdf["topic"].value_counts().index[0]
    got = read_messages(spark, sf0001, topic)
    assert got.count() == int((pdf["topic"] == topic).sum())
    assert got.select("topic").distinct().collect()[0][0] == topic


def _tempk(payload):
    try:
        v = json.loads(payload).get("tempk")
    except (ValueError, AttributeError):
        return None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def test_observations_of_one_place_brute_force(spark, sf0001):
    pdf = read_table(spark, sf0001, "weather_polls").toPandas()
    ok = pdf[(pdf["status"] == 200) & pdf["payload"].notna()]
    city, country = ok.iloc[0]["city"], ok.iloc[0]["country"]
    want = ok[(ok["city"].str.strip().str.lower() == city.strip().lower()) & (ok["country"] == country)]
    got = {r.poll_id: r.tempk for r in read_observations(spark, sf0001, f"  {city.upper()} ", country).collect()}
    assert set(got) == set(want["poll_id"])
    for pid, payload in zip(want["poll_id"], want["payload"]):
        exp = _tempk(payload)
        assert (got[pid] is None and exp is None) or math.isclose(got[pid], exp)


def test_heartbeats_stream_equals_batch(spark, sf0001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    shutil.copy(os.path.join(sf0001, "heartbeats.parquet"), src / "heartbeats-000.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = read_heartbeats(spark, str(src), stream=True)
    run_available(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck))
    got = spark.read.parquet(out)
    assert got.count() == read_heartbeats(spark, sf0001).count()


def test_alarm_sink_appends_each_alarm_once(spark, tmp_path):
    # Made-up alarm rows for the test.
    src = tmp_path / "alarms_in"
    spark.createDataFrame(
        [(1, "s1", 2.5, "Temperature data is not coherent!"), (2, "s2", 9.0, "Temperature data is not coherent!")],
        "poll_id long, site string, difference double, message string",
    ).coalesce(1).write.parquet(str(src))
    stream = spark.readStream.schema("poll_id long, site string, difference double, message string").parquet(str(src))
    out, ck = str(tmp_path / "alarms"), str(tmp_path / "ck")
    run_available(write_alarms(stream, out, ck, topic="site/alarms"))
    run_available(write_alarms(stream, out, ck, topic="site/alarms"))
    got = read_sink(spark, out, "topic string, payload string, poll_id long, site string, difference double, message string")
    assert sorted((r.topic, r.poll_id) for r in got.collect()) == [("site/alarms", 1), ("site/alarms", 2)]
