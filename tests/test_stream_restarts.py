"""Streams fed file by file, stopped and resumed from their checkpoint, equal their batch twins."""

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickline.plans import gate, nodes, records, sensors, streams, traffic
from tickline.sources import read_table
from tickline.operators.registry import FIELDS, summaries
from tests.compare import assert_frames_equal
from tests.landing import land, split_by


def feed_in_runs(spark, sf, name, col, dirs, job, parts=3):
    """Land the feed in ``parts`` files; run the job after the first, then after the rest."""
    src, stage, run = dirs
    pieces = split_by(read_table(spark, sf, name), col, parts)
    land(pieces[0], src, name, 0, stage)
    job(run, src)
    for i, p in enumerate(pieces[1:], start=1):
        land(p, src, name, i, stage)
    return job(run, src)


def test_changes_resume(spark, sf001, dirs):
    got = feed_in_runs(
        spark, sf001, "heartbeats", "received_at", dirs,
        lambda run, src: streams.stream_node_parent_changes(spark, sf001, run_dir=run, source_dir=src),
    )
    assert_frames_equal(got, nodes.node_parent_changes(spark, sf001))


def test_liveness_resume(spark, sf001, dirs):
    got = feed_in_runs(
        spark, sf001, "heartbeats", "received_at", dirs,
        lambda run, src: streams.stream_node_liveness(spark, sf001, run_dir=run, source_dir=src),
    )
    last = nodes.heartbeats(spark, sf001).agg(F.max("received_at")).collect()[0][0]
    want = nodes.node_liveness(spark, sf001).where(F.col("tick_time") <= F.lit(last - dt.timedelta(minutes=10)))
    assert_frames_equal(got, want)


def test_global_sums_resume(spark, sf001, dirs):
    got = feed_in_runs(
        spark, sf001, "topic_records", "produced_at", dirs,
        lambda run, src: streams.global_ten_sums(spark, sf001, run_dir=run, source_dir=src),
    )
    assert_frames_equal(got, records.global_ten_sums_batch(spark, sf001))


def test_per_key_sums_resume(spark, sf001, dirs):
    src, stage, run = dirs
    # Each key's records arrive in (partition, offset) order: cut the topic at one (partition, offset).
    recs = read_table(spark, sf001, "topic_records")
    first = (F.col("partition") < 1) | ((F.col("partition") == 1) & (F.col("offset") < 200))
    land(recs.where(first), src, "topic_records", 0, stage)
    streams.per_key_ten_sums(spark, sf001, run_dir=run, source_dir=src)
    land(recs.where(~first), src, "topic_records", 1, stage)
    got = streams.per_key_ten_sums(spark, sf001, run_dir=run, source_dir=src)
    assert_frames_equal(got, records.per_key_ten_sums_batch(spark, sf001))


def test_per_key_sums_count_late_partitions_and_drop_copies(spark, sf001, dirs):
    src, stage, run = dirs
    # Partition 1 lands before partition 0, then partition 1 is delivered again: every
    # record is counted once, so window totals plus pending values equal all values.
    recs = read_table(spark, sf001, "topic_records")
    land(recs.where(F.col("partition") == 1), src, "topic_records", 0, stage)
    streams.per_key_ten_sums(spark, sf001, run_dir=run, source_dir=src)
    land(recs.where(F.col("partition") != 1), src, "topic_records", 1, stage)
    land(recs.where(F.col("partition") == 1), src, "topic_records", 2, stage)
    got = streams.per_key_ten_sums(spark, sf001, run_dir=run, source_dir=src)
    want = records.per_key_ten_sums_batch(spark, sf001)
    per_key = lambda df: df.groupBy("key").agg(F.count("*").alias("windows"))
    assert_frames_equal(per_key(got), per_key(want))
    # Keys held by one partition arrive in order, so their windows match exactly.
    one_lane = records.decoded_values(spark, sf001).groupBy("key").agg(F.countDistinct("partition").alias("lanes")).where("lanes = 1")
    assert_frames_equal(got.join(one_lane, "key", "left_semi"), want.join(one_lane, "key", "left_semi"))


def test_page_windows_resume(spark, sf001, dirs):
    got = feed_in_runs(
        spark, sf001, "page_visits", "received_at", dirs,
        lambda run, src: streams.page_window_counts(spark, sf001, run_dir=run, source_dir=src),
    )
    assert_frames_equal(got, traffic.live_window_counts_batch(spark, sf001))


def test_gate_resume(spark, sf001, dirs):
    got = feed_in_runs(
        spark, sf001, "gate_arrivals", "arrived_at", dirs,
        lambda run, src: streams.stream_hold_and_release(spark, sf001, run_dir=run, source_dir=src),
    )
    assert_frames_equal(got, gate.hold_and_release(spark, sf001).where(F.col("released_by").isNotNull()))


def test_moving_average_resume(spark, sf001, dirs):
    got = feed_in_runs(
        spark, sf001, "mqtt_messages", "received_at", dirs,
        lambda run, src: streams.stream_sensor_moving_average(spark, sf001, run_dir=run, source_dir=src),
    )
    assert_frames_equal(got, sensors.sensor_moving_average(spark, sf001))


def test_alarms_resume(spark, sf001, dirs):
    src, stage, run = dirs
    msgs = read_table(spark, sf001, "mqtt_messages")
    polls = read_table(spark, sf001, "weather_polls")
    cut = dt.datetime(2026, 5, 5, 0, 0, tzinfo=dt.timezone.utc)
    land(msgs.where(F.col("received_at") < F.lit(cut)), src, "mqtt_messages", 0, stage)
    land(polls.where(F.col("polled_at") < F.lit(cut)), src, "weather_polls", 0, stage)
    streams.coherence_alarm_stream(spark, sf001, run_dir=run, source_dir=src)
    land(msgs.where(F.col("received_at") >= F.lit(cut)), src, "mqtt_messages", 1, stage)
    land(polls.where(F.col("polled_at") >= F.lit(cut)), src, "weather_polls", 1, stage)
    got = streams.coherence_alarm_stream(spark, sf001, run_dir=run, source_dir=src)
    assert_frames_equal(got, sensors.coherence_alarms_batch(spark, sf001))


def test_registry_any_split_and_reapply(spark, sf001, dirs):
    src, stage, run = dirs
    hb = read_table(spark, sf001, "heartbeats")
    # Batches split by a hash, so later reports can arrive before earlier ones.
    parts = [hb.where(F.pmod(F.xxhash64("node", "received_at"), F.lit(3)) == i) for i in range(3)]
    land(parts[2], src, "heartbeats", 0, stage)
    streams.node_registry_merge(spark, sf001, run_dir=run, source_dir=src)
    land(parts[0], src, "heartbeats", 1, stage)
    land(parts[1], src, "heartbeats", 2, stage)
    land(parts[2], src, "heartbeats", 3, stage)
    got = streams.node_registry_merge(spark, sf001, run_dir=run, source_dir=src)
    assert_frames_equal(got, summaries(nodes.distinct_reports(spark, sf001)).select("node", *FIELDS))


def test_per_key_sums_over_bounded_micro_batches(spark, sf001, dirs):
    src, stage, run = dirs
    # Three files cut at partition boundaries, one file per micro-batch.
    recs = read_table(spark, sf001, "topic_records")
    parts = sorted(r[0] for r in recs.select("partition").distinct().collect())
    cuts = [parts[: len(parts) // 3], parts[len(parts) // 3 : 2 * len(parts) // 3], parts[2 * len(parts) // 3 :]]
    for i, ps in enumerate(cuts):
        land(recs.where(F.col("partition").isin(ps)), src, "topic_records", i, stage)
    spark.conf.set("tickline.stream.maxFilesPerTrigger", "1")
    try:
        got = streams.per_key_ten_sums(spark, sf001, run_dir=run, source_dir=src)
    finally:
        spark.conf.unset("tickline.stream.maxFilesPerTrigger")
    assert len(glob.glob(os.path.join(run, "out", "sums", "batch_id=*"))) == 3
    assert_frames_equal(got, records.per_key_ten_sums_batch(spark, sf001))


def test_global_sums_count_a_lagging_partition_once(spark, sf001, dirs):
    src, stage, run = dirs
    # Partition 1 lands first, then the rest, then partition 1 again as copies.
    recs = read_table(spark, sf001, "topic_records")
    land(recs.where(F.col("partition") == 1), src, "topic_records", 0, stage)
    streams.global_ten_sums(spark, sf001, run_dir=run, source_dir=src)
    land(recs.where(F.col("partition") != 1), src, "topic_records", 1, stage)
    land(recs.where(F.col("partition") == 1), src, "topic_records", 2, stage)
    got = streams.global_ten_sums(spark, sf001, run_dir=run, source_dir=src)
    kept = records.committed_records(spark, sf001)
    assert got.count() == kept.count() // 10
    last = max(glob.glob(os.path.join(run, "carry", "batch_id=*")), key=lambda p: int(p.rsplit("=", 1)[1]))
    pending = spark.read.parquet(os.path.join(last, "pending")).agg(F.sum("value")).collect()[0][0] or 0
    totals = got.agg(F.sum("total")).collect()[0][0]
    assert totals + pending == kept.agg(F.sum(F.col("value").cast("long"))).collect()[0][0]


def pd_ts(t):
    """A UTC time as the naive timestamp ``toPandas`` returns in a UTC session."""
    return pd.Timestamp(t).tz_convert(None)


def test_watermark_drops_a_visit_that_arrives_too_late(spark, sf001, dirs, tmp_path):
    src, stage, run = dirs
    page = traffic.top_pages(spark, sf001).collect()[0]["page_id"]
    t0 = dt.datetime(2026, 5, 4, 0, 16, 41, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(seconds=1000)
    schema = "seq long, visit_ts timestamp, page int, received_at timestamp"
    # Made-up visits: two at t0 and one at t1 arrive first; a third visit at t0 comes after
    # the watermark (t1 - 10 minutes) has passed t0's windows.
    first = spark.createDataFrame([(1, t0, page, t0), (2, t0, page, t0), (3, t1, page, t1)], schema)
    land(first, src, "page_visits", 0, stage)
    streams.watermarked_window_counts(spark, sf001, run_dir=run, source_dir=src)
    late = spark.createDataFrame([(4, t0, page, t1)], schema)
    land(late, src, "page_visits", 1, stage)
    got = streams.watermarked_window_counts(spark, sf001, run_dir=run, source_dir=src).toPandas()
    around_t0 = got[(got["window_start"] <= pd_ts(t0)) & (got["window_end"] > pd_ts(t0))]
    assert len(around_t0) >= 2
    assert set(around_t0["visits"]) == {2}
    assert (got["window_start"] > pd_ts(t1 - dt.timedelta(minutes=10))).sum() == 0
    # Without a watermark the same visits count three times around t0.
    unbounded = streams.page_window_counts(spark, sf001, run_dir=str(tmp_path / "unbounded"), source_dir=src).toPandas()
    near = unbounded[(unbounded["window_start"] <= pd_ts(t0)) & (unbounded["window_end"] > pd_ts(t0))]
    assert set(near["visits"]) == {3}



ORDERED = {
    "heartbeats": (streams.stream_node_parent_changes, nodes.node_parent_changes),
    "gate_arrivals": (streams.stream_hold_and_release, lambda spark, sf: gate.hold_and_release(spark, sf).where("released_by is not null")),
    "mqtt_messages": (streams.stream_sensor_moving_average, sensors.sensor_moving_average),
    "topic_records": (streams.global_ten_sums, records.global_ten_sums_batch),
    "per_key": (streams.per_key_ten_sums, records.per_key_ten_sums_batch),
}


def land_by_hash(spark, sf, name, dirs):
    """Three files with rows of all times in each; the third also repeats the first."""
    src, stage, _ = dirs
    feed = read_table(spark, sf, name)
    part = F.pmod(F.xxhash64(*feed.columns), F.lit(3))
    pieces = [feed.where(part == k) for k in range(3)]
    for k, piece in enumerate([pieces[0], pieces[1], pieces[2].unionByName(pieces[0])]):
        land(piece, src, name, k, stage)


@pytest.mark.parametrize("name", ORDERED)
def test_files_in_any_order_equal_the_batch_result(spark, sf0001, dirs, name):
    job, batch = ORDERED[name]
    land_by_hash(spark, sf0001, "topic_records" if name == "per_key" else name, dirs)
    assert_frames_equal(job(spark, sf0001, run_dir=dirs[2], source_dir=dirs[0]), batch(spark, sf0001))


@pytest.mark.parametrize("name", ORDERED)
def test_no_row_is_lost_or_repeated_over_many_micro_batches(spark, sf0001, dirs, one_file_each, name):
    job, batch = ORDERED[name]
    land_by_hash(spark, sf0001, "topic_records" if name == "per_key" else name, dirs)
    got, want = job(spark, sf0001, run_dir=dirs[2], source_dir=dirs[0]), batch(spark, sf0001)
    assert got.count() == want.count()
    same = {"heartbeats": ["node", "received_at"], "mqtt_messages": ["seq"], "topic_records": ["window_no"], "per_key": ["key", "window_no"]}
    if name in same:  # which balls are held depends on the order in which they arrive
        assert_frames_equal(got.select(*same[name]), want.select(*same[name]))
    else:
        assert got.select("seq").distinct().count() == got.count()


def test_polls_wait_for_their_readings(spark, sf001, dirs, one_file_each):
    src, stage, run = dirs
    for k, piece in enumerate(split_by(read_table(spark, sf001, "mqtt_messages"), "received_at", 4)):
        land(piece, src, "mqtt_messages", k, stage)
    land(read_table(spark, sf001, "weather_polls"), src, "weather_polls", 0, stage)
    got = streams.coherence_alarm_stream(spark, sf001, run_dir=run, source_dir=src)
    assert_frames_equal(got, sensors.coherence_alarms_batch(spark, sf001))


def test_polls_later_than_their_readings(spark, sf001, dirs):
    src, stage, run = dirs
    for k, piece in enumerate(split_by(read_table(spark, sf001, "mqtt_messages"), "received_at", 2)):
        land(piece, src, "mqtt_messages", k, stage)
        streams.coherence_alarm_stream(spark, sf001, run_dir=run, source_dir=src)
    land(read_table(spark, sf001, "weather_polls"), src, "weather_polls", 0, stage)
    got = streams.coherence_alarm_stream(spark, sf001, run_dir=run, source_dir=src)
    assert_frames_equal(got, sensors.coherence_alarms_batch(spark, sf001))


def test_a_lost_carry_is_an_error(spark, sf0001, dirs):
    src, stage, run = dirs
    records_in = read_table(spark, sf0001, "topic_records")
    land(records_in.where("partition = 1"), src, "topic_records", 0, stage)
    streams.per_key_ten_sums(spark, sf0001, run_dir=run, source_dir=src)
    os.rename(os.path.join(run, "carry"), os.path.join(run, "lost"))
    land(records_in.where("partition != 1"), src, "topic_records", 1, stage)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.per_key_ten_sums(spark, sf0001, run_dir=run, source_dir=src)


def test_runs_in_a_folder_named_by_a_file_url(spark, sf0001, tmp_path):
    run = "file:" + str(tmp_path)
    assert_frames_equal(streams.stream_node_parent_changes(spark, sf0001, run_dir=f"{run}/a"), nodes.node_parent_changes(spark, sf0001))
    assert_frames_equal(streams.node_registry_merge(spark, sf0001, run_dir=f"{run}/b"), summaries(nodes.distinct_reports(spark, sf0001)).select("node", *FIELDS))
    assert streams.page_window_counts(spark, sf0001, run_dir=f"{run}/c").count() > 0
