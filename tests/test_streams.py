import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickline.plans import gate, nodes, records, sensors, streams, traffic
from tickline.operators.registry import FIELDS, summaries
from tests.compare import assert_frames_equal, assert_same


def test_page_window_counts_equal_batch(spark, sf001):
    n = assert_frames_equal(streams.page_window_counts(spark, sf001), traffic.live_window_counts_batch(spark, sf001))
    assert n > 0


def test_restart_keeps_top_pages_of_a_grown_log(spark, sf001, tmp_path):
    run, grown = str(tmp_path / "run"), str(tmp_path / "grown")
    streams.history_minus_live(spark, sf001, run)
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    top = [r.page_id for r in traffic.top_pages(spark, sf001).collect()]
    other = next(page for page in range(1, 101) if page not in top)
    moved = log.withColumn("page_id", F.lit(other).cast(log.schema["page_id"].dataType))
    log.union(moved).write.parquet(f"{grown}/access_log.parquet")
    assert traffic.top_pages(spark, grown).first().page_id == other
    assert_frames_equal(streams.history_minus_live(spark, grown, run, source_dir=sf001), traffic.history_minus_live_batch(spark, sf001))


def test_history_minus_live_equals_batch(spark, sf001):
    assert_frames_equal(streams.history_minus_live(spark, sf001), traffic.history_minus_live_batch(spark, sf001))


def test_watermarked_counts_never_exceed_unbounded(spark, sf001):
    w = streams.watermarked_window_counts(spark, sf001).toPandas().set_index(["page", "window_start"])
    full = traffic.live_window_counts_batch(spark, sf001).toPandas().set_index(["page", "window_start"])
    assert len(w) > 0
    joined = w.join(full, rsuffix="_all", how="left")
    assert (joined.visits <= joined.visits_all).all()


def test_stream_changes_equal_batch(spark, sf001):
    assert_frames_equal(streams.stream_node_parent_changes(spark, sf001), nodes.node_parent_changes(spark, sf001))


def test_stream_gate_equals_batch(spark, sf001):
    want = gate.hold_and_release(spark, sf001).where(F.col("released_by").isNotNull())
    assert_frames_equal(streams.stream_hold_and_release(spark, sf001), want)


def test_per_key_sums_equal_batch(spark, sf001):
    assert_frames_equal(streams.per_key_ten_sums(spark, sf001), records.per_key_ten_sums_batch(spark, sf001))


def test_global_sums_equal_batch(spark, sf001):
    assert_frames_equal(streams.global_ten_sums(spark, sf001), records.global_ten_sums_batch(spark, sf001))


def test_stream_moving_average_equals_batch(spark, sf001):
    assert_frames_equal(streams.stream_sensor_moving_average(spark, sf001), sensors.sensor_moving_average(spark, sf001))


def test_alarm_stream_equals_batch(spark, sf001):
    assert_frames_equal(streams.coherence_alarm_stream(spark, sf001), sensors.coherence_alarms_batch(spark, sf001))


def _closed(spark, sf):
    last = nodes.heartbeats(spark, sf).agg(F.max("received_at")).collect()[0][0]
    return F.col("tick_time") <= F.lit(last - dt.timedelta(minutes=10))


def test_stream_liveness_equals_batch(spark, sf001):
    want = nodes.node_liveness(spark, sf001).where(_closed(spark, sf001))
    assert_frames_equal(streams.stream_node_liveness(spark, sf001), want)


def test_stream_snapshots_equal_batch(spark, sf001):
    want = nodes.topology_snapshots(spark, sf001).where(_closed(spark, sf001))
    assert_frames_equal(streams.stream_topology_snapshots(spark, sf001), want)


def test_registry_equals_full_recompute(spark, sf001):
    want = summaries(nodes.distinct_reports(spark, sf001)).select("node", *FIELDS)
    assert_frames_equal(streams.node_registry_merge(spark, sf001), want)


def test_hourly_windows_equal_sql(spark, sf001):
    assert assert_same(streams.page_window_counts_hours(spark, sf001), sf001, traffic.LIVE_WINDOW_COUNTS_HOURS_SQL) > 0
