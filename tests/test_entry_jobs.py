"""Jobs that run several streams side by side or pick one by argument: every table they write is read back."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from tests.landing import land, split_by
from tests.test_streams import _closed
from tickline.plans import nodes, records, streams, traffic
from tickline.streaming.runner import read_sink


def test_web_access_report_writes_loads_visits_and_both_live_results(spark, sf001, tmp_path):
    run = str(tmp_path)
    live, difference = traffic.live_window_counts_batch(spark, sf001), traffic.history_minus_live_batch(spark, sf001)
    want = live.join(difference.select("page", "window_start", "difference"), ["page", "window_start"])
    assert assert_frames_equal(streams.web_access_report(spark, sf001, run), want) > 0
    assert_frames_equal(spark.read.parquet(os.path.join(run, "accesses")), traffic.access_log_load(spark, sf001))
    assert_frames_equal(spark.read.parquet(os.path.join(run, "user_visits")), traffic.top_page_user_visits(spark, sf001))


def test_top_pages_are_worked_out_once_for_a_run(spark, sf001, sf0001, tmp_path):
    """The stream's filter and the differences use the same top pages, also when the log has changed since."""
    out = str(tmp_path / "out")
    first = streams.top_page_counts(spark, sf001, out)
    assert first == {r.page_id: r.accesses for r in traffic.top_pages(spark, sf001).collect()} and len(first) == 5
    assert streams.top_page_counts(spark, sf0001, out) == first


def test_node_monitor_logs_changes_and_lists_the_topology(spark, sf001, tmp_path):
    run = str(tmp_path)
    got = streams.node_monitor(spark, sf001, run)
    want = nodes.node_liveness(spark, sf001).where(_closed(spark, sf001))
    assert assert_frames_equal(got.select("tick_time", "node", "missed", "is_alive"), want.select("tick_time", "node", "missed", "is_alive")) > 0
    edges = nodes.topology_snapshots(spark, sf001).where(_closed(spark, sf001)).select("tick_time", "node", "parent")
    assert_frames_equal(got.where("is_alive").select("tick_time", "node", "parent"), edges)
    assert_frames_equal(read_sink(spark, os.path.join(run, "changes", "out"), streams.CHANGE_SCHEMA), nodes.node_parent_changes(spark, sf001))


@pytest.mark.parametrize("consumer, batch", [("global", records.global_ten_sums_batch), ("per_key", records.per_key_ten_sums_batch)])
def test_consumer_keeps_running_while_records_land(spark, sf0001, dirs, consumer, batch):
    src, stage, run = dirs
    early, late = split_by(spark.read.parquet(f"{sf0001}/topic_records.parquet"), "produced_at", 2)
    if consumer == "per_key":  # each partition's records stay in order
        early, late = early.union(late), early.limit(0)
    land(early, src, "topic_records", 0, stage)
    query = streams.count_window_consumers(spark, src, consumer, run, processing_time="1 second")
    try:
        query.processAllAvailable()
        land(late, src, "topic_records", 1, stage)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    drained = streams.count_window_consumers(spark, src, consumer, run)  # resumes in the same folder, with nothing left to do
    assert assert_frames_equal(drained, batch(spark, sf0001)) > 0


def test_unknown_consumer(spark, sf0001):
    with pytest.raises(ValueError, match="per_key"):
        streams.count_window_consumers(spark, sf0001, "both")


def test_visit_feed_is_passed_on_whole(spark, sf001):
    want = spark.read.parquet(f"{sf001}/page_visits.parquet").select(F.col("visit_ts").alias("timestamp"), F.col("page").alias("value"), "seq")
    got = streams.visit_rate_source(spark, sf001)
    assert assert_frames_equal(got, want) > 0
    assert got.where("value not between 1 and 100").count() == 0
