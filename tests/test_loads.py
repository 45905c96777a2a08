"""Loads write clean and quarantined rows as tables that add up to their input."""

import pytest

from tests.compare import assert_frames_equal, assert_same
from tickline.plans import nodes, records, series, traffic
from tickline.sources import read_table
from tickline.sources.loaders import mark_access_log, write_loaded

LOADS = {
    "access_log": (traffic.write_accesses, traffic.ACCESS_LOG_LOAD_SQL, traffic.access_log_quarantine),
    "heartbeats": (nodes.write_heartbeats, nodes.HEARTBEAT_LOAD_SQL, nodes.heartbeat_quarantine),
    "topic_records": (records.write_records, records.RECORDS_DECODE_SQL, records.records_quarantine),
    "series_points": (series.write_series_points, series.SERIES_POINTS_CLEAN_SQL, series.series_points_quarantine),
}


@pytest.mark.parametrize("feed", LOADS)
def test_both_tables_read_back(spark, sf001, tmp_path, feed):
    load, sql, quarantine = LOADS[feed]
    clean = load(spark, sf001, str(tmp_path / "t"))
    rows = assert_same(clean, sf001, sql)
    set_aside, want = spark.read.parquet(f"{tmp_path}/t/table=quarantine"), quarantine(spark, sf001)
    assert_frames_equal(set_aside.select(*want.columns), want)
    ids = {"access_log": None, "heartbeats": ["node", "received_at"], "topic_records": ["partition", "offset"], "series_points": ["series_id", "pos"]}[feed]
    read = read_table(spark, sf001, feed)
    read = read.dropDuplicates(ids) if ids else read
    assert read.count() == rows + (0 if feed == "topic_records" else set_aside.count())


def test_counts_are_taken_on_the_way(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "access_log")
    loaded = write_loaded(mark_access_log(log), str(tmp_path / "t"))
    assert (loaded.clean_rows, loaded.quarantined_rows) == tuple(spark.read.parquet(p).count() for p in (loaded.clean, loaded.quarantine))
    assert loaded.clean_rows + loaded.quarantined_rows == log.count() and loaded.quarantined_rows > 0


def test_published_sums_read_back(spark, sf001, tmp_path):
    assert_same(records.publish_key_sums(spark, sf001, str(tmp_path / "t")), sf001, records.PER_KEY_SUM_RECORDS_SQL)
