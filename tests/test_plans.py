"""Plan checks: batch queries stay JVM-side, per-key queries never gather rows
into one partition, and projections reach the Parquet scan."""

import pytest

from tickline.plans import gate, nodes, records, sensors, traffic

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = {
    "top_pages": traffic.top_pages,
    "user_page_counts": traffic.user_page_counts,
    "all_page_window_counts": traffic.all_page_window_counts,
    "window_top_pages": traffic.window_top_pages,
    "records_decode": records.records_decode,
    "per_key_ten_sums_batch": records.per_key_ten_sums_batch,
    "node_parent_changes": nodes.node_parent_changes,
    "node_liveness": nodes.node_liveness,
    "sensor_readings": sensors.sensor_readings,
    "sensor_moving_average": sensors.sensor_moving_average,
    "coherence_verdicts": sensors.coherence_verdicts,
    "hold_and_release": gate.hold_and_release,
}

PER_KEY = ["per_key_ten_sums_batch", "node_parent_changes", "node_liveness", "sensor_moving_average", "hold_and_release"]


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_queries_have_no_python_nodes(spark, sf0001, name):
    p = plan(BATCH[name](spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in p], p


@pytest.mark.parametrize("name", PER_KEY)
def test_per_key_queries_never_use_a_single_partition(spark, sf0001, name):
    p = plan(BATCH[name](spark, sf0001))
    assert "SinglePartition" not in p, p


def test_sensor_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(sensors.threshold_updates(spark, sf0001))
    assert "sent_at" not in p.split("ReadSchema:")[-1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,control/threshold)]" in p
