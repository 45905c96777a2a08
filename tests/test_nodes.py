import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickline.operators import liveness as lv
from tickline.operators.changes import detect_changes
from tickline.operators.graph import hop_depths
from tickline.plans import nodes as q
from tests.compare import assert_same

CASES = [
    (q.heartbeat_load, q.HEARTBEAT_LOAD_SQL),
    (q.node_parent_changes, q.NODE_PARENT_CHANGES_SQL),
    (q.latest_parent_per_node, q.LATEST_PARENT_PER_NODE_SQL),
    (q.node_liveness, q.NODE_LIVENESS_SQL),
    (q.topology_snapshots, q.TOPOLOGY_SNAPSHOTS_SQL),
    (q.node_downtime_intervals, q.NODE_DOWNTIME_INTERVALS_SQL),
    (q.node_availability, q.NODE_AVAILABILITY_SQL),
    (q.root_live_counts, q.ROOT_LIVE_COUNTS_SQL),
    (q.tree_depths, q.TREE_DEPTHS_SQL),
    (q.tree_depths_at_tick, q.TREE_DEPTHS_AT_TICK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def _reports(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [("4", p, base + dt.timedelta(seconds=s), "1") for s, p in rows]
    return spark.createDataFrame(data, "node string, parent string, received_at timestamp, root string")


def test_outage_and_parent_change(spark):
    grid = lv.TickGrid(origin_us=int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6), ticks=7)
    reports = _reports(spark, [(10, "2"), (70, "2"), (130, "5"), (400, "5")])
    labels = detect_changes(reports, "parent", ["node"], ["received_at"]).orderBy("received_at")
    assert [r.status for r in labels.collect()] == ["registered", "unchanged", "changed", "unchanged"]
    iv = lv.intervals(lv.report_ticks(reports, grid), grid)
    live = lv.liveness(iv, grid).orderBy("tick").collect()
    assert [r.missed for r in live] == [0, 0, 0, 1, 2, 3, 0]
    snap = {r.tick: r.parent for r in lv.snapshots(iv, grid).collect()}
    assert snap == {1: "2", 2: "2", 3: "5", 4: "5", 5: "5", 7: "5"}
    down = lv.downtime(iv, grid).collect()
    assert [(r.down_from, r.down_to, r.ticks) for r in down] == [(6, 6, 1)]


def test_changes_across_blocks(spark):
    spark.conf.set("tickline.blockRows", "2")
    spark.conf.set("tickline.rangePartitions", "3")
    try:
        seq = [(i, "p%d" % (i // 3)) for i in range(0, 600, 60)]
        got = detect_changes(_reports(spark, seq), "parent", ["node"], ["received_at"]).orderBy("received_at")
        want = ["registered"] + ["changed" if (i // 3) != ((i - 60) // 3) else "unchanged" for i, _ in seq[1:]]
        assert [r.status for r in got.collect()] == want
    finally:
        spark.conf.unset("tickline.blockRows")
        spark.conf.unset("tickline.rangePartitions")


def test_hop_depths_chain_cycle_and_orphan(spark):
    edges = spark.createDataFrame(
        [("a", "r", "r"), ("b", "r", "a"), ("c", "r", "b"), ("d", "r", "c"), ("x", "r", "y"), ("y", "r", "x"),
         ("o", "r", "missing"), ("n", "r", None)],
        "node string, root string, parent string",
    )
    got = {r.node: r.depth for r in hop_depths(edges).collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "d": 4, "x": None, "y": None, "o": None, "n": None}


def test_tree_depths_match_sql_where_the_last_tick_has_live_nodes(spark, sf01):
    # Only the largest tables keep nodes alive at the last tick.
    assert_same(q.tree_depths(spark, sf01), sf01, q.TREE_DEPTHS_SQL)
