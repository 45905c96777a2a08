"""Network monitoring from mote heartbeats: registration, parent changes,
liveness on a 60-second tick grid, topology snapshots and tree depths.

Ticks start at 2026-05-04 00:00:00 UTC; ticks 1..2880 cover two days; a node
is dead after 3 silent ticks and revives with its next report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import liveness as lv
from tickline.operators.changes import detect_changes
from tickline.operators.graph import hop_depths
from tickline.operators.outages import outage_sources
from tickline.operators.registry import registry_versions
from tickline.operators.relays import link_stretches, nodes_behind, relay_loads
from tickline.runtime import new_run_dir, prepare
from tickline.sources import load_heartbeats, read_table
from tickline.sources.loaders import mark_heartbeats, write_loaded
from tickline.streaming.runner import read_sink

GRID = lv.TickGrid(origin_us=1777852800000000, tick_seconds=60, ticks=2880, max_missing=3)


def heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "heartbeats")


def distinct_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct report, null parents included (they still prove liveness)."""
    return heartbeats(spark, tables_dir).dropDuplicates(["node", "received_at"])


def heartbeat_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reports with a readable parent."""
    clean, _ = load_heartbeats(heartbeats(spark, tables_dir))
    return clean.select("node", "parent", "received_at", "root")


def write_heartbeats(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes readable reports and those without a parent as two tables in one pass; returns the readable ones."""
    reports = heartbeats(spark, tables_dir)
    loaded = write_loaded(mark_heartbeats(reports), folder or new_run_dir(spark, "heartbeats"))
    return read_sink(spark, loaded.clean, reports.schema).select("node", "parent", "received_at", "root")


def heartbeat_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reports whose parent could not be read."""
    _, quarantine = load_heartbeats(heartbeats(spark, tables_dir))
    return quarantine


def node_parent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report labelled registered, changed or unchanged against the node's previous parent."""
    clean = heartbeat_load(spark, tables_dir)
    labelled = detect_changes(clean, "parent", ["node"], ["received_at"], previous="previous_parent")
    return labelled.select("node", "received_at", "root", "parent", "previous_parent", "status")


def latest_parent_per_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's latest root and non-null parent, last report time and report count."""
    r = distinct_reports(spark, tables_dir)
    g = r.groupBy("node").agg(
        F.max_by("root", "received_at").alias("root"),
        F.max_by("parent", F.when(F.col("parent").isNotNull(), F.col("received_at"))).alias("parent"),
        F.max("received_at").alias("last_seen"),
        F.count(F.lit(1)).alias("heartbeats"),
    )
    return g


def liveness_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = lv.report_ticks(distinct_reports(spark, tables_dir), GRID)
    return lv.intervals(ticks, GRID)


def node_liveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and tick: missed ticks and whether the node counts as alive."""
    return lv.liveness(liveness_intervals(spark, tables_dir), GRID).drop("parent")


def topology_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick, the routing edge of every live node."""
    return lv.snapshots(liveness_intervals(spark, tables_dir), GRID)


def node_downtime_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node, each run of consecutive dead ticks."""
    return lv.downtime(liveness_intervals(spark, tables_dir), GRID)


def outage_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node outage with the silent relay it comes from, and how many hops away that is."""
    return outage_sources(liveness_intervals(spark, tables_dir), GRID)


def node_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node, the share of tracked ticks in which it was alive."""
    return lv.availability(liveness_intervals(spark, tables_dir), GRID)


def root_live_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root and tick, live and dead tracked nodes."""
    return lv.root_counts(liveness_intervals(spark, tables_dir), GRID)


def tree_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At the last tick, each live node's hop count to its root."""
    return tree_depths_at_tick(spark, tables_dir, GRID.ticks).drop("tick")


def tree_depths_at_tick(spark: SparkSession, tables_dir: str, tick: int | None = None) -> DataFrame:
    """Each live node's hop count to its root at ``tick``, by default the last tick with live nodes."""
    iv = liveness_intervals(spark, tables_dir)
    tick = tick if tick is not None else lv.last_live_tick(iv, GRID) or GRID.ticks
    depths = hop_depths(lv.snapshot_at(iv, GRID, tick))
    return depths.select(F.lit(tick).cast("int").alias("tick"), "node", "root", "parent", "depth")


def node_registry_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The node registry after each hour of heartbeats."""
    return registry_versions(distinct_reports(spark, tables_dir))


def relay_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many live nodes send through each node: over how many ticks, the most at once, and in all."""
    iv = liveness_intervals(spark, tables_dir)
    loads = relay_loads(nodes_behind(link_stretches(iv, GRID)))
    roots = iv.groupBy(F.col("node").alias("relay")).agg(F.first("root").alias("root"))
    return loads.join(roots, "relay").select(
        F.col("relay").alias("node"),
        "root",
        F.col("relay_ticks").cast("int").alias("relay_ticks"),
        F.col("peak.load").cast("int").alias("peak_load"),
        F.col("peak.tick").cast("int").alias("peak_tick"),
        F.col("node_ticks").cast("long").alias("node_ticks"),
    )


# Reference SQL (DuckDB). Origin 2026-05-04 00:00:00 UTC is 1777852800000000 us; a tick is 60000000 us.

_TICKS = """
WITH d AS (SELECT DISTINCT ON (node, received_at) * FROM heartbeats),
t AS (SELECT node, root, parent, received_at,
             floor((epoch_us(received_at) - 1777852800000000) / 60000000)::BIGINT + 1 AS b FROM d),
t2 AS (SELECT * FROM t WHERE b BETWEEN 1 AND 2880),
nb AS (SELECT node, b, arg_max(parent, received_at) FILTER (WHERE parent IS NOT NULL) AS tp
       FROM t2 GROUP BY node, b),
r AS (SELECT node, arg_max(root, received_at) AS root FROM t2 GROUP BY node),
iv AS (SELECT nb.node, r.root, b,
              coalesce(lead(b) OVER (PARTITION BY nb.node ORDER BY b) - 1, 2880) AS e,
              lead(b) OVER (PARTITION BY nb.node ORDER BY b) IS NULL AS is_last,
              last_value(tp IGNORE NULLS) OVER (PARTITION BY nb.node ORDER BY b
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS parent,
              min(b) OVER (PARTITION BY nb.node) AS first_b
       FROM nb JOIN r ON nb.node = r.node),
lv AS (SELECT node, root, parent, b, k FROM iv, LATERAL (SELECT unnest(generate_series(iv.b, iv.e)) AS k))
"""

HEARTBEAT_LOAD_SQL = """
SELECT DISTINCT ON (node, received_at) node, parent, received_at, root FROM heartbeats WHERE parent IS NOT NULL
"""

NODE_PARENT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (node, received_at) * FROM heartbeats WHERE parent IS NOT NULL),
l AS (SELECT *, lag(parent) OVER (PARTITION BY node ORDER BY received_at) AS previous_parent,
             row_number() OVER (PARTITION BY node ORDER BY received_at) AS rn FROM d)
SELECT node, received_at, root, parent, previous_parent,
       CASE WHEN rn = 1 THEN 'registered' WHEN parent <> previous_parent THEN 'changed' ELSE 'unchanged' END AS status
FROM l
"""

LATEST_PARENT_PER_NODE_SQL = """
WITH d AS (SELECT DISTINCT ON (node, received_at) * FROM heartbeats)
SELECT node, arg_max(root, received_at) AS root,
       arg_max(parent, received_at) FILTER (WHERE parent IS NOT NULL) AS parent,
       max(received_at) AS last_seen, count(*)::BIGINT AS heartbeats
FROM d GROUP BY node
"""

NODE_LIVENESS_SQL = _TICKS + """
SELECT node, root, k::INTEGER AS tick, make_timestamp(1777852800000000 + k * 60000000) AS tick_time,
       (k - b)::INTEGER AS missed, (k - b) < 3 AS is_alive
FROM lv
"""

TOPOLOGY_SNAPSHOTS_SQL = _TICKS + """
SELECT k::INTEGER AS tick, make_timestamp(1777852800000000 + k * 60000000) AS tick_time, root, node, parent
FROM lv WHERE k - b < 3
"""

NODE_DOWNTIME_INTERVALS_SQL = _TICKS + """
SELECT node, root, (b + 3)::INTEGER AS down_from,
       CASE WHEN is_last THEN NULL ELSE e END::INTEGER AS down_to, (e - b - 2)::INTEGER AS ticks
FROM iv WHERE e >= b + 3
"""

NODE_AVAILABILITY_SQL = _TICKS + """
SELECT node, any_value(root) AS root, (2881 - min(b))::BIGINT AS tracked,
       sum(least(e - b + 1, 3))::BIGINT AS alive_ticks,
       sum(least(e - b + 1, 3)) / (2881 - min(b)) AS availability
FROM iv GROUP BY node
"""

ROOT_LIVE_COUNTS_SQL = _TICKS + """,
fb AS (SELECT node, root, min(b) AS first_b FROM iv GROUP BY node, root),
rk AS (SELECT root, k FROM (SELECT root, min(first_b) AS k0 FROM fb GROUP BY root) s,
       LATERAL (SELECT unnest(generate_series(s.k0, 2880)) AS k)),
al AS (SELECT root, k, count(*) FILTER (WHERE k - b < 3) AS alive FROM lv GROUP BY root, k),
tr AS (SELECT rk.root, rk.k, count(fb.node) AS tracked FROM rk LEFT JOIN fb ON fb.root = rk.root AND fb.first_b <= rk.k
       GROUP BY rk.root, rk.k)
SELECT tr.root, tr.k::INTEGER AS tick, coalesce(al.alive, 0)::BIGINT AS alive,
       (tr.tracked - coalesce(al.alive, 0))::BIGINT AS dead
FROM tr LEFT JOIN al ON al.root = tr.root AND al.k = tr.k
"""

TREE_DEPTHS_SQL = _TICKS.replace("WITH d AS", "WITH RECURSIVE d AS", 1) + """,
s AS (SELECT node, root, parent FROM lv WHERE k = 2880 AND k - b < 3),
rec AS (
  SELECT node, root, parent, 1 AS depth FROM s WHERE parent = root
  UNION ALL
  SELECT s.node, s.root, s.parent, rec.depth + 1 FROM s JOIN rec ON s.parent = rec.node
  WHERE s.parent <> s.root AND rec.depth < 100000)
SELECT s.node, s.root, s.parent, (SELECT min(depth) FROM rec WHERE rec.node = s.node)::INTEGER AS depth FROM s
"""

TREE_DEPTHS_AT_TICK_SQL = TREE_DEPTHS_SQL.replace(
    "s AS (SELECT node, root, parent FROM lv WHERE k = 2880 AND k - b < 3)",
    "latest AS (SELECT max(k) AS tick FROM lv WHERE k - b < 3),\ns AS (SELECT node, root, parent FROM lv, latest WHERE k = tick AND k - b < 3)",
).replace("SELECT s.node, s.root, s.parent, (", "SELECT (SELECT tick FROM latest)::INTEGER AS tick, s.node, s.root, s.parent, (")

RELAY_LOAD_SQL = _TICKS.replace("WITH d AS", "WITH RECURSIVE d AS", 1) + """,
s AS (SELECT node, root, parent, k FROM lv WHERE k - b < 3),
up AS (
  SELECT s.k, s.node, p.node AS relay, p.parent AS onward, [s.node, p.node] AS chain
  FROM s JOIN s p ON p.k = s.k AND p.node = s.parent WHERE p.node <> s.node
  UNION ALL
  SELECT up.k, up.node, p.node, p.parent, list_append(up.chain, p.node)
  FROM up JOIN s p ON p.k = up.k AND p.node = up.onward WHERE NOT list_contains(up.chain, p.node)),
l AS (SELECT relay, k, count(*) AS load FROM up GROUP BY relay, k)
SELECT l.relay AS node, any_value(r.root) AS root, count(*)::INTEGER AS relay_ticks, max(load)::INTEGER AS peak_load,
       arg_max(k, load * 10000 - k)::INTEGER AS peak_tick, sum(load)::BIGINT AS node_ticks
FROM l JOIN r ON r.node = l.relay GROUP BY l.relay
"""

NODE_REGISTRY_SQL = """
WITH d AS (SELECT DISTINCT ON (node, received_at) * FROM heartbeats),
l AS (SELECT node, parent <> lag(parent) OVER (PARTITION BY node ORDER BY received_at) AS changed FROM d WHERE parent IS NOT NULL)
SELECT node, arg_max(root, received_at) AS root, arg_max(parent, received_at) FILTER (WHERE parent IS NOT NULL) AS parent,
       min(received_at) AS first_seen, max(received_at) AS last_seen, count(*)::BIGINT AS heartbeats,
       (SELECT count(*) FILTER (WHERE changed) FROM l WHERE l.node = d.node)::BIGINT AS changes
FROM d GROUP BY node
"""

NODE_REGISTRY_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (node, received_at) * FROM heartbeats),
l AS (SELECT node, received_at, parent <> lag(parent) OVER (PARTITION BY node ORDER BY received_at) AS changed FROM d WHERE parent IS NOT NULL),
r AS (SELECT d.*, coalesce(l.changed, false) AS changed FROM d LEFT JOIN l ON l.node = d.node AND l.received_at = d.received_at),
h AS (SELECT DISTINCT date_trunc('hour', received_at) AS batch_hour FROM d)
SELECT batch_hour, node, arg_max(root, received_at) AS root, arg_max(parent, received_at) FILTER (WHERE parent IS NOT NULL) AS parent,
       min(received_at) AS first_seen, max(received_at) AS last_seen, count(*)::BIGINT AS heartbeats, count(*) FILTER (WHERE changed)::BIGINT AS changes
FROM r JOIN h ON r.received_at < h.batch_hour + INTERVAL 1 HOUR GROUP BY batch_hour, node
"""

OUTAGE_CAUSES_SQL = _TICKS.replace("WITH d AS", "WITH RECURSIVE d AS", 1) + """,
c AS (
  SELECT node, root, b + 3 AS k, node AS here, parent AS onward, [node] AS chain, false AS looped FROM iv WHERE e >= b + 3
  UNION ALL
  SELECT c.node, c.root, c.k, iv.node, iv.parent, list_append(c.chain, iv.node), list_contains(c.chain, iv.node)
  FROM c JOIN iv ON iv.node = c.onward AND c.k BETWEEN iv.b + 2 AND iv.e WHERE NOT c.looped)
SELECT node, root, k::INTEGER AS down_from, CASE WHEN NOT looped THEN here END AS cause, CASE WHEN NOT looped THEN (len(chain) - 1)::INTEGER END AS hops
FROM c QUALIFY row_number() OVER (PARTITION BY node, k ORDER BY len(chain) DESC) = 1
"""
