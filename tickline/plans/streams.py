"""Streaming jobs over the landed feeds.

Each job reads its feed folder as a stream (every ``<feed>*.parquet`` file that
lands there), keeps its state in a checkpoint folder and writes an output
table. Called with only (spark, tables_dir), a job uses a fresh run folder
under the shared work root and processes everything available; given the
same ``run_dir`` again, it resumes from its checkpoint without losing or
repeating output. The return value is the output table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.wire import decode_int32, encode_int32, wrap_int32
from tickline.operators import traffic as tops
from tickline.plans import nodes as npl
from tickline.plans import records as rpl
from tickline.plans import sensors as spl
from tickline.plans import traffic as tpl
from tickline.runtime import new_run_dir, prepare
from tickline.sources import stream_table
from tickline.streaming import carry as cs
from tickline.streaming import keyed, ordered
from tickline.streaming.coherence import CoherenceAlarms
from tickline.streaming.registry import RegistryMerge
from tickline.streaming.state import NewestPerKey
from tickline.streaming.runner import (
    append_to_table,
    carry_stream,
    changelog,
    latest_per_key,
    read_sink,
    run_available,
    write_batch,
)


def _dirs(spark: SparkSession, name: str, run_dir: str | None) -> tuple[str, str]:
    base = run_dir or new_run_dir(prepare(spark), name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


# Web access: live windows of the top pages.

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("page", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("visits", T.LongType()),
    ]
)
DIFF_SCHEMA = T.StructType(WINDOW_SCHEMA.fields[:3] + [T.StructField("difference", T.LongType())])


def run_top_pages(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """The top pages with which the run in ``base`` began.

    They are stored with the run: a page that enters the top later would lack its earlier visits.
    """
    path, top = os.path.join(base, "top_pages"), tpl.top_pages(spark, tables_dir)
    if read_sink(spark, path, top.schema).isEmpty():
        top.write.mode("append").parquet(path)
    return read_sink(spark, path, top.schema)


def top_page_counts(spark: SparkSession, tables_dir: str, out: str) -> dict[int, int]:
    """The top pages and their access counts (at most five rows reach the driver) of the run that writes to ``out``."""
    return {r.page_id: r.accesses for r in run_top_pages(spark, tables_dir, os.path.dirname(out)).collect()}


def live_visits(spark: SparkSession, source_dir: str, pages: list[int], watermark: str | None = None) -> DataFrame:
    """The visit feed as a stream, restricted to ``pages``."""
    v = stream_table(spark, source_dir, "page_visits")
    if watermark:
        v = v.withWatermark("visit_ts", watermark)
    return v.where(F.col("page").isin(pages))


def _live_counts(spark, tables_dir, source_dir, top, watermark=None, window=tpl.WINDOW, slide=tpl.SLIDE):
    visits = live_visits(spark, source_dir or tables_dir, sorted(top), watermark)
    return tops.sliding_counts(visits, "page", "visit_ts", window, slide)


def page_window_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Live visit counts of the top pages per sliding window, emitted in update mode."""
    out, ck = _dirs(spark, "page_window_counts", run_dir)
    counts = _live_counts(spark, tables_dir, source_dir, top_page_counts(spark, tables_dir, out))
    run_available(changelog(counts, out, ck, "update"))
    return latest_per_key(spark, out, ["page", "window_start"], WINDOW_SCHEMA)


def page_window_counts_hours(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Live visit counts of the top pages in 10-hour windows sliding by 4 hours, for feeds too sparse for seconds."""
    out, ck = _dirs(spark, "page_window_counts_hours", run_dir)
    top = top_page_counts(spark, tables_dir, out)
    run_available(changelog(_live_counts(spark, tables_dir, source_dir, top, window="10 hours", slide="4 hours"), out, ck, "update"))
    return latest_per_key(spark, out, ["page", "window_start"], WINDOW_SCHEMA)


def _difference(counts: DataFrame, top: dict[int, int]) -> DataFrame:
    accesses = F.create_map(*[x for p, a in sorted(top.items()) for x in (F.lit(p), F.lit(a))])
    return counts.select("page", "window_start", "window_end", (accesses[F.col("page")] - F.col("visits")).cast("long").alias("difference"))


def history_minus_live(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Per top page and live window: access-log count minus window visits, in update mode."""
    out, ck = _dirs(spark, "history_minus_live", run_dir)
    top = top_page_counts(spark, tables_dir, out)
    diff = _difference(_live_counts(spark, tables_dir, source_dir, top), top)
    run_available(changelog(diff, out, ck, "update"))
    return latest_per_key(spark, out, ["page", "window_start"], DIFF_SCHEMA)


def watermarked_window_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Top-page window counts with the 10-minute watermark: windows are final when emitted,
    visits later than the watermark are dropped and state is bounded."""
    out, ck = _dirs(spark, "watermarked_window_counts", run_dir)
    counts = _live_counts(spark, tables_dir, source_dir, top_page_counts(spark, tables_dir, out), tpl.WATERMARK)
    run_available(append_to_table(counts, out, ck))
    return read_sink(spark, out, WINDOW_SCHEMA)


def web_access_report(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The web-access entry point: load the log, compute top pages and per-user visits,
    then run the live window counts and history-minus-live side by side.

    Returns one row per top page and window with both live results.
    """
    base = run_dir or new_run_dir(prepare(spark), "web_access_report")
    tpl.access_log_load(spark, tables_dir).write.mode("overwrite").parquet(os.path.join(base, "accesses"))
    top_df = run_top_pages(spark, tables_dir, base)
    tpl.top_page_user_visits(spark, tables_dir, top_df).write.mode("overwrite").parquet(os.path.join(base, "user_visits"))
    top = {r.page_id: r.accesses for r in top_df.collect()}
    counts = _live_counts(spark, tables_dir, None, top)
    diff = _difference(_live_counts(spark, tables_dir, None, top), top)
    q1 = changelog(counts, os.path.join(base, "live"), os.path.join(base, "ck_live"), "update").start()
    q2 = changelog(diff, os.path.join(base, "diff"), os.path.join(base, "ck_diff"), "update").start()
    for q in (q1, q2):
        q.processAllAvailable()
        q.stop()
    live = latest_per_key(spark, os.path.join(base, "live"), ["page", "window_start"], WINDOW_SCHEMA)
    d = latest_per_key(spark, os.path.join(base, "diff"), ["page", "window_start"], DIFF_SCHEMA)
    return live.join(d.select("page", "window_start", "difference"), ["page", "window_start"])


def visit_rate_source(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The live visit feed as a stream of (timestamp, value), value the page id in 1..100.

    Replays the landed visit feed in the shape of a rate source; for a
    synthetic live feed use ``tickline.sources.visits.visit_stream``.
    """
    out, ck = _dirs(spark, "visit_rate_source", run_dir)
    v = stream_table(prepare(spark), tables_dir, "page_visits").select(
        F.col("visit_ts").alias("timestamp"), F.col("page").alias("value"), "seq"
    )
    run_available(append_to_table(v, out, ck))
    schema = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.IntegerType()), T.StructField("seq", T.LongType())])
    return read_sink(spark, out, schema)


# Record topic consumers.

SUM_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("window_no", T.LongType()), T.StructField("total", T.LongType())]
)


def decoded_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    r = stream_table(prepare(spark), source_dir, "topic_records")
    return r.select("partition", "offset", "key", decode_int32(F.col("value_raw")).alias("value"), "committed", "produced_at")


def global_ten_sums(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Global ten-record sums of committed records, exactly once across restarts."""
    base = run_dir or new_run_dir(prepare(spark), "global_ten_sums")
    job = cs.GlobalCountWindows("value", rpl.GLOBAL_ORDER, rpl.WINDOW, os.path.join(base, "out"), os.path.join(base, "carry"))
    committed = decoded_stream(spark, source_dir or tables_dir).where(F.col("committed") & F.col("value").isNotNull())
    run_available(carry_stream(committed, job.step, os.path.join(base, "checkpoint")))
    return read_sink(spark, os.path.join(base, "out"), SUM_SCHEMA).select("key", "window_no", "total")


def _per_key_job(base: str) -> cs.KeyedCountWindows:
    """Per-key ten-record sums written to ``base/out/sums`` and, as (key, 4-byte total)
    output records, to ``base/out/records``."""
    out = os.path.join(base, "out")

    def publish(sums: DataFrame, batch_id: int) -> None:
        records = sums.select("key", "window_no", encode_int32(wrap_int32(F.col("total"))).alias("value_raw"))
        write_batch(records, os.path.join(out, "records"), batch_id)

    return cs.KeyedCountWindows("value", "key", rpl.KEY_ORDER, rpl.WINDOW, os.path.join(out, "sums"), os.path.join(base, "carry"), publish)


def per_key_ten_sums(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Per key, a window's sum in the micro-batch that brings its tenth record; also
    published as (key, 4-byte total) output records."""
    base = run_dir or new_run_dir(prepare(spark), "per_key_ten_sums")
    job = _per_key_job(base)
    run_available(carry_stream(decoded_stream(spark, source_dir or tables_dir), job.step, os.path.join(base, "checkpoint")))
    return read_sink(spark, os.path.join(base, "out", "sums"), SUM_SCHEMA).select("key", "window_no", "total")


def count_window_consumers(spark: SparkSession, tables_dir: str, consumer: str = "global", run_dir: str | None = None, processing_time: str | None = None):
    """The record-summing entry point: ``consumer`` is 'global' or 'per_key'.

    With ``processing_time`` the consumer runs without end and the started
    query is returned; otherwise it drains the available records and returns
    its output table.
    """
    if consumer not in ("global", "per_key"):
        raise ValueError("consumer must be 'global' or 'per_key'")
    if processing_time:
        base = run_dir or new_run_dir(prepare(spark), f"consumer_{consumer}")
        if consumer == "global":
            job = cs.GlobalCountWindows("value", rpl.GLOBAL_ORDER, rpl.WINDOW, os.path.join(base, "out"), os.path.join(base, "carry"))
            src = decoded_stream(spark, tables_dir).where(F.col("committed") & F.col("value").isNotNull())
            return run_available(carry_stream(src, job.step, os.path.join(base, "checkpoint")), processing_time)
        job = _per_key_job(base)
        return run_available(carry_stream(decoded_stream(spark, tables_dir), job.step, os.path.join(base, "checkpoint")), processing_time)
    fn = global_ten_sums if consumer == "global" else per_key_ten_sums
    return fn(spark, tables_dir, run_dir)


KEY_STATE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("produced_at", T.TimestampType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)


def topic_key_state(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Every key's current value by its last committed record; a key whose last record is a tombstone is gone."""
    base = run_dir or new_run_dir(prepare(spark), "topic_key_state")
    state = NewestPerKey(os.path.join(base, "state"), ["key"], rpl.KEY_ORDER, KEY_STATE)
    raw, size = stream_table(prepare(spark), source_dir or tables_dir, "topic_records"), F.octet_length("value_raw")
    settled = raw.where(F.col("committed") & F.col("key").isNotNull() & (size.isNull() | (size == 4)))
    rows = settled.withColumns({"value": decode_int32(F.col("value_raw")), "deleted": F.col("value_raw").isNull()}).select(*KEY_STATE.fieldNames())
    run_available(carry_stream(rows, state.step, os.path.join(base, "checkpoint")))
    return state.current(spark)


# Node monitoring.

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("node", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("root", T.StringType()),
        T.StructField("parent", T.StringType()),
        T.StructField("previous_parent", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
LIVE_SCHEMA = T.StructType(
    [
        T.StructField("node", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("tick", T.IntegerType()),
        T.StructField("missed", T.IntegerType()),
        T.StructField("is_alive", T.BooleanType()),
        T.StructField("parent", T.StringType()),
        T.StructField("tick_time", T.TimestampType()),
    ]
)


def _changes_stream(spark, source_dir, base):
    """The running job that labels heartbeats, with its output in ``base/out``."""
    hb = stream_table(prepare(spark), source_dir, "heartbeats").where(F.col("parent").isNotNull()).select("node", "received_at", "root", "parent")
    job = ordered.ParentChanges("parent", "previous_parent", ["node"], ["received_at"], ["received_at", "node"], os.path.join(base, "out"), os.path.join(base, "carry"))
    return carry_stream(hb, job.step, os.path.join(base, "checkpoint"))


def _changes_table(spark, base):
    return read_sink(spark, os.path.join(base, "out"), CHANGE_SCHEMA)


def stream_node_parent_changes(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Each heartbeat labelled as it arrives; each node's last report is carried."""
    base = run_dir or new_run_dir(prepare(spark), "stream_node_parent_changes")
    run_available(_changes_stream(spark, source_dir or tables_dir, base))
    return _changes_table(spark, base)


def _liveness_stream(spark, source_dir):
    hb = stream_table(prepare(spark), source_dir, "heartbeats")
    return keyed.stream_liveness(hb, npl.GRID, "node", "received_at", "10 minutes")


def _run_liveness(spark, tables_dir, name, run_dir, source_dir):
    out, ck = _dirs(spark, name, run_dir)
    run_available(append_to_table(_liveness_stream(spark, source_dir or tables_dir), out, ck))
    return read_sink(spark, out, LIVE_SCHEMA)


def stream_node_liveness(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Per node and closed tick: missed ticks and liveness, silent nodes included."""
    live = _run_liveness(spark, tables_dir, "stream_node_liveness", run_dir, source_dir)
    return live.select("node", "root", "tick", "tick_time", "missed", "is_alive")


def stream_topology_snapshots(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """At each closed tick, the routing edge of every live node."""
    live = _run_liveness(spark, tables_dir, "stream_topology_snapshots", run_dir, source_dir)
    return live.where("is_alive").select("tick", "tick_time", "root", "node", "parent")


def node_monitor(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The root's monitoring loop: parent-change log and per-tick liveness, run side by side.

    Writes the change log and the liveness table; returns the liveness rows
    with each live node's parent (its topology) per tick.
    """
    base = run_dir or new_run_dir(prepare(spark), "node_monitor")
    q1 = _changes_stream(spark, tables_dir, os.path.join(base, "changes")).trigger(availableNow=True).start()
    q2 = append_to_table(_liveness_stream(spark, tables_dir), os.path.join(base, "liveness"), os.path.join(base, "ck_liveness")).trigger(availableNow=True).start()
    for q in (q1, q2):
        q.awaitTermination()
    live = read_sink(spark, os.path.join(base, "liveness"), LIVE_SCHEMA)
    return live.select("tick", "tick_time", "node", "root", "parent", "missed", "is_alive")


def node_registry_merge(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """The node registry after merging every heartbeat batch into it (one version per micro-batch)."""
    base = run_dir or new_run_dir(prepare(spark), "node_registry_merge")
    job = RegistryMerge(os.path.join(base, "registry"))
    hb = stream_table(spark, source_dir or tables_dir, "heartbeats")
    run_available(carry_stream(hb, job.step, os.path.join(base, "checkpoint")))
    return job.current(spark)


# Sensor streams.

MA_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("window", T.ArrayType(T.DoubleType())),
    ]
)


def stream_sensor_moving_average(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Per arriving reading, its site's last-ten mean and window; each site's last nine readings are carried."""
    base = run_dir or new_run_dir(prepare(spark), "stream_sensor_moving_average")
    msgs, site_table = stream_table(prepare(spark), source_dir or tables_dir, "mqtt_messages"), spl.sites(spark, tables_dir)
    job = ordered.MovingAverage("temperature", spl.WINDOW, ["site"], spl.ORDER, ["seq"], os.path.join(base, "out"), os.path.join(base, "carry"))

    def step(batch: DataFrame, batch_id: int) -> None:
        job.step(spl.readings_from(batch, site_table).select("seq", "site", "received_at", "temperature"), batch_id)

    run_available(carry_stream(msgs, step, os.path.join(base, "checkpoint")))
    return read_sink(spark, os.path.join(base, "out"), MA_SCHEMA)


ALARM_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("difference", T.DoubleType()),
        T.StructField("k", T.DoubleType()),
        T.StructField("message", T.StringType()),
    ]
)


def merged_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and weather polls as one tagged stream (event time in ``t``)."""
    m = stream_table(prepare(spark), source_dir, "mqtt_messages").select(
        F.lit("message").alias("kind"), F.col("seq").alias("id"), F.col("received_at").alias("t"), "topic", "payload",
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("country"), F.lit(None).cast("int").alias("status"),
    )
    w = stream_table(spark, source_dir, "weather_polls").select(
        F.lit("poll").alias("kind"), F.col("poll_id").alias("id"), F.col("polled_at").alias("t"), F.lit(None).cast("string").alias("topic"),
        "payload", "city", "country", "status",
    )
    return m.unionByName(w)


def coherence_alarm_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """The live coherence job: an alarm row for each incoherent observation.

    Observations later than the last message are included as far as they can be judged yet.
    """
    base = run_dir or new_run_dir(prepare(spark), "coherence_alarm_stream")
    job = CoherenceAlarms(spl.sites(spark, tables_dir), os.path.join(base, "alarms"), os.path.join(base, "carry"))
    run_available(carry_stream(merged_feeds(spark, source_dir or tables_dir), job.step, os.path.join(base, "checkpoint")))
    return read_sink(spark, os.path.join(base, "alarms"), ALARM_SCHEMA).unionByName(job.provisional(spark))


def coherence_alarm_stream_late(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """The live coherence job for polls that come before their readings: each observation waits ten minutes of message time.

    Observations still waiting when the feed ends give no row.
    """
    base = run_dir or new_run_dir(prepare(spark), "coherence_alarm_stream_late")
    job = CoherenceAlarms(spl.sites(spark, tables_dir), os.path.join(base, "alarms"), os.path.join(base, "carry"), delay_seconds=600)
    run_available(carry_stream(merged_feeds(spark, source_dir or tables_dir), job.step, os.path.join(base, "checkpoint")))
    return read_sink(spark, os.path.join(base, "alarms"), ALARM_SCHEMA)


# Gate stream.

GATE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("released_by", T.LongType()),
    ]
)


def stream_hold_and_release(spark: SparkSession, tables_dir: str, run_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Each arrival emitted when it passes or when its hold is released."""
    base = run_dir or new_run_dir(prepare(spark), "stream_hold_and_release")
    arrivals = stream_table(prepare(spark), source_dir or tables_dir, "gate_arrivals").select("seq", "player")
    job = ordered.Gate("seq", 2, 3, ["player"], ["seq"], ["seq"], os.path.join(base, "out"), os.path.join(base, "carry"))
    run_available(carry_stream(arrivals, job.step, os.path.join(base, "checkpoint")))
    return read_sink(spark, os.path.join(base, "out"), GATE_SCHEMA)
