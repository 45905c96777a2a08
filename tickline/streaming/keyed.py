"""Liveness over a stream with event-time timeouts, so that silent nodes are reported too."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tickline.operators.liveness import TickGrid


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def stream_liveness(
    df: DataFrame,
    grid: TickGrid,
    node: str = "node",
    ts: str = "received_at",
    watermark: str = "10 minutes",
) -> DataFrame:
    """Per node and closed tick: missed ticks, liveness and the parent in force.

    A tick closes when the event-time watermark passes its end. Each node's
    state holds the next tick to emit, its latest report tick and parent, and
    the reports not yet covered by a closed tick. An event-time timeout set at
    the next tick's end wakes silent nodes, so nodes that stopped sending still
    get a row for every closed tick. State ends after the last tick.
    """
    d = df.withWatermark(ts, watermark).select(
        node, F.col(ts).alias("_ts_col"), F.unix_micros(F.col(ts)).alias("_us"), "parent", "root"
    ).withColumnRenamed("_ts_col", ts)
    out_schema = _struct(
        [
            (node, T.StringType()),
            ("root", T.StringType()),
            ("tick", T.IntegerType()),
            ("tick_us", T.LongType()),
            ("missed", T.IntegerType()),
            ("is_alive", T.BooleanType()),
            ("parent", T.StringType()),
        ]
    )
    state_schema = _struct(
        [
            ("root", T.StringType()),
            ("next_tick", T.LongType()),
            ("last_b", T.LongType()),
            ("parent", T.StringType()),
            ("pend_us", T.ArrayType(T.LongType())),
            ("pend_parent", T.ArrayType(T.StringType())),
            ("pend_root", T.ArrayType(T.StringType())),
        ]
    )
    origin, tick_us, ticks, max_missing = grid.origin_us, grid.tick_us, grid.ticks, grid.max_missing

    def tick_of(us: int) -> int:
        return (us - origin) // tick_us + 1

    def step(key, pdfs, state):
        root, next_tick, last_b, parent = None, None, None, None
        pend: dict[int, tuple[str | None, str | None]] = {}
        if state.exists:
            st = state.get
            root, next_tick, last_b, parent = st[0], st[1], st[2], st[3]
            for us, p, r in zip(st[4] or [], st[5] or [], st[6] or []):
                pend[int(us)] = (p, r)
        if not state.hasTimedOut:
            for pdf in pdfs:
                for us, p, r in zip(pdf["_us"].tolist(), pdf["parent"].tolist(), pdf["root"].tolist()):
                    b = tick_of(int(us))
                    if 1 <= b <= ticks and (next_tick is None or b >= next_tick):
                        pend[int(us)] = (None if p is None or (isinstance(p, float) and np.isnan(p)) else p, r)
        if next_tick is None:
            if not pend:
                return
            next_tick = min(tick_of(u) for u in pend)
        wm_us = state.getCurrentWatermarkMs() * 1000
        closed = min((wm_us - origin) // tick_us, ticks) if wm_us > 0 else 0
        reports = sorted(pend.items())
        i = 0
        rows = []
        k = next_tick
        while k <= closed:
            while i < len(reports) and tick_of(reports[i][0]) <= k:
                us, (p, r) = reports[i]
                last_b = tick_of(us)
                if p is not None:
                    parent = p
                if r is not None:
                    root = r
                i += 1
            if last_b is not None:
                missed = k - last_b
                rows.append((key[0], root, k, origin + k * tick_us, missed, missed < max_missing, parent))
            k += 1
        next_tick = k
        rest = reports[i:]
        if next_tick > ticks:
            state.remove()
        else:
            state.update((root, next_tick, last_b, parent, [u for u, _ in rest], [p for _, (p, _) in rest], [r for _, (_, r) in rest]))
            due_ms = (origin + next_tick * tick_us) // 1000 - 1
            state.setTimeoutTimestamp(max(due_ms, state.getCurrentWatermarkMs() + 1))
        if rows:
            yield pd.DataFrame(rows, columns=[node, "root", "tick", "tick_us", "missed", "is_alive", "parent"])

    out = d.groupBy(node).applyInPandasWithState(step, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)
    return out.withColumn("tick_time", F.timestamp_micros("tick_us")).drop("tick_us")
