"""Iterated neighbour-mean smoothing of long-form series (series_id, pos, value).

One pass replaces each point by the mean of itself and its neighbours in pos
order (two values at the ends). ``passes`` passes are exact for a point when
the ``passes`` points on either side are present, since a pass moves
information one point. So each series is cut into blocks of positions, each
block gets a margin of ``margin`` points copied from its neighbours, and
blocks are smoothed independently inside tasks. Within a task, many blocks are
processed together as one vector, with weights of their own at segment edges, so
short series cost no per-group overhead and memory stays bounded by the batch
size plus one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.ordering import block_rows, frame_blocks, number_rows, rows_frame

BATCH_POINTS = 1 << 16
#: Passes taken at once.
STEP = 50


def neighbor_mean(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """One pass, as a framed window: mean over rows (-1, +1) within each key."""
    numbered = number_rows(df, [order], keys, name="_rn")
    out = rows_frame(
        numbered, keys, "_rn", 1, 1, lambda w: {"_m": F.avg(value).over(w.rowsBetween(-1, 1))}
    )
    return out.drop(value, "_rn").withColumnRenamed("_m", value)


@lru_cache(maxsize=256)
def _power(size: int, passes: int) -> np.ndarray:
    """``passes`` passes over ``size`` points as one matrix, by repeated squaring of the single pass."""
    once = np.eye(size) + np.eye(size, k=1) + np.eye(size, k=-1)
    return np.linalg.matrix_power(once / once.sum(axis=1, keepdims=True), passes)


def smooth_vector(x: np.ndarray, seg: np.ndarray, passes: int) -> np.ndarray:
    """``passes`` neighbour-mean passes over concatenated segments (equal ``seg`` codes adjacent).

    Up to STEP passes are taken at once. Away from a segment's ends they are one weighted mean, the same for every
    point; the points that an end can reach have weights of their own. Short segments take all passes in one product.
    """
    x = x.astype(np.float64)
    heads = np.flatnonzero(np.concatenate([[True], seg[1:] != seg[:-1]])[: len(x)])
    sizes = np.diff(np.append(heads, len(x)))
    short = sizes <= 2 * STEP
    out = x.copy()
    for size in np.unique(sizes[short]):
        at = heads[sizes == size][:, None] + np.arange(size)
        out[at] = x[at] @ _power(int(size), passes).T
    if short.all():
        return out
    long = np.repeat(~short, sizes)
    x, sizes = x[long], sizes[~short]
    ends = np.cumsum(sizes)
    heads, ends = (ends - sizes)[:, None], ends[:, None] - 1
    while passes > 0:
        n = min(STEP, passes)
        weights = _power(3 * n + 1, n)
        near, reach = np.arange(n), np.arange(2 * n)
        y = np.convolve(x, weights[n, : 2 * n + 1], "same")
        y[heads + near] = x[heads + reach] @ weights[:n, : 2 * n].T
        y[ends - near] = x[ends - reach] @ weights[:n, : 2 * n].T
        x, passes = y, passes - n
    out[long] = x
    return out


def _segments(batches: Iterator[pd.DataFrame], key_cols: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted Arrow batches into frames holding whole segments only."""
    pending: list[pd.DataFrame] = []
    size = 0
    for pdf in batches:
        if len(pdf) == 0:
            continue
        pending.append(pdf)
        size += len(pdf)
        if size < BATCH_POINTS:
            continue
        buf = pd.concat(pending, ignore_index=True)
        last = buf.iloc[-1]
        tail = np.ones(len(buf), dtype=bool)
        for c in key_cols:
            tail &= (buf[c] == last[c]).to_numpy()
        done = buf[~tail]
        rest = buf[tail]
        if len(done):
            yield done
        pending, size = [rest], len(rest)
    if pending:
        buf = pd.concat(pending, ignore_index=True)
        if len(buf):
            yield buf


def _codes(pdf: pd.DataFrame, key_cols: list[str]) -> np.ndarray:
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for c in key_cols:
        v = pdf[c].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return np.cumsum(change)


def _blocked(df: DataFrame, keys: Sequence[str], order: str, margin: int) -> tuple[DataFrame, list[str]]:
    size = max(block_rows(df), margin, 1)
    numbered = number_rows(df, [order], keys, name="_rn")
    framed = frame_blocks(numbered, "_rn", margin, margin, size)
    seg_cols = [*keys, "_blk"]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arranged = framed.repartition(n, *seg_cols).sortWithinPartitions(*seg_cols, "_rn")
    return arranged, seg_cols


def smooth(df: DataFrame, keys: Sequence[str], order: str, value: str, passes: int) -> DataFrame:
    """Each point's value after ``passes`` neighbour-mean passes, every pass reading the previous one."""
    keys = list(keys)
    if passes <= 0:
        return df
    arranged, seg_cols = _blocked(df, keys, order, passes)
    out_cols = [*keys, order, value]
    schema = df.select(*out_cols).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _segments(batches, seg_cols):
            x = smooth_vector(pdf[value].to_numpy(), _codes(pdf, seg_cols), passes)
            home = pdf["_home"].to_numpy()
            res = pdf.loc[home, [*keys, order]].copy()
            res[value] = x[home]
            yield res[out_cols]

    return arranged.select(*out_cols, "_blk", "_rn", "_home").mapInPandas(run, schema)


def round_ranges(
    df: DataFrame, keys: Sequence[str], order: str, value: str, passes: int, rounds: int
) -> DataFrame:
    """Per key and round r (1..rounds): min and max after r * ``passes`` passes.

    One shuffle with a margin of rounds * passes points makes every round exact
    for home points; blocks report partial min/max that are then combined.
    """
    keys = list(keys)
    arranged, seg_cols = _blocked(df, keys, order, passes * rounds)
    key_schema = df.select(*keys).schema
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in key_schema.fields]
        + ["round int", "min_value double", "max_value double"]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _segments(batches, seg_cols):
            codes = _codes(pdf, seg_cols)
            home = pdf["_home"].to_numpy()
            x = pdf[value].to_numpy()
            frames = []
            for r in range(1, rounds + 1):
                x = smooth_vector(x, codes, passes)
                part = pd.DataFrame({"_c": codes[home], "v": x[home]})
                agg = part.groupby("_c", sort=False)["v"].agg(["min", "max"])
                first = pdf.loc[home, keys].assign(_c=codes[home]).drop_duplicates("_c").set_index("_c")
                rr = first.join(agg).reset_index(drop=True)
                rr["round"] = r
                rr = rr.rename(columns={"min": "min_value", "max": "max_value"})
                frames.append(rr[[*keys, "round", "min_value", "max_value"]])
            if frames:
                yield pd.concat(frames, ignore_index=True)

    blocks = arranged.select(*keys, value, "_blk", "_rn", "_home").mapInPandas(run, schema)
    return blocks.groupBy(*keys, "round").agg(F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def spread(df: DataFrame, keys: Sequence[str], value: str, tolerance: float = 0.001) -> DataFrame:
    """Per key: points, min, max, spread = max - min and is_flat = spread < tolerance."""
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"), F.min(value).alias("min_value"), F.max(value).alias("max_value")
    )
    g = g.withColumn("spread", F.col("max_value") - F.col("min_value"))
    return g.withColumn("is_flat", F.col("spread") < F.lit(tolerance))
