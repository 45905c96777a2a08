"""Ordered numbering, frames and running scans that never put one key in one task.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, and
``Window.orderBy`` with no key sends the whole table there. These helpers do the
same work in pieces:

* ``number_rows`` range-partitions on (keys, order), so a hot key spans several
  partitions, takes each row's position inside its partition, and adds the
  counts of the key's rows in earlier partitions from a small per-partition table.
* ``frame_blocks`` cuts each key's numbered rows into blocks and copies the
  rows a frame needs from the neighbouring blocks, so a bounded row frame can be
  evaluated per (key, block).
* ``running_scan`` computes a running max / last-non-null per key: first inside
  each block, then carried from earlier blocks through a table with one row per
  block.

``order_by`` must be unique within ``keys``. The range-partitioned rows are
checkpointed to the shared checkpoint folder before they are counted: Spark
samples range bounds per exchange, so two reads of an uncheckpointed range
shuffle could disagree on which rows fall in which partition. After the
checkpoint, the counts and the positions come from the same partitions, and a
lost executor re-reads them instead of re-sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.runtime import work_root

BLOCK_ROWS_CONF = "tickline.blockRows"
RANGES_CONF = "tickline.rangePartitions"
DEFAULT_BLOCK_ROWS = 1 << 20


def block_rows(df: DataFrame, override: int | None = None) -> int:
    if override:
        return int(override)
    return int(df.sparkSession.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))


def range_partitions(df: DataFrame, override: int | None = None) -> int:
    if override:
        return int(override)
    conf = df.sparkSession.conf
    return int(conf.get(RANGES_CONF, None) or conf.get("spark.sql.shuffle.partitions"))


def over(keys: Sequence[str]) -> Window:
    """``Window.partitionBy(*keys)``, or an unpartitioned window when there are no keys."""
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition matching columns pairwise, with null equal to null."""
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in pairs])


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    name: str = "rn",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its key in ``order_by`` order.

    Null keys form their own group. With no keys the position is global.
    """
    keys = list(keys)
    order_by = list(order_by)
    n = range_partitions(df, ranges)
    sort_cols = keys + order_by
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
    )
    work_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    if not keys:
        # One row per range partition: its size is bounded by the partition count.
        counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        offsets = counts.select(
            F.col("_pid").alias("_o_pid"),
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_off"),
        )
        out = ranged.join(F.broadcast(offsets), ranged["_pid"] == offsets["_o_pid"])
        return out.withColumn(name, F.col("_local") + F.col("_off")).drop("_pid", "_local", "_o_pid", "_off")

    # One row per (partition, key) segment: at most (keys + partitions) rows.
    seg = ranged.groupBy("_pid", *keys).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = over(keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    seg = seg.select(
        F.col("_pid").alias("_s_pid"),
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        "_first",
        "_off",
    )
    cond = (ranged["_pid"] == seg["_s_pid"]) & null_safe_on(ranged, seg, [(k, f"_s_{k}") for k in keys])
    out = ranged.join(seg, cond)
    return out.withColumn(name, F.col("_local") - F.col("_first") + F.col("_off")).drop(
        "_pid", "_local", "_s_pid", *[f"_s_{k}" for k in keys], "_first", "_off"
    )


def frame_blocks(
    df: DataFrame,
    rn: str,
    preceding: int,
    following: int,
    size: int | None = None,
) -> DataFrame:
    """Assign rows to blocks of ``size`` positions and copy frame margins.

    Adds ``_blk`` and ``_home``. A row is present in its own block (``_home``)
    and, as a margin copy, in the next block when it is among the last
    ``preceding`` rows, and in the previous block when among the first
    ``following`` rows. A rows frame of (-preceding, +following) evaluated within
    (keys, _blk) is then exact for home rows.
    """
    size = block_rows(df, size)
    if preceding > size or following > size:
        raise ValueError("frame wider than a block")
    blk = F.floor(F.col(rn) / F.lit(size)).cast("long")
    off = F.col(rn) - blk * F.lit(size)
    targets = F.array(
        blk,
        F.when(off >= F.lit(size - preceding), blk + 1) if preceding > 0 else F.lit(None).cast("long"),
        F.when(off < F.lit(following), blk - 1) if following > 0 else F.lit(None).cast("long"),
    )
    return (
        df.withColumn("_own", blk)
        .withColumn("_blk", F.explode(F.filter(targets, lambda x: x.isNotNull())))
        .withColumn("_home", F.col("_blk") == F.col("_own"))
        .drop("_own")
    )


def rows_frame(
    df: DataFrame,
    keys: Sequence[str],
    rn: str,
    preceding: int,
    following: int,
    columns: Callable[[Window], dict[str, Column]],
    size: int | None = None,
) -> DataFrame:
    """Evaluate window expressions that look at most ``preceding`` rows back and ``following`` ahead.

    ``columns(w)`` returns new column name -> expression over the ordered window
    ``w`` (the caller adds a rows frame within those bounds, or uses lag/lead).
    Each (key, block) is one window partition, so a hot key spreads over blocks.
    """
    framed = frame_blocks(df, rn, preceding, following, size)
    w = Window.partitionBy(*keys, "_blk").orderBy(rn)
    exprs = columns(w)
    for name, expr in exprs.items():
        framed = framed.withColumn(name, expr)
    return framed.where("_home").drop("_blk", "_home")


def running_scan(
    df: DataFrame,
    keys: Sequence[str],
    rn: str,
    value: str,
    out: str,
    how: str = "last",
    inclusive: bool = True,
    size: int | None = None,
) -> DataFrame:
    """Running aggregate of ``value`` per key in ``rn`` order, unbounded look-back.

    ``how='last'`` gives the latest non-null value, ``how='max'`` the running
    maximum, ``how='sum'`` the running sum (0 before any value).
    ``inclusive=False`` looks at strictly earlier rows only.
    """
    keys = list(keys)
    size = block_rows(df, size)
    agg = {
        "last": lambda c, w: F.last(c, ignorenulls=True).over(w),
        "max": lambda c, w: F.max(c).over(w),
        "sum": lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)),
    }[how]
    d = df.withColumn("_blk", F.floor(F.col(rn) / F.lit(size)).cast("long"))
    end = 0 if inclusive else -1
    w_local = Window.partitionBy(*keys, "_blk").orderBy(rn).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_loc", agg(F.col(value), w_local))

    # One row per (key, block): its last non-null value, its maximum or its sum.
    if how == "last":
        per_block = d.groupBy(*keys, "_blk").agg(
            F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(rn))).alias("_bv")
        )
    else:
        per_block = d.groupBy(*keys, "_blk").agg((F.max if how == "max" else F.sum)(value).alias("_bv"))
    w_carry = over(keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.col("_blk").alias("_c_blk"),
        agg(F.col("_bv"), w_carry).alias("_carry"),
    )
    cond = (d["_blk"] == carry["_c_blk"])
    if keys:
        cond = cond & null_safe_on(d, carry, [(k, f"_c_{k}") for k in keys])
    j = d.join(carry, cond, "left")
    if how == "last":
        res = F.coalesce(F.col("_loc"), F.col("_carry"))
    elif how == "sum":
        res = F.col("_loc") + F.col("_carry")
    else:
        res = F.greatest(F.col("_loc"), F.col("_carry"))
    return j.withColumn(out, res).drop(
        "_blk", "_loc", "_c_blk", "_carry", *[f"_c_{k}" for k in keys]
    )
