"""Landing parts of a feed as files, as a stream finds them."""

import glob
import os
import shutil

from pyspark.sql import functions as F


def land(df, source_dir, name, idx, staging):
    """Write ``df`` as one Parquet file ``<name>-<idx>.parquet`` in ``source_dir``."""
    out = os.path.join(staging, f"{name}-{idx}")
    df.coalesce(1).write.mode("overwrite").parquet(out)
    part = glob.glob(os.path.join(out, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(source_dir, f"{name}-{idx:03d}.parquet"))


def split_by(df, col, parts):
    """Split ``df`` into ``parts`` pieces at quantiles of ``col`` (rows in order across pieces)."""
    us = df.select(F.unix_micros(col).alias("u"))
    cuts = us.approxQuantile("u", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    pieces = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros(col) > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (F.unix_micros(col) <= F.lit(int(hi)))
        pieces.append(df.where(cond))
    return pieces
