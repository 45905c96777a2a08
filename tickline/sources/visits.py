"""The live visit feed: timestamped rows with a uniform page id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def uniform_page(seed_col: Column, pages: int = 100, seed: int | None = None) -> Column:
    """A page id in 1..pages: random, or replayable from ``seed_col`` when ``seed`` is given."""
    if seed is None:
        return (F.floor(F.rand() * pages) + 1).cast("int")
    return (F.pmod(F.xxhash64(seed_col, F.lit(seed)), F.lit(pages)) + 1).cast("int")


def visit_stream(spark: SparkSession, rows_per_second: int = 100, pages: int = 100, seed: int | None = None) -> DataFrame:
    """A streaming feed of (timestamp, value) rows, value a page id in 1..pages.

    Built on the rate source; with ``seed`` the page of each row is a hash of
    its counter, so a replay from the same offsets yields the same pages.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select("timestamp", uniform_page(F.col("value"), pages, seed).alias("value"))
