"""Numeric series: validation, neighbour-mean smoothing and flatness checks.

A round is 1000 passes of the neighbour mean; a series is flat when its
spread (max - min) is below 0.001. Gaps in pos are skipped: neighbours are
the adjacent clean points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import smoothing as sm
from tickline.operators.gaps import fill_gaps
from tickline.runtime import new_run_dir, prepare
from tickline.sources import load_series_points, read_table
from tickline.sources.loaders import mark_series_points, write_loaded
from tickline.streaming.runner import read_sink

PASSES = 1000
MAX_ROUNDS = 10
TOLERANCE = 0.001
KEYS = ["series_id"]


def series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "series_points")


def series_points_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (series_id, pos) with a finite value."""
    clean, _ = load_series_points(series_points(spark, tables_dir))
    return clean


def write_series_points(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes clean points and dropped ones as two tables in one pass; returns the clean ones."""
    points = series_points(spark, tables_dir)
    loaded = write_loaded(mark_series_points(points), folder or new_run_dir(spark, "series_points"))
    return read_sink(spark, loaded.clean, points.schema).select("series_id", "pos", "value")


def series_points_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and non-finite points, with the reason."""
    _, quarantine = load_series_points(series_points(spark, tables_dir))
    return quarantine


def series_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series with a value at every position from its first to its last clean point; gaps lie on straight lines."""
    return fill_gaps(series_points_clean(spark, tables_dir), KEYS, "pos", "value")


def series_neighbor_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean point replaced by the mean of itself and its neighbours."""
    return sm.neighbor_mean(series_points_clean(spark, tables_dir), KEYS, "pos", "value").select("series_id", "pos", "value")


def series_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean point after 1000 neighbour-mean passes."""
    return sm.smooth(series_points_clean(spark, tables_dir), KEYS, "pos", "value", PASSES)


def series_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: point count, range and flatness of the clean values."""
    return sm.spread(series_points_clean(spark, tables_dir), KEYS, "value", TOLERANCE)


def smoothing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: range and flatness after one round of 1000 passes."""
    return sm.spread(series_smoothing(spark, tables_dir), KEYS, "value", TOLERANCE)


def _round_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: its raw spread, the range after each round (``ran``, in order) and the ``rounds`` needed until flat."""
    clean = series_points_clean(spark, tables_dir)
    raw = sm.spread(clean, KEYS, "value", TOLERANCE).select(*KEYS, F.col("spread").alias("raw_spread"), F.col("is_flat").alias("starts_flat"))
    width = F.col("max_value") - F.col("min_value")
    moving = clean.join(raw.where(~F.col("starts_flat")), KEYS, "left_semi")  # series that start flat need no round
    after = F.struct("round", "min_value", "max_value", width.alias("spread"), (width < F.lit(TOLERANCE)).alias("is_flat"))
    ran = sm.round_ranges(moving, KEYS, "pos", "value", PASSES, MAX_ROUNDS).groupBy(*KEYS).agg(F.sort_array(F.collect_list(after)).alias("ran"))
    first_flat = F.array_min(F.transform(F.filter("ran", lambda r: r["is_flat"]), lambda r: r["round"]))
    rounds = F.when(F.col("starts_flat"), F.lit(0)).otherwise(F.coalesce(first_flat, F.lit(MAX_ROUNDS)))
    return raw.join(ran, KEYS, "left").withColumn("rounds", rounds)


def round_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and round run: range after each round, until flat or ten rounds."""
    return _round_table(spark, tables_dir).select("series_id", F.inline(F.filter("ran", lambda r: r["round"] <= F.col("rounds"))))


def smooth_until_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: rounds run until flat (at most ten), final spread and flatness."""
    last = F.get("ran", F.col("rounds") - 1)["spread"]
    spread = F.when(F.col("rounds") == 0, F.col("raw_spread")).otherwise(last)
    return _round_table(spark, tables_dir).select(
        "series_id", F.col("rounds").cast("int").alias("rounds"), spread.alias("spread"), (spread < F.lit(TOLERANCE)).alias("is_flat")
    )


# Reference SQL (DuckDB).

_CLEAN = """
WITH c AS (SELECT DISTINCT ON (series_id, pos) * FROM series_points),
clean AS (SELECT series_id, pos, value FROM c WHERE value IS NOT NULL AND isfinite(value))
"""

SERIES_POINTS_CLEAN_SQL = _CLEAN + "SELECT * FROM clean"

SERIES_NEIGHBOR_MEAN_SQL = _CLEAN + """
SELECT series_id, pos, avg(value) OVER (PARTITION BY series_id ORDER BY pos ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS value
FROM clean
"""

SERIES_SPREAD_SQL = _CLEAN + """
SELECT series_id, count(*)::BIGINT AS points, min(value) AS min_value, max(value) AS max_value,
       max(value) - min(value) AS spread, max(value) - min(value) < 0.001 AS is_flat
FROM clean GROUP BY series_id
"""

SERIES_FILLED_SQL = _CLEAN + """,
l AS (SELECT *, lead(pos) OVER w AS p1, lead(value) OVER w AS v1 FROM clean WINDOW w AS (PARTITION BY series_id ORDER BY pos)),
x AS (SELECT *, unnest(range(pos, coalesce(p1, pos + 1))) AS p FROM l)
SELECT series_id, p AS pos, CASE WHEN p = pos THEN value ELSE value + (v1 - value) * (p - pos) / (p1 - pos) END AS value, p > pos AS filled FROM x
"""
