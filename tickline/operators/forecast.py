"""Forecasting hourly means that follow a daily cycle.

Each key gets a level and one wave of 24 hours, fitted by least squares. Everything comes from a table with one row
per key and hour, whatever the number of readings. A key with few hours leans on the wave that all keys share.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.runtime import work_root

DAY_SECONDS = 86400
SHARED_WEIGHT = 24.0


def _wave(hour):
    """The day's wave at the middle of an hour: its cosine and sine."""
    angle = (F.unix_seconds(hour) + 1800) * F.lit(2 * math.pi / DAY_SECONDS)
    return F.cos(angle), F.sin(angle)


def _solve(a, b, d, p, q):
    """The solution of the symmetric system [[a, b], [b, d]] x = [p, q]."""
    det = a * d - b * b
    return (d * p - b * q) / det, (a * q - b * p) / det


def fit_daily_wave(hourly: DataFrame, key: str, groups: list[str]) -> DataFrame:
    """Per group and key, the coefficients ``level``, ``wc`` and ``ws`` of its hourly means (columns ``hour``, ``n``, ``mean``).

    The shared wave is fitted within keys, so that warm and cold ones don't bend it. It counts as much as
    ``SHARED_WEIGHT`` readings do in a key's own fit. The added weights also keep both fits solvable with one reading.
    """
    c, s = _wave(F.col("hour"))
    total = lambda x: F.sum(F.col("n") * x)
    t = F.col("mean")
    own = hourly.withColumn("c", c).withColumn("s", s).groupBy(*groups, key).agg(
        F.sum("n").alias("n"), *[(total(F.col(x)) / F.sum("n")).alias(f"m{x}") for x in ("c", "s", "mean")],
        total(F.col("c") * F.col("c")).alias("cc"), total(F.col("c") * F.col("s")).alias("cs"), total(F.col("s") * F.col("s")).alias("ss"),
        total(F.col("c") * t).alias("ct"), total(F.col("s") * t).alias("st"),
    )
    means = {"c": "mc", "s": "ms", "t": "mmean"}
    own = own.withColumns({x: F.col(x) - F.col("n") * F.col(means[x[0]]) * F.col(means[x[1]]) for x in ("cc", "cs", "ss", "ct", "st")})
    sums = own.groupBy(*groups).agg(*[F.sum(x).alias(x) for x in ("cc", "cs", "ss", "ct", "st")])
    shared_c, shared_s = _solve(F.col("cc") + 1, F.col("cs"), F.col("ss") + 1, F.col("ct"), F.col("st"))
    shared = sums.select(*groups, shared_c.alias("gc"), shared_s.alias("gs"))
    w = SHARED_WEIGHT / 2  # a full day's cosines and sines have a mean square of one half
    wc, ws = _solve(F.col("cc") + w, F.col("cs"), F.col("ss") + w, F.col("ct") + w * F.col("gc"), F.col("st") + w * F.col("gs"))
    fitted = own.join(F.broadcast(shared), groups).withColumn("wc", wc).withColumn("ws", ws)  # one row for each group
    return fitted.select(*groups, key, "wc", "ws", (F.col("mmean") - F.col("wc") * F.col("mc") - F.col("ws") * F.col("ms")).alias("level"))


def forecast_hours(readings: DataFrame, key: str, ts: str, value: str, hours: int = 12) -> DataFrame:
    """Forecasts of the ``hours`` after the latest hour with a reading, and of the last ``hours`` up to it, with what was measured.

    The past period is forecast from the readings before it alone. A key has rows in a period if it has a reading to learn from.
    """
    work_root(readings.sparkSession)
    # One row per key and hour, read several times below.
    hourly = readings.groupBy(key, F.date_trunc("hour", ts).alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean")).checkpoint()
    back = lambda k: F.col("latest") + F.make_dt_interval(hours=F.lit(k))
    # One row for each of the two periods: a forecast begins at its first hour and learns from all hours before it.
    periods = hourly.agg(F.max("hour").alias("latest")).where("latest IS NOT NULL").select(F.explode(F.array(back(1 - hours), back(1))).alias("begins"))
    learned = hourly.join(F.broadcast(periods), F.col("hour") < F.col("begins"))
    model = fit_daily_wave(learned, key, ["begins"])
    ahead = model.select("*", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("k")).withColumn("hour", F.col("begins") + F.make_dt_interval(hours=F.col("k")))
    c, s = _wave(F.col("hour"))
    found = ahead.select(key, "hour", (F.col("level") + F.col("wc") * c + F.col("ws") * s).alias("forecast"))
    return found.join(hourly.select(key, "hour", F.col("mean").alias("measured")), [key, "hour"], "left")
