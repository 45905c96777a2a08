import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickline.operators import smoothing as sm
from tickline.plans import series as q
from tests.compare import assert_same

CASES = [
    (q.series_points_clean, q.SERIES_POINTS_CLEAN_SQL),
    (q.series_neighbor_mean, q.SERIES_NEIGHBOR_MEAN_SQL),
    (q.series_spread, q.SERIES_SPREAD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def brute(values, passes):
    x = list(values)
    for _ in range(passes):
        n = len(x)
        y = []
        for i in range(n):
            nb = [x[j] for j in (i - 1, i, i + 1) if 0 <= j < n]
            y.append(sum(nb) / len(nb))
        x = y
    return x


def v_profile(spark):
    return spark.createDataFrame([(1, p, float(v)) for p, v in enumerate([2, 1, 0, 1, 2])], "series_id long, pos long, value double")


def test_fixture_passes(spark):
    df = v_profile(spark)
    one = [r.value for r in sm.smooth(df, ["series_id"], "pos", "value", 1).orderBy("pos").collect()]
    assert np.allclose(one, [1.5, 1, 2 / 3, 1, 1.5])
    two = [r.value for r in sm.smooth(df, ["series_id"], "pos", "value", 2).orderBy("pos").collect()]
    assert np.allclose(two, [5 / 4, 19 / 18, 8 / 9, 19 / 18, 5 / 4])
    assert np.isclose(2 * (two[0] + two[-1]) + 3 * sum(two[1:-1]), 14)


def test_blocks_with_margins_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    series = {}
    for sid, n in enumerate([1, 2, 3, 37, 90]):
        pos = np.sort(rng.choice(1000, size=n, replace=False))
        vals = rng.normal(size=n)
        series[sid] = vals
        rows += [(sid, int(p), float(v)) for p, v in zip(pos, vals)]
    df = spark.createDataFrame(rows, "series_id long, pos long, value double")
    spark.conf.set("tickline.blockRows", "8")
    spark.conf.set("tickline.rangePartitions", "3")
    try:
        for passes in (1, 5):
            got = sm.smooth(df, ["series_id"], "pos", "value", passes).toPandas().sort_values(["series_id", "pos"])
            for sid, vals in series.items():
                mine = got[got.series_id == sid].value.to_numpy()
                assert np.allclose(mine, brute(vals, passes)), (sid, passes)
        rounds = sm.round_ranges(df, ["series_id"], "pos", "value", 2, 3).toPandas()
        for sid, vals in series.items():
            for r in (1, 2, 3):
                want = brute(vals, 2 * r)
                row = rounds[(rounds.series_id == sid) & (rounds["round"] == r)].iloc[0]
                assert np.isclose(row.min_value, min(want)) and np.isclose(row.max_value, max(want))
        one = sm.neighbor_mean(df, ["series_id"], "pos", "value").toPandas().sort_values(["series_id", "pos"])
        for sid, vals in series.items():
            assert np.allclose(one[one.series_id == sid].value.to_numpy(), brute(vals, 1))
    finally:
        spark.conf.unset("tickline.blockRows")
        spark.conf.unset("tickline.rangePartitions")


def test_many_passes_at_once_equal_single_passes():
    rng = np.random.default_rng(3)
    sizes = [1, 2, 3, 50, 99, 100, 101, 102, 130, 700, 2500, 1]
    seg = np.repeat(np.arange(len(sizes)), sizes)
    x = rng.normal(300, 1e4, len(seg))
    same = seg[1:] == seg[:-1]
    left, right = np.append(False, same), np.append(same, False)
    single, done = x, 0
    for passes in (0, 1, 49, 50, 51, 1000):
        for _ in range(passes - done):
            single = (np.where(left, np.roll(single, 1), 0) + single + np.where(right, np.roll(single, -1), 0)) / (1 + left + right)
        done = passes
        assert np.abs(sm.smooth_vector(x, seg, passes) - single).max() < 1e-9
    assert len(sm.smooth_vector(x[:0], seg[:0], 5)) == 0


def test_smoothing_laws_on_table(spark, sf001):
    raw = q.series_spread(spark, sf001).toPandas().set_index("series_id")
    rep = q.smoothing_report(spark, sf001).toPandas().set_index("series_id")
    assert set(raw.index) == set(rep.index)
    rep = rep.loc[raw.index]
    assert (rep.points == raw.points).all()
    assert (rep.spread <= raw.spread + 1e-9).all()
    assert (rep.min_value >= raw.min_value - 1e-9).all() and (rep.max_value <= raw.max_value + 1e-9).all()


def test_rounds_stop_rule(spark, sf001):
    rs = q.round_spreads(spark, sf001).toPandas()
    uf = q.smooth_until_flat(spark, sf001).toPandas().set_index("series_id")
    raw = q.series_spread(spark, sf001).toPandas().set_index("series_id")
    assert set(uf.index) == set(raw.index)
    for sid, g in rs.groupby("series_id"):
        g = g.sort_values("round")
        assert list(g["round"]) == list(range(1, len(g) + 1))
        assert (np.diff(g.spread.to_numpy()) <= 1e-9).all()
        assert uf.loc[sid, "rounds"] == len(g)
        assert np.isclose(uf.loc[sid, "spread"], g.spread.iloc[-1])
        assert not g.is_flat.iloc[:-1].any()
    for sid in uf.index[uf.rounds == 0]:
        assert raw.loc[sid, "is_flat"]
