"""Property tests on small generated inputs: results do not depend on partition
counts or block sizes, window totals plus pending values equal the input total,
moving averages equal a brute force, and smoothing never widens a series."""

from contextlib import contextmanager

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickline.operators.count_windows import count_window_sum, pending_tail
from tickline.operators.ordering import BLOCK_ROWS_CONF, RANGES_CONF
from tickline.operators.sensors import moving_average
from tickline.operators.smoothing import smooth, spread

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keyed_values = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-(2**31), 2**31 - 1)),
    min_size=0,
    max_size=60,
)


@contextmanager
def conf(spark, **values):
    names = {"ranges": RANGES_CONF, "block": BLOCK_ROWS_CONF}
    for k, v in values.items():
        spark.conf.set(names[k], str(v))
    try:
        yield
    finally:
        for k in values:
            spark.conf.unset(names[k])


@SLOW
@given(rows=keyed_values, ranges=st.integers(1, 5))
def test_windows_plus_pending_equal_input(spark, rows, ranges):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "key string, pos long, value long")
    with conf(spark, ranges=ranges):
        sums = count_window_sum(df, "value", ["pos"], ["key"], 10).toPandas()
        tail = pending_tail(df, "value", ["pos"], ["key"], 10).toPandas()
    for key in ("a", "b", None):
        vals = [v for k, v in rows if k == key]
        got_sums = sums[sums["key"].isna()] if key is None else sums[sums["key"] == key]
        got_tail = tail[tail["key"].isna()] if key is None else tail[tail["key"] == key]
        assert len(got_sums) == len(vals) // 10
        assert int(got_sums["total"].sum()) + int(got_tail["partial"].sum()) == sum(vals)
        assert int(got_tail["pending"].sum()) == len(vals) % 10


@SLOW
@given(
    rows=st.lists(st.tuples(st.sampled_from(["s1", "s2"]), st.floats(-50, 50)), min_size=1, max_size=50),
    block=st.integers(10, 16),
    ranges=st.integers(1, 4),
)
def test_moving_average_matches_brute_force_for_any_blocks(spark, rows, block, ranges):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "site string, seq long, t double")
    with conf(spark, ranges=ranges, block=block):
        got = moving_average(df, "t", ["seq"], ["site"], 10).toPandas().set_index("seq")
    pdf = pd.DataFrame(rows, columns=["site", "t"])
    want = pdf.groupby("site")["t"].transform(lambda s: s.rolling(10, min_periods=1).mean())
    for seq, avg in want.items():
        assert abs(got.loc[seq, "average"] - avg) < 1e-9
        assert len(got.loc[seq, "window"]) == min(10, int((pdf.loc[:seq, "site"] == pdf.loc[seq, "site"]).sum()))


@SLOW
@given(
    series=st.lists(st.lists(st.floats(-100, 100), min_size=1, max_size=30), min_size=1, max_size=3),
    passes=st.integers(1, 40),
)
def test_smoothing_never_widens_the_spread(spark, series, passes):
    data = [(sid, pos, v) for sid, vals in enumerate(series) for pos, v in enumerate(vals)]
    df = spark.createDataFrame(data, "series_id long, pos long, value double")
    before = {r.series_id: r.spread for r in spread(df, ["series_id"], "value").collect()}
    after = {r.series_id: r.spread for r in spread(smooth(df, ["series_id"], "pos", "value", passes), ["series_id"], "value").collect()}
    assert set(after) == set(before)
    for sid, s in after.items():
        assert s <= before[sid] + 1e-9
