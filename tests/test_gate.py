import pytest

from tickline.operators.gate import hold_and_release
from tickline.plans import gate as q
from tests.compare import assert_same

CASES = [
    (q.hold_and_release, q.HOLD_AND_RELEASE_SQL),
    (q.gate_backlog, q.GATE_BACKLOG_SQL),
    (q.gate_hold_delays, q.GATE_HOLD_DELAYS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("hold,want", [(3, [1, 2, 5, 5, 5, 6, 7, None]), (1, [1, 2, 4, 4, 5, 6, 8, 8])])
def test_release_rows(spark, hold, want):
    spark.conf.set("tickline.rangePartitions", "3")
    try:
        df = spark.createDataFrame([("D", i) for i in range(1, 9)], "key string, seq long")
        got = hold_and_release(df, ["key"], ["seq"], "seq", 2, hold).orderBy("seq").collect()
        assert [r.released_by for r in got] == want
    finally:
        spark.conf.unset("tickline.rangePartitions")
