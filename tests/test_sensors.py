import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickline.operators.sensors import asof_latest, classify_deviation, moving_average
from tickline.plans import sensors as q
from tests.compare import assert_same

CASES = [
    (q.sensor_readings, q.SENSOR_READINGS_SQL),
    (q.message_quality_report, q.MESSAGE_QUALITY_REPORT_SQL),
    (q.threshold_updates, q.THRESHOLD_UPDATES_SQL),
    (q.current_threshold, q.CURRENT_THRESHOLD_SQL),
    (q.threshold_history, q.THRESHOLD_HISTORY_SQL),
    (q.weather_observations, q.WEATHER_OBSERVATIONS_SQL),
    (q.sensor_moving_average, q.SENSOR_MOVING_AVERAGE_SQL),
    (q.global_moving_average, q.GLOBAL_MOVING_AVERAGE_SQL),
    (q.observation_state_asof, q.OBSERVATION_STATE_ASOF_SQL),
    (q.coherence_verdicts, q.COHERENCE_VERDICTS_SQL),
    (q.alarm_rate_per_site, q.ALARM_RATE_PER_SITE_SQL),
    (q.coherence_alarms_batch, q.COHERENCE_ALARMS_SQL),
    (q.site_climate_hours, q.SITE_CLIMATE_HOURS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_peer_check_matches_sql(spark, sf001):
    # Readings have three decimals, so many means end in a 5 at the seventh; nine digits keep them apart from rounding.
    assert assert_same(q.sensor_peer_check(spark, sf001), sf001, q.SENSOR_PEER_CHECK_SQL, digits=9) > 0


def test_classify_payloads(spark):
    # Payloads made up for the test, one per outcome.
    rows = [
        (1, '{"fields": {"temperature": 280.5}}', "used", 280.5),
        (2, '{"fields": {"temperature": " 281.5 "}}', "used", 281.5),
        (3, '{"fields": {"humidity": 40}}', "no_temperature", None),
        (4, '{"fields": {"temperature": null}}', "bad_temperature", None),
        (5, '{"fields": {"temperature": "abc"}}', "bad_temperature", None),
        (6, '{"fields": {"temperature": ""}}', "bad_temperature", None),
        (7, '{"sensor": "s"}', "no_fields", None),
        (8, '{"fields": {"temperature": 28', "unparsable", None),
        (9, '[1, 2]', "unparsable", None),
        (10, '{"fields": {"temperature": "NaN"}}', "bad_temperature", None),
        (11, '{"fields": {"temperature": {"v": 1}}}', "bad_temperature", None),
        (12, '{"fields": "temperature"}', "no_fields", None),
        (13, '{"fields": {"temperature": 281}}', "used", 281.0),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "seq long, payload string")
    got = {r.seq: (r.reason, r.temperature) for r in q.classify_messages(df).collect()}
    assert got == {r[0]: (r[2], r[3]) for r in rows}


def test_moving_average_window_across_blocks(spark):
    spark.conf.set("tickline.blockRows", "16")
    spark.conf.set("tickline.rangePartitions", "3")
    try:
        vals = [(i, "a", 280.0 + i) for i in range(12)] + [(100 + i, "b", float(i)) for i in range(40)]
        df = spark.createDataFrame(vals, "seq long, site string, t double")
        got = {r.seq: (r.average, list(r.window)) for r in moving_average(df, "t", ["seq"], ["site"], 10).collect()}
        assert got[0] == (280.0, [280.0])
        assert got[1] == (280.5, [280.0, 281.0])
        assert [got[i][0] for i in (9, 10, 11)] == [284.5, 285.5, 286.5]
        for i in range(40):
            w = [float(x) for x in range(max(0, i - 9), i + 1)]
            assert got[100 + i] == (sum(w) / len(w), w)
        glob = moving_average(df, "t", ["seq"], (), 10).count()
        assert glob == 52
    finally:
        spark.conf.unset("tickline.blockRows")
        spark.conf.unset("tickline.rangePartitions")


def test_asof_defaults_ties_and_verdicts(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    ts = lambda s: t0 + dt.timedelta(seconds=s)
    updates = spark.createDataFrame([(1, ts(10), 2.0), (2, ts(20), 5.0)], "seq long, at timestamp, k double")
    probes = spark.createDataFrame(
        [(100, ts(5), 280.0), (101, ts(10), 288.5), (102, ts(15), 288.75), (103, ts(30), None)],
        "poll_id long, polled_at timestamp, tempk double",
    )
    got = asof_latest(probes, updates, "polled_at", "at", "k", ["poll_id"], ["seq"])
    ks = {r.poll_id: r.k for r in got.collect()}
    assert ks == {100: 0.0, 101: 2.0, 102: 2.0, 103: 5.0}
    v = classify_deviation(got.withColumn("avg", F.lit(286.5)), "avg", "tempk", "k")
    flags = {r.poll_id: r.coherent for r in v.collect()}
    assert flags == {100: False, 101: True, 102: False, 103: True}
