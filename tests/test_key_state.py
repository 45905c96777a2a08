"""The stored table of current values, and alarms for polls that come before their readings."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.landing import land, split_by
from tickline.plans import records, sensors, streams
from tickline.sources import read_table
from tickline.streaming.state import NewestPerKey


@pytest.mark.parametrize("seed", range(3))
def test_any_order_and_split_gives_the_same_table(spark, tmp_path, seed):
    """Made-up records of five keys, each delivered once or more, with a new job for some micro-batches as after a restart."""
    rng = random.Random(seed)
    schema = spark.createDataFrame([], "key string, value int, offset long, deleted boolean").schema
    rows = [(rng.choice("abcde"), o, o, rng.random() < 0.4) for o in range(60)]
    want = {}
    for key, value, _, deleted in rows:
        want[key] = None if deleted else value
    fed = rng.sample(rows, 60) + rng.sample(rows, 20)
    new = lambda: NewestPerKey(str(tmp_path), ["key"], ["offset"], schema, fold=3)
    job, cuts = new(), [0, *sorted(rng.sample(range(1, 80), 9)), 80]
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        job = new() if rng.random() < 0.3 else job
        for _ in range(rng.choice([1, 2])):  # some micro-batches are replayed
            job.step(spark.createDataFrame(fed[a:b], schema), n)
    assert {r.key: r.value for r in job.current(spark).collect()} == {k: v for k, v in want.items() if v is not None}


def test_key_state_equals_sql_after_a_restart(spark, sf001, dirs):
    src, stage, run = dirs
    feed = read_table(spark, sf001, "topic_records")
    later = F.pmod(F.xxhash64("partition", "offset"), F.lit(2)) == 1
    assert streams.topic_key_state(spark, sf001, run_dir=run, source_dir=src).count() == 0
    for n, piece in enumerate([feed.where(later), feed.where(~later), feed.where(later)]):
        land(piece, src, "topic_records", n, stage)
        got = streams.topic_key_state(spark, sf001, run_dir=run, source_dir=src)
    assert assert_same(got, sf001, records.TOPIC_KEY_STATE_SQL) > 500


@pytest.mark.parametrize("polls_first", [True, False])
def test_polls_before_or_after_their_readings(spark, sf001, dirs, one_file_each, polls_first):
    src, stage, run = dirs
    if polls_first:
        land(read_table(spark, sf001, "weather_polls"), src, "weather_polls", 0, stage)
        streams.coherence_alarm_stream_late(spark, sf001, run_dir=run, source_dir=src)
    for n, piece in enumerate(split_by(read_table(spark, sf001, "mqtt_messages"), "received_at", 3)):
        land(piece, src, "mqtt_messages", n, stage)
    if not polls_first:
        streams.coherence_alarm_stream_late(spark, sf001, run_dir=run, source_dir=src)
        land(read_table(spark, sf001, "weather_polls"), src, "weather_polls", 0, stage)
    got = streams.coherence_alarm_stream_late(spark, sf001, run_dir=run, source_dir=src)
    assert assert_same(got, sf001, sensors.LATE_COHERENCE_ALARMS_SQL) > 10
