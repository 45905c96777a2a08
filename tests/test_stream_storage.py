"""What streaming jobs remember stays small, and still tells copies from new rows."""

import os

from pyspark.sql import functions as F

from tickline.streaming.carry import GlobalCountWindows
from tickline.streaming.seen import SeenRows

SCHEMA = "partition int, offset bigint, value bigint"


def files(folder) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def test_storage_stays_flat_over_ordered_micro_batches(spark, tmp_path):
    """Made-up records: two partitions with gaps; every batch repeats some of the last one, and one old record."""
    seen = SeenRows(str(tmp_path / "seen"), ["partition", "offset"], "offset", settled=4)
    taken, sizes = [], []
    for n in range(40):
        new = [(p, 30 * n + 3 * k, n) for p in (0, 1) for k in range(10)]
        old = [(p, o, v) for p, o, v in taken[-5:]] + taken[:1]
        got = [tuple(r) for r in seen.take(spark.createDataFrame(new + old + new[:2], SCHEMA).coalesce(1), n).collect()]
        assert sorted(got) == sorted(new), n
        taken += new
        sizes.append(files(tmp_path))
    assert max(sizes[20:]) <= max(sizes[:20]) and sizes[-1] <= 12


def test_recent_rows_may_come_in_any_order(spark, tmp_path):
    seen = SeenRows(str(tmp_path / "seen"), ["offset"], "offset", settled=3)
    for n in range(9):
        got = seen.take(spark.createDataFrame([(0, 100 - n, n), (0, 100 + n, n)], SCHEMA), n)
        assert got.count() == (2 if n else 1)
    # A lane that falls behind all others has its own range.
    lanes = SeenRows(str(tmp_path / "lanes"), ["partition", "offset"], "offset", settled=2)
    for n in range(8):
        lanes.take(spark.createDataFrame([(1, n, 0)], SCHEMA), n)
    assert lanes.take(spark.createDataFrame([(2, 3, 0), (1, 3, 0)], SCHEMA), 8).select("partition").collect() == [(2,)]


def test_replayed_micro_batch_and_restart(spark, tmp_path):
    """Each micro-batch runs twice, each time with a new job, as after a crash."""
    out, carry = str(tmp_path / "out"), str(tmp_path / "carry")
    for n in range(6):
        batch = spark.createDataFrame([(0, 7 * n + k, 1) for k in range(7)], SCHEMA)
        for _ in range(2):
            GlobalCountWindows("value", ["partition", "offset"], 10, out, carry).step(batch, n)
    got = spark.read.parquet(out).agg(F.count("*"), F.sum("total"), F.countDistinct("window_no")).first()
    assert tuple(got) == (4, 40, 4)
