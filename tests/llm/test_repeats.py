import random
import tracemalloc

import numpy as np

from tests.llm.conftest import make
from tickline.llm import repeats
from tickline.llm.repeats import BLOCK, LENGTH, SPREAD, WIDTH, lay_out, order_columns, remove_repeats


def brute(rows):
    first = {}
    texts = [(d, (t or "").encode()) for d, t in rows]
    for d, b in texts:
        for i in range(len(b) - LENGTH + 1):
            s = b[i : i + LENGTH]
            first[s] = min(d, first.get(s, d))
    out = []
    for d, b in texts:
        gone = bytearray(len(b))
        for i in range(len(b) - LENGTH + 1):
            if first[b[i : i + LENGTH]] < d:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((d, len(b), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept))
    return sorted(out)


def passages(n=150):
    """Texts put together from a few passages cut at random places, some repetitive."""
    rng = random.Random(12)
    source = ["".join(rng.choice("abcdé ") for _ in range(400)) for _ in range(4)] + ["ab" * 200, "x" * 300]
    out = []
    for k in range(n):
        parts = []
        for _ in range(rng.randint(1, 4)):
            s = rng.choice(source)
            a = rng.randrange(len(s))
            parts += [s[a : a + rng.randint(30, 120)], "".join(rng.choice("efgh") for _ in range(rng.randint(0, 60)))]
        out.append((k, "".join(parts)))
    rng.shuffle(out)
    return out


def test_equals_brute_force(spark, corpus, monkeypatch):
    for rows in (passages(), corpus):
        got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(make(spark, rows)).collect())
        assert got == brute(rows)


def test_hot_anchor_is_dealt_out_by_strings(spark, monkeypatch):
    """A third of all texts hold one string of 20 bytes, in surroundings that few of them share; nothing is broadcast."""
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    common, around = "0123456789zyxwvutsrq", [(noise(40), noise(40)) for _ in range(12)]
    rows = [(k, noise(rng.randint(0, 90))) for k in range(400)]
    for k in range(0, 400, 3):
        left, right = rng.choice(around) if k % 2 else (noise(40), noise(40))
        rows[k] = (k, rows[k][1] + left[rng.randint(0, 30) :] + common + right[: rng.randint(10, 40)] + noise(20))
    rng.shuffle(rows)
    for name, value in (("HOT", 20), ("BLOCK", 16), ("checked_broadcast", lambda rows, **_: rows)):
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr("tickline.llm.repeats.chunks", lambda starts: ((k, k + 1) for k in range(len(starts) - 1)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(make(spark, rows)).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute(rows) and sum(r[2] > 0 for r in got) > 20


def test_repeated_missing_and_no_rows(spark):
    text = "".join(random.Random(1).choice("abcdefgh") for _ in range(90))
    got = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeats(make(spark, [(3, text), (3, text), (4, text[20:]), (None, text), (5, None)])).collect())
    assert got == [(3, 0), (3, 0), (4, 70), (5, 0), (99, 90)]
    assert remove_repeats(make(spark, [])).count() == 0
    assert repeats.SPREAD + repeats.GRAM == LENGTH


def test_a_block_is_compared_in_little_memory():
    """A full block of stretches takes less than ten times its bytes, so that several tasks fit an executor."""
    rng = np.random.default_rng(3)
    first = rng.integers(0, SPREAD + 1, BLOCK)
    last = rng.integers(first, SPREAD + 1)
    starts = np.concatenate([[0], np.cumsum(last - first + LENGTH)])
    data = rng.integers(97, 123, starts[-1]).astype(np.uint8)
    tracemalloc.start()
    try:
        symbols = lay_out(data, starts, first)
        order_columns(symbols, np.arange(BLOCK), first, last)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 10 * len(data)
    for k in range(0, BLOCK, BLOCK // 50):
        row = bytes(first[k]) + data[starts[k] : starts[k + 1]].tobytes()
        assert symbols[k].tobytes() == row.ljust(WIDTH, b"\0")
