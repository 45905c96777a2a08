import re
from collections import defaultdict

from tests.llm.conftest import make
from tickline.llm.mixing import mix_sources, mixed_documents, schedule, source_targets


def shares(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Shares by weight, with what a full source can't take dealt again until nothing is above its bound."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, got = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return got | {s: level * weight[s] for s in open_}
        for s in full:
            got[s] = most * sizes[s]
            left -= got[s]
        open_ -= full
    return got


def test_targets_and_taken_words(spark, corpus):
    rows = [(d, t, "en", [None, "b", "a", "é", "c"][k % 5] if k % 3 else "a") for k, (d, t) in enumerate(corpus)]
    rows += [rows[5], rows[5], (None, "no id here", "en", None), (900, " ", "en", "empty")]
    sizes = defaultdict(int)
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    for _, t, _, s in rows:
        sizes[s] += count(t)
    want = shares(sizes)
    got = mix_sources(make(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.size) for r in got) == sorted((d or 0, count(t)) for d, t, *_ in rows)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for s, target in want.items():
        assert abs(taken[s] - target) <= 0.5, (s, taken[s], target)
    again = mix_sources(make(spark, rows[::-1])).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_schedule_keeps_shares_at_every_prefix(spark):
    sizes = spark.createDataFrame([("a", 60000), ("b", 50000), ("c", 90000)], "source string, source_size long")
    targets = source_targets(sizes, (5, 2, 1), 1.0, 2.0)
    share = {r.source_no: r.high - r.low for r in targets.collect()}
    seen = defaultdict(int)
    for n, r in enumerate(schedule(targets, 64).orderBy("slot").collect(), 1):
        assert r["rank"] == seen[r.source_no]
        seen[r.source_no] += 1
        assert all(abs(seen[s] - n * p) < 6 for s, p in share.items())


def test_documents_without_an_id_stay(spark):
    rows = [(k if k < 6 else None, f"w{k} " * (100 + k)) for k in range(12)]
    got = mixed_documents(make(spark, rows)).collect()
    assert sorted(r.text for r in got) == sorted(t for _, t in rows)
    assert abs(sum(r.taken for r in got) - 1.5 * sum(100 + k for k in range(12))) <= 4 * 64


def test_no_rows(spark):
    assert mix_sources(make(spark, [])).count() == 0
    assert [r.taken for r in mix_sources(make(spark, [(1, None), (2, "")])).collect()] == [0, 0]


def test_tiny_sources_meet_their_targets(spark):
    """Made-up sources of 1 to 70 words beside a large one."""
    rows = [(k, "w " * n, "en", f"s{k}") for k, n in enumerate([1, 5, 20, 30, 63, 64, 65, 70, 5000])]
    got = mix_sources(make(spark, rows)).collect()
    assert all(abs(r.taken - r.target) <= 0.5 and r.taken <= 2 * r.size for r in got) and len(got) == 9
