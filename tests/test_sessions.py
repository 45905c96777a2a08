"""Sessions and related pages, on a made-up access log and against SQL."""

import datetime as dt
import random
from collections import defaultdict

from tests.compare import assert_same
from tickline.operators.overlap import most_alike, shared_members
from tickline.operators.sessions import number_sessions, page_sessions
from tickline.plans import traffic

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
GAP = 1800


def test_sessions_equal_a_plain_loop_over_any_blocks(spark):
    rng = random.Random(4)
    rows = []
    for user in [None, 1, 2, 3]:
        at = T0 + dt.timedelta(hours=rng.randint(0, 3))
        for _ in range(60):
            rows.append((user, at, rng.choice([None, 0, 5, 7, 101])))
            at += dt.timedelta(seconds=rng.choice([0, 10, 1000, GAP, GAP + 1, 40000]))
    want, open_ = {}, {}
    for user, at, page in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        no, last = open_.get(user, (0, None))
        no += last is None or (at - last).total_seconds() > GAP
        open_[user] = (no, at)
        want.setdefault((user, no), []).append((at, page))
    expected = {}
    for key, visits in want.items():
        pages = sorted((at, p) for at, p in visits if p is not None)
        expected[key] = (len(visits), len({p for _, p in pages}), pages[0][1] if pages else None, pages[-1][1] if pages else None)
    log = spark.createDataFrame(rows, "user_id long, accessed_at timestamp, page_id int").repartition(5)
    for size in (3, 7, 1000):
        found = page_sessions(number_sessions(log, ["user_id"], "accessed_at", GAP, size=size), "user_id", "accessed_at", "page_id").collect()
        assert {(r.user_id, r.session_no): (r.accesses, r.pages, r.entry_page, r.exit_page) for r in found} == expected


def test_shared_visitors_equal_sets_and_busy_users_are_split(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 30), rng.randint(1, 12)) for _ in range(150)] + [(p, 99) for p in range(1, 31)] + [(None, 1), (3, None)]
    visitors = defaultdict(set)
    for page, user in rows:
        if page is not None and user is not None:
            visitors[page].add(user)
    shared = {(a, b): len(visitors[a] & visitors[b]) for a in visitors for b in visitors if a != b and visitors[a] & visitors[b]}
    log = spark.createDataFrame(rows, "page int, user int")
    for block in (1, 4, 64):
        assert {(r.item, r.other): r.shared for r in shared_members(log, "page", "user", block).collect()} == {k: n for k, n in shared.items() if k[0] < k[1]}
    alike = lambda a, b: len(visitors[a] & visitors[b]) / len(visitors[a] | visitors[b])
    want = {(a, k + 1, b) for a in visitors for k, b in enumerate(sorted((b for b in visitors if (a, b) in shared), key=lambda b: (-alike(a, b), b))[:5])}
    assert {(r.item, r.rank, r.other) for r in most_alike(log, "page", "user").collect()} == want


def test_log_queries_equal_sql(spark, sf001):
    assert assert_same(traffic.access_sessions(spark, sf001), sf001, traffic.ACCESS_SESSIONS_SQL) > 1000
    assert assert_same(traffic.related_pages(spark, sf001), sf001, traffic.RELATED_PAGES_SQL) > 400
