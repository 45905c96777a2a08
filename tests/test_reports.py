"""Page flow, audience, outage causes, incidents, thresholds, forecasts and filled series: against SQL and on made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same
from tickline.operators.audience import audience
from tickline.operators.flow import page_moves
from tickline.operators.forecast import forecast_hours
from tickline.operators.gaps import fill_gaps
from tickline.operators.incidents import merge_runs
from tickline.operators.liveness import TickGrid
from tickline.operators.outages import outage_sources
from tickline.operators.thresholds import alarms_by_threshold
from tickline.plans import nodes, sensors, series, traffic

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
after = lambda **by: T0 + dt.timedelta(**by)

CASES = [
    (traffic.page_flow, traffic.PAGE_FLOW_SQL),
    (traffic.audience_report, traffic.AUDIENCE_REPORT_SQL),
    (nodes.outage_causes, nodes.OUTAGE_CAUSES_SQL),
    (sensors.coherence_incidents, sensors.COHERENCE_INCIDENTS_SQL),
    (sensors.threshold_what_if, sensors.THRESHOLD_WHAT_IF_SQL),
    (series.series_filled, series.SERIES_FILLED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert assert_same(fn(spark, sf001), sf001, sql) > 0


def test_page_moves_equal_a_plain_loop_over_any_blocks(spark):
    rng = random.Random(8)
    rows = []
    for user in (1, 2, 3):
        at = T0
        for _ in range(80):
            rows.append((user, at, rng.choice([None, 5, 5, 7, 101])))
            at += dt.timedelta(seconds=rng.choice([0, 10, 1800, 1801]))
    moves, last = Counter(), {}
    for user in (1, 2, 3):
        steps, before = [], None
        for at, page in sorted(((at, page) for u, at, page in rows if u == user), key=lambda r: (r[0], r[1] or 0)):
            if before is not None and (at - before).total_seconds() > 1800:
                moves.update(zip(steps, steps[1:] + [None]))
                steps = []
            before = at
            if page is not None and steps[-1:] != [page]:
                steps.append(page)
        moves.update(zip(steps, steps[1:] + [None]))
    total = Counter()
    for (page, _), n in moves.items():
        total[page] += n
    log = spark.createDataFrame(rows, "user_id long, accessed_at timestamp, page_id int").repartition(4)
    for size in (3, 1000):
        found = page_moves(log, "user_id", "accessed_at", "page_id", 1800, size).collect()
        assert {(r.page_id, r.next_page): (r.moves, r.share) for r in found} == {k: (n, n / total[k[0]]) for k, n in moves.items()}


def test_audience_of_odd_rows(spark):
    rows = [(1, None, T0, 500, None), (1, 7, T0, 200, 5), (1, 7, T0, 200, 5), (2, 7, after(hours=1), 404, None)]
    log = spark.createDataFrame(rows, "user_id long, page_id int, accessed_at timestamp, status int, bytes_sent long")
    found = {(r.period, r.period_start.hour, r.page_id): (r.accesses, r.visitors, r.bytes_sent, r.errors) for r in audience(log).collect()}
    assert found == {
        ("hour", 0, None): (3, 1, 10, 1), ("hour", 0, 7): (2, 1, 10, 0), ("hour", 1, None): (1, 1, 0, 1), ("hour", 1, 7): (1, 1, 0, 1),
        ("day", 0, None): (4, 2, 10, 2), ("day", 0, 7): (3, 2, 10, 1),
    }
    assert audience(log.limit(0)).count() == 0


def test_outages_are_traced_to_the_last_silent_relay(spark):
    """Random networks with loops, null parents and unknown parents, against a walk for every outage."""
    rng = random.Random(3)
    grid = TickGrid(origin_us=0, ticks=40)
    rows, spans = [], defaultdict(list)
    for n in "abcdefgh":
        starts = sorted(rng.sample(range(1, 41), 6))
        for b, e in zip(starts, [s - 1 for s in starts[1:]] + [40]):
            parent = rng.choice([None, "root", "unknown", *"abcdefgh"])
            rows.append((n, "root", parent, b, e))
            spans[n].append((b, e, parent))
    want = {}
    for n, _, parent, b, e in rows:
        k, chain = b + 3, [n]
        if e < k:
            continue
        while True:
            ahead = [p for f, t, p in spans.get(parent, []) if f + 2 <= k <= t]
            if not ahead:
                want[n, k] = (chain[-1], len(chain) - 1)
                break
            if parent in chain:
                want[n, k] = (None, None)
                break
            chain.append(parent)
            parent = ahead[0]
    iv = spark.createDataFrame(rows, "node string, root string, parent string, b long, e long")
    assert {(r.node, r.down_from): (r.cause, r.hops) for r in outage_sources(iv, grid).collect()} == want
    assert {h for _, h in want.values()} >= {None, 0, 1, 2}
    assert outage_sources(iv.limit(0), grid).count() == 0


def test_incidents_over_blocks(spark):
    flags = {"a": "bbgbgg", "b": "gg", "c": "bbbb"}
    rows = [(s, i, after(minutes=i // 2), float(i), f == "b") for s, run in flags.items() for i, f in enumerate(run)]
    df = spark.createDataFrame(rows, "site string, poll_id long, polled_at timestamp, difference double, bad boolean")
    for size in (2, 1000):
        found = merge_runs(df, ["site"], "polled_at", "poll_id", "bad", size).collect()
        ends = lambda r: r.ended_at and int((r.ended_at - T0.replace(tzinfo=r.ended_at.tzinfo)).total_seconds() // 60)
        assert {(r.site, r.first.id, r.last.id): (ends(r), r.alarms, r.peak_difference) for r in found} == {
            ("a", 0, 1): (1, 2, 1.0), ("a", 3, 3): (2, 1, 3.0), ("c", 0, 3): (None, 4, 3.0)
        }


def test_alarms_by_threshold_count_strictly_larger_differences(spark):
    rows = [("a", 1, -1e-9), ("a", 2, 2.5), ("a", 3, 9.0), ("b", 4, 1.0)]
    found = alarms_by_threshold(spark.createDataFrame(rows, "site string, poll_id long, difference double"), spark.createDataFrame([(0.0,), (2.0,), (5.0,)], "k double"))
    assert {(r.site, r.k): (r.observations, r.alarms) for r in found.collect()} == {
        ("a", 0.0): (3, 2), ("a", 2.0): (3, 2), ("a", 5.0): (3, 1), ("b", 0.0): (1, 1), ("b", 2.0): (1, 0), ("b", 5.0): (1, 0)
    }


def test_forecast_follows_the_day_and_learns_only_from_before(spark):
    rng = random.Random(2)
    rows = []
    for site in range(20):
        for h in range(42):
            for _ in range(6):
                at = after(hours=h, seconds=rng.randrange(3600))
                wave = 4 * math.cos((at - T0).total_seconds() / 86400 * 2 * math.pi - site / 20)
                rows.append((f"s{site}", at, 275.0 + site + wave + rng.gauss(0, 1)))
    rows += [("new", after(hours=41), 280.0), ("old", T0, 290.0)]
    cols = "site string, at timestamp, t double"
    first = forecast_hours(spark.createDataFrame(rows, cols), "site", "at", "t").collect()
    cut = after(hours=30)
    mean = {s: [t for site, at, t in rows if site == s and at < cut] for s in {r[0] for r in rows}}
    both = [r for r in first if r.measured is not None and r.site.startswith("s")]
    assert len(both) == 240
    assert sum(abs(r.forecast - r.measured) for r in both) < sum(abs(sum(mean[r.site]) / len(mean[r.site]) - r.measured) for r in both) / 3
    assert Counter(r.site for r in first)["new"] == 12 and Counter(r.site for r in first)["old"] == 24
    assert all(math.isfinite(r.forecast) for r in first)
    changed = [(s, at, t + 50 if at >= cut else t) for s, at, t in rows]
    past = lambda found: {(r.site, r.hour): r.forecast for r in found if r.hour.timestamp() < after(hours=42).timestamp()}
    again = forecast_hours(spark.createDataFrame(changed, cols), "site", "at", "t").collect()
    assert past(again) == pytest.approx(past(first), abs=1e-9)
    assert forecast_hours(spark.createDataFrame([], cols), "site", "at", "t").count() == 0


def test_gaps_are_filled_across_blocks_and_pieces(spark):
    rows = [(1, 3, 1.0), (1, 4, 2.0), (1, 14, 7.0), (1, 15, 0.1), (2, -5, 4.0), (3, 0, 0.3), (3, 7, 0.3)]
    df = spark.createDataFrame(rows, "series_id long, pos long, value double")
    for size, piece in ((1, 3), (1000, 1 << 16)):
        found = {(r.series_id, r.pos): (r.value, r.filled) for r in fill_gaps(df, ["series_id"], "pos", "value", size, piece).collect()}
        assert len(found) == 13 + 1 + 8
        assert all(found[s, p] == (v, False) for s, p, v in rows)
        assert [found[1, p] for p in range(5, 14)] == [(2.0 + i / 2, True) for i in range(1, 10)]
        assert all(found[3, p] == (0.3, True) for p in range(1, 7))
