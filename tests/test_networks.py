"""Relay loads and the registry, on made-up networks and reports."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.compare import assert_frames_equal, assert_same
from tickline.operators.registry import FIELDS, registry_versions, summaries
from tickline.operators.relays import nodes_behind, relay_loads
from tickline.plans import nodes
from tickline.streaming.registry import RegistryMerge

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def links(rng, n, ticks):
    """Each node's parent per stretch: other nodes, itself, none or an unknown address; some ticks without the node."""
    out = []
    for i in range(n):
        t = rng.randint(1, 6)
        while t <= ticks:
            end = min(ticks, t + rng.randint(0, 9))
            out.append((f"n{i}", rng.choice([None, "elsewhere", *[f"n{k}" for k in range(n)]]), t, end))
            t = end + rng.choice([1, 1, 1, 4])
    return out


@pytest.mark.parametrize("seed", range(4))
def test_relay_loads_equal_a_walk_at_every_tick(spark, seed):
    rng = random.Random(seed)
    rows = links(rng, rng.randint(2, 9), 30)
    want = defaultdict(dict)
    for tick in range(1, 31):
        parent = {node: up for node, up, f, t in rows if f <= tick <= t}
        for node in parent:
            seen, at = {node}, parent[node]
            while at in parent and at not in seen:
                seen.add(at)
                want[at][tick] = want[at].get(tick, 0) + 1
                at = parent[at]
    got = relay_loads(nodes_behind(spark.createDataFrame(rows, "node string, parent string, f long, t long"))).collect()
    assert {r.relay: (r.relay_ticks, r.peak.load, r.peak.tick, r.node_ticks) for r in got} == {
        r: (len(x), max(x.values()), min(t for t in x if x[t] == max(x.values())), sum(x.values())) for r, x in want.items()
    }


def reports(rng, n=4, hours=5):
    out = []
    for i in range(n):
        for minute in sorted(rng.sample(range(60 * hours), 25)):
            if not 60 <= minute < 120:  # an hour without reports
                out.append((f"n{i}", rng.choice([None, "a", "a", "b"]), T0 + dt.timedelta(minutes=minute), f"root{minute // 100}"))
    return out


def test_registry_equals_a_full_recompute_however_reports_arrive(spark, tmp_path):
    rng = random.Random(9)
    rows = reports(rng)
    frame = lambda x: spark.createDataFrame(x, "node string, parent string, received_at timestamp, root string")
    full = lambda x: summaries(frame(x)).select("node", *FIELDS)
    by_time = sorted(rows, key=lambda r: r[2])
    for name, batches in {
        "ordered": [by_time[k : k + 20] for k in range(0, len(by_time), 20)],
        "mixed": [rng.sample(rows, 30) for _ in range(3)] + [rows],
    }.items():
        job, taken = RegistryMerge(str(tmp_path / name), buckets=4), set()
        job._anew = job._anew if name == "mixed" else None  # newer reports read no history
        for n, batch in enumerate(batches):
            job.step(frame(batch + batch[:3]), n)
            taken |= set(batch)
            assert_frames_equal(job.current(spark), full(list(taken)))


def test_every_version_equals_a_full_recompute(spark):
    rows = reports(random.Random(3))
    frame = lambda x: spark.createDataFrame(x, "node string, parent string, received_at timestamp, root string")
    got = registry_versions(frame(rows)).cache()
    hours = sorted({r[2].replace(minute=0) for r in rows})
    assert got.select("batch_hour").distinct().count() == len(hours) == 4
    for hour in hours:
        upto = [r for r in rows if r[2] < hour + dt.timedelta(hours=1)]
        assert_frames_equal(got.where(got.batch_hour == hour).drop("batch_hour"), summaries(frame(upto)).select("node", *FIELDS))


def test_network_queries_equal_sql(spark, sf01, sf001):
    assert assert_same(nodes.relay_load(spark, sf01), sf01, nodes.RELAY_LOAD_SQL) > 5
    assert assert_same(nodes.node_registry_versions(spark, sf001), sf001, nodes.NODE_REGISTRY_VERSIONS_SQL) > 50
