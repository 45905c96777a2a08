import random
import re

import numpy as np
import pytest

from tests.llm.conftest import make
from tickline.llm import ngram_join
from tickline.llm.components import components
from tickline.llm.ngram_join import link_documents


def brute(rows, length, percent):
    sets = {}
    for d, t in rows:
        w = ["".join(c.lower() if "A" <= c <= "Z" else c for c in x) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[d] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    part = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((part[a], part[b]))
                part = {d: low if p == high else p for d, p in part.items()}
    return {d: (len(sets[d]), part[d]) for d in sets}


def edited(rng, n_docs, sizes):
    """Families of texts that differ from each other by a few words, around the limit of being linked."""
    word = lambda: "w" + str(rng.randrange(3000))
    out = []
    while len(out) < n_docs:
        base = [word() for _ in range(rng.choice(sizes))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 2)] = [word()]
            out.append(" ".join(copy))
    rng.shuffle(out)
    return list(enumerate(out))


def test_equals_brute_force(spark, corpus):
    rng = random.Random(8)
    small = edited(rng, 400, [2, 5, 9, 14, 22, 30, 47, 80, 200, 500])
    for rows, length, percent in ((small, 3, 90), (small, 5, 80), (corpus, 3, 90)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(make(spark, rows), length, percent).collect()}
        want = brute(rows, length, percent)
        assert got == want
        assert len(set(c for _, c in want.values())) < len(rows)


def test_large_cluster_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr("tickline.llm.ngram_join.BLOCK", 16)
    rows = edited(random.Random(9), 150, [60])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(make(spark, rows)).collect()}
    assert got == brute(rows, 3, 90)


@pytest.mark.parametrize("chain", [0, 30])
def test_large_group_of_near_copies_meets_one_block(spark, monkeypatch, chain):
    """Near copies of one made-up text, and a chain of texts that leads away from it, a word more at each step."""
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    rng, base = random.Random(14), [f"w{k}" for k in range(120)]
    rows = []
    for k in range(120):
        copy, steps = list(base), max(1, k - 119 + chain)
        for step in range(steps):
            copy[2 * step if steps > 1 else rng.randrange(120)] = f"x{step if steps > 1 else k}"
        rows.append((k, " ".join(copy)))
    rng.shuffle(rows)
    met, in_blocks = [], ngram_join.in_blocks
    monkeypatch.setattr(ngram_join, "in_blocks", lambda *a: met.append(in_blocks(*a)) or met[-1])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(make(spark, rows)).collect()}
    assert got == brute(rows, 3, 90)
    if not chain:  # comparing all pairs of blocks takes 15 times as many rows as there are
        assert sum(m.count() for m in met) < 2 * 3 * len(rows)


def test_repeated_missing_and_no_rows(spark):
    got = sorted(map(str, link_documents(make(spark, [(4, "a b c d"), (4, "a b c d"), (2, "A b  c d"), (None, "a b c d"), (9, None)])).collect()))
    assert got == sorted(f"Row(doc_id={d}, n_shingles={n}, component_id={c})" for d, n, c in ((4, 2, 2), (4, 2, 2), (2, 2, 2), (None, 2, None), (9, 0, 9)))
    assert link_documents(make(spark, [])).count() == 0


def test_components_of_chains(spark):
    chain = np.random.default_rng(1).permutation(300)
    edges = spark.createDataFrame([(int(a), int(b)) for a, b in zip(chain, chain[1:]) if (a + b) % 50] + [(1000, 1001), (2000, 2000)], "a long, b long")
    part = {}
    for a, b in [tuple(r) for r in edges.collect()]:
        old, new = part.get(b, b), part.get(a, a)
        part |= {a: new, b: new}
        part = {k: min(old, new) if v in (old, new) else v for k, v in part.items()}
    got = {r.node: r.component for r in components(edges).collect()}
    del part[2000]  # a node without a neighbour is in no component
    assert got == part
