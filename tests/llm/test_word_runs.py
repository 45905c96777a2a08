import hashlib
import random
from fractions import Fraction

import numpy as np

from tests.llm.conftest import make
from tickline.llm.arrow import mix
from tickline.llm.word_runs import find_runs, recurring, run_report, stretch_runs


def brute(words, least=24, periods=3):
    """Every maximal stretch whose words equal the ones q before, where no smaller q does."""
    out, n = [], len(words)
    for q in range(1, n // periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(least, periods * q) and not any(words[i : i + length - p] == words[i + p : i + length] for p in range(1, q)):
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def invented(rng, most=150):
    """Made-up word lists with periodic stretches."""
    out = []
    while len(out) < rng.randint(10, most):
        block = [f"w{rng.randint(0, rng.choice([1, 2, 5, 50]))}" for _ in range(rng.randint(1, 12))]
        out += (block * rng.randint(1, 8))[: rng.randint(1, 90)]
    return out


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        words, least = [int(w[1:]) for w in invented(rng)], rng.choice([24, 6, 10])
        want = brute(words, least)
        assert stretch_runs(words, least) == want
        parts = recurring(mix(np.array(words) + 5), np.zeros(len(words)), least)
        found = [(a + s, length, q) for a, b in parts.tolist() for s, length, q in stretch_runs(words[a:b], least)]
        assert sorted(found, key=lambda r: (r[0], r[2])) == want


def test_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(invented(rng)) for _ in range(60)] + [None, "", " \n", "one", "Ab ab " * 30, "é\t漢\n" * 5000, "x " * 23, "x " * 24]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "a b " * 20), (3, texts[3])]
    docs = make(spark, rows)
    got = {(r.doc_id, r.collapsed): r for r in find_runs(docs).collect()}
    report = {(r.doc_id, r.collapsed_sha256): r for r in run_report(docs).collect()}
    for doc_id, text in rows:
        words = (text or "").split()
        want = brute(words) if len(words) < 9999 else [(0, 10000, 2)]
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in gone)
        r = got[doc_id, collapsed]
        assert [tuple(x) for x in r.runs] == want
        best = max(want, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        assert (r.strongest and tuple(r.strongest)) == best
        s = report[doc_id, hashlib.sha256(collapsed.encode()).hexdigest()]
        assert s.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in want).encode()).hexdigest()
        assert (s.n_runs, s.exponent_milli) == (len(want), best and 1000 * best[1] // best[2])


def test_no_rows(spark):
    assert run_report(make(spark, [])).count() == 0
