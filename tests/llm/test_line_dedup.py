from collections import defaultdict

from tests.llm.conftest import make
from tickline.llm.line_dedup import drop_seen_lines

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def brute(rows):
    first = {}
    for d, t in rows:
        for line in (t or "").split("\n"):
            first[key(line)] = min(d, first.get(key(line), d))
    out = defaultdict(list)
    for d, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == d]
        out[d].append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_equals_brute_force_for_any_number_of_batches(spark, corpus):
    rows = corpus + [(500, "\t Shared LINE of text \r\nshort\nÉtait une fois"), (501, "shared line OF text\nétait une fois\nshort\n"), (502, "twice in here\ntwice in here")]
    want = brute(rows)
    for batches in (1, 3, 6):
        got = drop_seen_lines(make(spark, rows), batches=batches).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.n_lines, r.n_dropped, r.text) in want[r.doc_id]
    assert sum(r.n_dropped for r in got) > 20


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "a line that repeats"), (1, "a line that repeats"), (None, "a line that repeats"), (None, "only without an id")]
    got = sorted((r.doc_id or 99, r.text) for r in drop_seen_lines(make(spark, rows)).collect())
    assert got == [(1, "a line that repeats")] * 2 + [(99, ""), (99, "only without an id")]
    assert drop_seen_lines(make(spark, [])).count() == 0
