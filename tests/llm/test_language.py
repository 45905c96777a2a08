import math
import random
from collections import Counter, defaultdict

import numpy as np

from tests.llm.conftest import make
from tickline.llm.language import ORDER, fold, identify, learn

SYLLABLES = {"aa": ["ka", "lo", "ti"], "bb": ["sch", "ung", "ein"], "cc": ["ción", "ñe", "lla"]}


def text(rng, lang, n=40):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def brute_bits(texts, asked):
    """Code length of ``asked`` after ``texts``, straight from the definition."""
    follow = defaultdict(Counter)
    pad = b"\n" * ORDER
    for t in texts:
        b = pad + t.encode()
        for i in range(ORDER, len(b)):
            for k in range(ORDER + 1):
                follow[b[i - k : i]][b[i]] += 1
    bits, b = 0.0, pad + asked.encode()
    for i in range(ORDER, len(b)):
        for k in range(ORDER, -2, -1):
            if k < 0:
                bits += 8
                break
            seen = follow.get(b[i - k : i])
            if not seen:
                continue
            whole = sum(seen.values()) + len(seen)
            if b[i] in seen:
                bits -= math.log2(seen[b[i]] / whole)
                break
            bits -= math.log2(len(seen) / whole)
    return bits


def test_code_lengths_and_held_out_accuracy(spark, corpus):
    rng = random.Random(4)
    rows = [(k, text(rng, lang), lang) for k, lang in enumerate(list(SYLLABLES) * 40)]
    docs = make(spark, rows)
    trees = learn(docs.where("doc_id < 60"))
    asked = [text(rng, "aa", 5) + " Zürich 漢", "x", "", "ka\n\n" * 50]
    data = np.frombuffer("".join(asked).encode(), np.uint8)
    got = trees.lengths(data, np.concatenate([[0], np.cumsum([len(a.encode()) for a in asked])]))
    for k, lang in enumerate(trees.langs):
        known = [r[1] for r in rows[:60] if r[2] == lang]
        assert np.allclose(got[:, k], [brute_bits(known, a) for a in asked], rtol=1e-4)
    found = identify(docs.where("doc_id >= 60"), trees).select("lang", "lang_pred", "score").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in identify(make(spark, corpus + [(900, "12 34 !"), (None, "ka")]), trees).collect()}
    assert len(odd) == len(corpus) + 2 and odd[1] == odd[2] == odd[3] == odd[900] == "und" and odd[4] != "und"


def test_nothing_to_learn_from(spark):
    docs = make(spark, [(1, "words", None, "s"), (2, None)])
    assert [r.lang_pred for r in identify(docs, learn(docs)).collect()] == ["und", "und"]
    assert docs.where(fold("doc_id", 4).isNull()).count() == 0
