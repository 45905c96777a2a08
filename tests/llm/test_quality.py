import random

import numpy as np

from tests.llm.conftest import make
from tickline.llm.quality import Neighbours, learn_quality, score_quality


def test_held_out_accuracy_and_odd_rows(spark, corpus):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["ka", "lo", "mé", "ti", "ru", "no"]) for _ in range(rng.randint(1, 4)))
    good = lambda: ". ".join(" ".join(word() for _ in range(rng.randint(5, 12))).capitalize() for _ in range(8))
    bad = lambda: rng.choice([" ".join([word()] * 12 + [word()] * 12), "!! ".join(word().upper() for _ in range(30)), "&&& ".join(word() for _ in range(30))])
    rows = [(k, good() if k % 2 else bad()) for k in range(400)]
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(200)] + [(1, None, 0), (None, 1, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")
    docs = make(spark, rows)
    model = learn_quality(docs, labels, most_docs=150)
    assert len(model.labels) == 150
    got = score_quality(docs.where("doc_id >= 200"), model).select("doc_id", "score").collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in got) >= 0.97 * len(got)
    odd = score_quality(make(spark, corpus), model)
    assert odd.count() == len(corpus) and odd.where("score is null or score < 0 or score > 1").count() == 0


def test_spam_in_ordinary_prose_is_known_by_its_words(spark):
    """Good and bad texts, made up for the test, have the same pattern of letters and signs."""
    rng = random.Random(5)
    shared = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(200)]
    own = [["".join(rng.choice("klmnopqrst") for _ in range(5)) for _ in range(40)] for _ in range(2)]
    text = lambda label: ". ".join(" ".join(rng.choice(own[label] if rng.random() < 0.3 else shared) for _ in range(8)).capitalize() for _ in range(8))
    docs = make(spark, [(k, text(k % 2)) for k in range(600)])
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(400)], "doc_id long, quality int, toxic int")
    got = score_quality(docs.where("doc_id >= 400"), learn_quality(docs, labels)).collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in got) >= 0.95 * len(got)


def test_votes_equal_a_plain_loop():
    rng = np.random.default_rng(4)
    shares, labels = rng.random((60, 30), np.float32), rng.integers(0, 2, 60)
    model = Neighbours(shares, labels, dims=8, nearest=7)
    texts = rng.random((25, 30), np.float32)
    for vector, score in zip(model.project(texts).astype(float), model.score(texts)):
        votes = sorted(((float(vector @ own), int(label)) for own, label in zip(model.vectors, labels)), reverse=True)[:7]
        assert abs(score - sum(c**8 * label for c, label in votes) / sum(c**8 for c, _ in votes)) < 1e-4


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = make(spark, [(1, "a"), (2, None)])
    assert [r.score for r in score_quality(docs, learn_quality(docs, none)).collect()] == [0.5, 0.5]
    assert score_quality(make(spark, []), None).count() == 0
