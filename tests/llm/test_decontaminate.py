import random

from tests.llm.conftest import make
from tickline.llm.decontaminate import drop_quoting, quoted_items


def test_quotes_with_replaced_words(spark, corpus):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ka", "lo", "mé", "ti", "ru", "no"]) for _ in range(rng.randint(1, 4)))
    items = [[word() for _ in range(30)] for _ in range(5)]
    tables = [(k, " ".join(w)) for k, w in enumerate(items)] + [(0, " ".join(items[0])), (7, None), (8, "too short"), (None, "")]
    benchmark = spark.createDataFrame(tables, "item_id long, text string")
    changed = list(items[1])
    for k in (6, 13, 20, 27):
        changed[k] = "other"
    around = lambda w: " ".join([word() for _ in range(9)] + w + [word() for _ in range(9)])
    quotes = [(1000, around(items[0]).upper()), (1001, around(changed)), (1002, " ".join(items[2][8:])), (1003, around(items[3]) + "\n\n" + around(items[4])),
              (1004, around(items[0][:10])), (1005, around(items[0])), (1005, around(items[0]))]
    got = quoted_items(make(spark, corpus + quotes), benchmark).collect()
    found = {(r.doc_id, r.item_id): (r.equal_words, r.start) for r in got}
    assert len(got) == len(found)
    # É is not lower-cased, so the capitals differ in words with é.
    assert found.pop((1000, 0), None) or any("é" in w for w in items[0])
    assert found == {(1001, 1): (26, 9), (1002, 2): (22, -8), (1003, 3): (30, 9), (1003, 4): (30, 57), (1005, 0): (30, 9)}
    kept = drop_quoting(make(spark, corpus + quotes + [(None, "no id")]), benchmark)
    assert {r.doc_id for r in kept.select("doc_id").collect()} >= {d for d, _ in corpus} | {1004, None}
    assert kept.where("doc_id in (1001, 1002, 1003, 1005)").count() == 0


def test_words_replaced_at_regular_distances(spark):
    item = [f"w{k}" for k in range(20)]
    docs = [(step, " ".join("other" if k % step == step - 1 else w for k, w in enumerate(item))) for step in (2, 3, 4)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: r.equal_words for r in quoted_items(make(spark, docs), benchmark).collect()} == {2: 10, 3: 14, 4: 15}


def test_passages_of_a_long_item(spark):
    item = [f"w{k}" for k in range(59)]
    changed = ["other" if k % 4 == 3 else w for k, w in enumerate(item)]
    parts = {1: item[20:49], 2: item[:13], 3: changed[40:53], 4: item[30:42], 5: item[:6] + ["other"] * 7 + item[13:19]}
    docs = make(spark, [(d, " ".join(["before", *part, "after"])) for d, part in parts.items()])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: r.equal_words for r in quoted_items(docs, benchmark).collect()} == {1: 29, 2: 13, 3: 10}
    assert {r.doc_id for r in drop_quoting(docs, benchmark).collect()} == {4, 5}


def test_no_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert quoted_items(make(spark, [(1, "a")]), none).count() == 0
    assert drop_quoting(make(spark, []), none).count() == 0


def test_short_items_match_exactly(spark):
    """Made-up items under the span of the masks: in a row from four words on, below that as the whole text."""
    benchmark = spark.createDataFrame([(1, "one two three four five"), (2, "yes no")], "item_id long, text string")
    docs = [(1, "so one TWO three four five it is"), (2, "one two three or four five"), (3, "yes no maybe"), (4, " Yes no\n"), (5, "one two three four five")]
    assert {(r.doc_id, r.item_id, r.start) for r in quoted_items(make(spark, docs), benchmark).collect()} == {(1, 1, 1), (5, 1, 0), (4, 2, 0)}


def test_documents_without_an_id_are_told_apart(spark):
    item = " ".join(f"w{k}" for k in range(20))
    docs = make(spark, [(None, "a clean text"), (None, f"before {item} after"), (None, None), (None, "another one"), (3, "with an id")])
    left = drop_quoting(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(str(r.text) for r in left.collect()) == ["None", "a clean text", "another one", "with an id"]


def test_equals_laying_every_item_over_every_place(spark, corpus):
    """Quotes of at least six equal words in line, counted by hand; also when the seeds are too many to be sent around."""
    rng = random.Random(12)
    items = [(k, " ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(9)) for _ in range(rng.randint(7, 30)))) for k in range(6)]
    docs = []
    for d in range(60):
        words = rng.choice(items)[1].split()
        words = [w if rng.random() > 0.2 else "x" for w in words[: rng.randint(3, 30)]]
        docs.append((d, " ".join(["p"] * rng.randrange(4) + words + ["q"] * rng.randrange(4))))
    want = set()
    for d, text in docs:
        words = text.split()
        for k, item in items:
            item, same = item.split(), set()
            for start in range(-len(item), len(words)):
                equal = {i for i, w in enumerate(item) if 0 <= start + i < len(words) and words[start + i] == w}
                same |= equal if len(equal) >= min(6, len(item) / 2) else set()
            if 2 * len(same) >= len(item):
                want.add((d, k, len(same)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most in (0, 10**6):
        got = {(r.doc_id, r.item_id, r.equal_words) for r in quoted_items(make(spark, docs), benchmark, most_seeds=most).collect()}
        assert {x for x in got if 2 * x[2] >= len(items[x[1]][1].split())} == want and len(want) > 20
