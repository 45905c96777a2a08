import random

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
    # Names that operators use inside; they must not disturb them.
    T.StructField("key", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("size", T.StringType()),
    T.StructField("lines", T.StringType()),
    T.StructField("meta.url", T.StringType()),
])


def make(spark, rows):
    """Documents from (doc_id, text[, lang, source]) with extra columns under clashing names."""
    full = [(r[0], r[1], *(list(r[2:]) + ["en", "s"])[: 2], len(r[1] or ""), "k", 7, "x", "l", "u") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def texts(seed=3, n=60):
    """Invented documents: fresh ones, exact and edited copies, shared passages, odd and long ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mé", "ti", "ru", "Se", "no"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(60))
    out = []
    for i in range(n):
        kind = i % 6
        if kind == 3 and out:
            text = rng.choice(out)
        elif kind == 4 and out:
            words = rng.choice(out).split(" ")
            words[rng.randrange(len(words))] = word()
            text = " ".join(words)
        else:
            text = "\n".join(" ".join(word() for _ in range(rng.randint(3, 40))) for _ in range(rng.randint(1, 6)))
            if kind == 5:
                text += "\n" + passage
        out.append(text)
    rows = [(10 * i, t) for i, t in enumerate(out)]
    odd = [(1, None), (2, ""), (3, "\n \n"), (4, "a"), (5, "Ünï 漢字 😀 " * 30), (6, " ".join(word() for _ in range(20000))), (7, "same " * 400)]
    return rows + odd


@pytest.fixture(scope="session")
def corpus():
    return texts()
