import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import make
from tickline.llm.tokens import TokenCounter, count_tokens


def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


PARTS = st.sampled_from(["'", "'s", "'re", "'t", "the", "Tree", " ", "  ", "\n", "\t", "12", "é", "漢", "😀", "!", "..", " ", "　", "ſ", "́", "<|endoftext|>"])
TEXTS = st.lists(st.lists(PARTS | st.characters(exclude_categories=["Cs"]), max_size=30).map("".join), min_size=1, max_size=6)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(path())


def test_counts_equal_the_library(counter):
    size = lambda t: len(counter.library.encode(t, add_special_tokens=False).ids)

    @settings(max_examples=1500, deadline=None)
    @given(TEXTS)
    def check(texts):
        tokens, fits = counter.count(texts, 5)
        assert list(tokens) == [size(t) for t in texts]
        assert all(size(t[:n]) <= 5 for t, n in zip(texts, fits))

    @settings(max_examples=200, deadline=None)
    @given(TEXTS)
    def check_prefixes(texts):
        text = texts[0].replace("<|endoftext|>", "")
        assert counter.prefixes(text) == [size(text[:i]) for i in range(len(text) + 1)]

    check()
    check_prefixes()


def test_documents(spark, corpus, counter):
    rows = corpus + [(900, "a <|endoftext|> b"), (900, "again"), (None, "no id")]
    got = count_tokens(make(spark, rows), path()).select("text", "n_tokens", "fits").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_tokens == len(counter.library.encode(r.text or "", add_special_tokens=False).ids)
        assert r.fits == len(r.text or "") or r.n_tokens > 1024
    assert count_tokens(make(spark, []), path()).count() == 0
