import hashlib

import numpy as np

from tickline.llm.winnowing import GRAM, SURE, WINDOW, compare_versions, fingerprint, likeness, parsed, written


def test_rightmost_least_hash_of_every_window():
    text = "abcabcabcabc" * 20 + "xyz" * 30 + "é漢😀" * 20
    hashes, places = fingerprint(text)
    grams = {}
    for i in range(len(text) - GRAM + 1):
        h, p = fingerprint(text[i : i + GRAM])
        assert list(p) == [0]
        grams[i] = int(h[0])
    want = []
    for i in range(len(grams) - WINDOW + 1):
        least = min(range(i, i + WINDOW), key=lambda j: (grams[j], -j))
        if not want or want[-1] != least:
            want.append(least)
    assert list(places) == want and [grams[p] for p in want] == list(hashes)


def test_shared_passage_shares_a_hash():
    rng = np.random.default_rng(1)
    new = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    for _ in range(200):
        shared = new(GRAM + WINDOW - 1)
        a, b = (fingerprint(new(rng.integers(90)) + shared + new(rng.integers(90)))[0] for _ in range(2))
        assert set(a) & set(b)


def test_short_texts_share_a_hash_with_their_unchanged_half():
    rng = np.random.default_rng(2)
    new = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    for n in range(2 * SURE - 1, 129):
        text = new(n)
        edited = text[: n - n // 2] + new(n // 2)
        assert set(fingerprint(text)[0]) & set(fingerprint(edited)[0]), n


def test_one_more_character_changes_little(spark):
    rng = np.random.default_rng(3)
    for n in range(20, 101):
        for _ in range(20):
            text = "".join(rng.choice(list("abcdefgh "), n + 1))
            assert likeness(fingerprint(text[:-1])[0], fingerprint(text)[0]) >= 0.8, text


def test_written_fingerprints_can_be_read():
    for text in ("", "a", "abcde", "long enough " * 50, "漢字😀" * 9):
        found = fingerprint(text)
        assert all((a == b).all() for a, b in zip(parsed(written(found)), found))


def test_versions_of_texts(spark):
    rows = [(1, "some text", "some test", None), (None, None, "", "x"), (3, "same", "same", "same"), (3, "", None, "")]
    got = compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, following string")).collect()
    assert len(got) == 4
    for r, (doc_id, text, edited, _) in zip(got, rows):
        assert (r.doc_id, r.n_chars, r.fingerprint) == (doc_id, len(text or ""), written(fingerprint(text or "")))
        assert r.edited_sha256 == hashlib.sha256((edited or "").encode()).hexdigest()
    assert [r.near_next for r in got] == [0, 0, 1, 1] and 0 < got[0].near_edited < 1 and got[2].near_edited == got[1].near_edited == 1
