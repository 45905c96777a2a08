import re
from collections import Counter

from tests.llm.conftest import make, texts
from tickline.llm.line_rules import LineRules, clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(n, start=0):
    """Made-up sentences without repeats of three words that matter."""
    return "".join(f"Sentence{i} speaks{i} about river{i} and hill{i} number{i}, calmly{i} so{i}.\n" for i in range(start, start + n))


def one(spark, text, **rules):
    return clean_lines(make(spark, [(1, text)]), LineRules(**rules)).first()


def test_counts_equal_brute_force(spark):
    rows = texts(seed=8) + [(None, "no id | > • |\n" * 3), (900, "a b c a b c\n\na b c a b c\n#*$ %&|<>"), (901, "é 漢 😀\n é 漢 😀")]
    got = Counter(tuple(r) for r in clean_lines(make(spark, rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    want = Counter()
    for doc_id, text in rows:
        text = text or ""
        words = WORD.findall(text)
        seen, dup = set(), 0
        for line in filter(WORD.search, text.split("\n")):
            dup += line in seen
            seen.add(line)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered), failed] += 1
    assert got == want


def test_failing_lines_go(spark):
    """Made-up page furniture around prose."""
    bad = ["Home | News | Sport | Weather\n", "BUY!! NOW!! CHEAP!! PILLS!!\n", "go$$$ to### our*** shop%%%\n", "Contact us\n", "© 2020 Some Paper. All rights reserved.\n"]
    good = prose(12)
    r = one(spark, bad[0] + good + "".join(bad[1:]) + good.split("\n")[0])
    assert r.text == good and r.kept and r.n_dup_lines == 1


def test_text_that_loses_too_much_goes(spark):
    menu = "Home{0} > News{0} > Sport{0} > Weather{0}\n"
    menus = "".join(menu.format(i) for i in range(20))
    assert one(spark, prose(12)).kept
    assert not one(spark, prose(12) + menus).kept
    assert one(spark, prose(12) + menus, most_lost=0.9).kept


def test_phrase_over_two_texts_is_none(spark):
    rows = clean_lines(make(spark, [(1, prose(9) + "click "), (2, "here " + prose(9))]).coalesce(1)).collect()
    assert all("Sentence0" in r.text for r in rows) and all(r.kept for r in rows)


def test_odd_texts(spark):
    got = {r.doc_id: r for r in clean_lines(make(spark, [(1, None), (2, ""), (3, "\n\n"), (4, "word")])).collect()}
    assert [got[k].text for k in (1, 2, 3, 4)] == ["", "", "\n\n", ""] and not any(r.kept for r in got.values())
    assert clean_lines(make(spark, [])).count() == 0
