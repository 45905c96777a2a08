"""The corpus queries over a folder of tables, each column worked out again in plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest

from tests.llm.conftest import make
from tests.llm.test_ngram_join import brute as linked
from tests.llm.test_repeats import brute as repeated
from tickline.llm import decontaminate, language, line_dedup, line_rules, mixing, ngram_join, quality, repeats, secret_scan, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def rows(corpus):
    """The shared documents in three sources, and some that hold made-up credentials and a made-up benchmark item."""
    rng = random.Random(21)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(n)) for n in (15, 16, 40)]
    secrets = [f'é password = "{hexes[1]}x" and API_KEY:{"Zz9+/" * 3}', f"AKIA{'Q7' * 7} {hexes[0]} {hexes[2]}", f"apikey=short token:{'a-b' * 4}, AKIA{'Q7' * 6}"]
    item = " ".join(f"word{k}" for k in range(20))
    extra = secrets + [f"before {item} after", "a <|endoftext|> b", "One line that repeats\n one LINE that repeats\t\nshort\nshort", "ONE line that repeats\nshort"]
    rows = corpus + [(2000 + k, t) for k, t in enumerate(extra)]
    return [(d, t, ("en", "fr", None)[d % 3], ("web", "books", None)[d % 7 % 3]) for d, t in rows]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    make(spark, rows).drop("meta.url").write.parquet(f"{out}/documents.parquet")
    item = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, item), (2, "nothing holds this item of eight words here")], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([(d, d % 2, 0) for d, *_ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def by_id(frame, *names):
    found = frame.select("doc_id", *names).collect()
    out = {r[0]: tuple(r[1:]) for r in found}
    assert len(out) == len(found)
    return out


def test_line_digests(spark, rows, folder):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))
    owners = defaultdict(set)
    for d, t, *_ in rows:
        for line in (t or "").split("\n"):
            owners[key(line)].add(d)
    want = {}
    for d, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(owners[key(x)]) == d]
        want[d] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert by_id(line_dedup.repeated_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256") == want
    assert sum(n for _, n, _ in want.values()) > 10


def test_secret_digests(spark, rows, folder):
    forms = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
        ("access", r"(AKIA[A-Z0-9]+)", 18), ("hex", r"([0-9a-f]+)", 16),
    ]
    want = {}
    for d, t, *_ in rows:
        spans = [(m.start(), k, m.end()) for k, (_, form, least) in enumerate(forms) for m in re.finditer(form, t or "") if len(m[1]) >= least]
        counts = [sum(k == kind for _, kind, _ in spans) for k in range(3)]
        want[d] = (*counts, sha(",".join(f"{forms[k][0]}:{a}:{b}" for a, k, b in sorted(spans))))
    got = by_id(secret_scan.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert {d: r[:4] for d, r in got.items()} == want
    assert [want[2000 + k][:3] for k in range(3)] == [(2, 0, 1), (0, 1, 1), (1, 0, 0)]
    base = lambda spans: ",".join(s for s in spans.split(",") if not s.startswith("bare"))
    assert all(sha(base(r[4])) == r[3] for r in got.values())


def test_string_digests(spark, rows, folder):
    want = {d: (n, gone, spans, sha(kept)) for d, n, gone, spans, kept in repeated([r[:2] for r in rows])}
    assert by_id(repeats.repeated_strings(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_groups(spark, rows, folder):
    assert by_id(ngram_join.linked_documents(spark, folder), "n_shingles", "component_id") == linked([r[:2] for r in rows], 3, 90)


def test_token_counts(spark, rows, folder):
    tokenizers = pytest.importorskip("tokenizers")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = {d: len(library.encode(t or "", add_special_tokens=False).ids) for d, t, *_ in rows}
    want = {d: (len((t or "").encode()), size[d], size[d] > 1024) for d, t, *_ in rows}
    assert by_id(tokens.document_tokens(spark, folder), "n_bytes", "n_tokens", "over_limit") == want


def test_held_out_folds_and_learned_values(spark, rows, folder):
    found = by_id(language.document_languages(spark, folder), "held_out", "lang_pred", "score")
    assert {d: r[0] for d, r in found.items()} == {d: fold(d, 4) == 2 for d, *_ in rows}
    for d, t, *_ in rows:
        assert found[d][1] in (("en", "fr") if any(c.isalpha() for c in t or "") else ("und",)) and 0 <= found[d][2] <= 1
    found = by_id(quality.document_quality(spark, folder), "held_out", "score", "predicted")
    assert {d: r[0] for d, r in found.items()} == {d: fold(d, 3) == 1 for d, *_ in rows}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in found.values())


def test_held_out_labels_are_never_learned(spark, rows, folder, tmp_path):
    """Turning the labels and languages of held-out documents round changes no score."""
    docs = [(d, t, "xx" if fold(d, 4) == 2 else lang, s) for d, t, lang, s in rows]
    make(spark, docs).drop("meta.url").write.parquet(f"{tmp_path}/documents.parquet")
    turned = [(d, 1 - d % 2 if fold(d, 3) == 1 else d % 2, 0) for d, *_ in rows]
    spark.createDataFrame(turned, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (language.document_languages, quality.document_quality):
        before, after = by_id(query(spark, folder), "score"), by_id(query(spark, str(tmp_path)), "score")
        assert all(abs(before[d][0] - after[d][0]) < 1e-6 for d in before)


def test_quotes_and_lines(spark, rows, folder):
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_quotes(spark, folder).collect()} == {(2003, 1)}
    want = {}
    for d, t, *_ in rows:
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows, again = defaultdict(list), set()
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        for places in windows.values():
            if len(places) > 1:
                again |= {i + k for i in places for k in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        want[d] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again), failed)
    got = by_id(line_rules.document_lines(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {d: r[:6] for d, r in got.items()} == want
    assert not any(r[5] and r[6] for r in got.values())


def test_mix(spark, rows, folder):
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {d: s for d, _, _, s in rows}
    for d, t, _, s in rows:
        sizes[s] += len(WORD.findall(t or ""))
    for d, (size, whole, goal, took) in by_id(mixing.corpus_mix(spark, folder), "size", "source_size", "target", "taken").items():
        assert whole == sizes[source[d]] and 0 <= took <= 2 * size
        taken[source[d]] += took
        target[source[d]] = goal
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-3
