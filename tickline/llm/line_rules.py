"""Quality rules that clean a text line by line before they judge it.

A line fails for its punctuation (words that carry signs, or signs in a row), as navigation (items between
separators, or a label of a few words without an end mark) or as boilerplate (a notice's phrase, or a line
that the text had before). Failing lines go; a text that loses too much by it goes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickline.llm.arrow import EXACT, chunks, mix, stretch_hashes, utf8, words
from tickline.llm.common import read

#: Phrases of notices and page furniture, in small letters.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "use of cookies", "we use cookies",
    "javascript is disabled", "enable javascript", "click here", "lorem ipsum", "sign up for our newsletter", "skip to content",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the whole text."""

    most_signs: float = 0.2  # signs (punctuation but for . , ; : ' - quotes and brackets) to the characters of a line's words
    most_doubled: float = 0.25  # signs that follow an equal one, to the words of a line
    words_per_item: int = 4  # navigation has a separator (| > •) for so many words at least
    label_words: int = 3  # a line of so few words needs an end mark
    phrases: tuple[str, ...] = BOILERPLATE
    most_lost: float = 0.3  # characters of words that go with failing lines, to all
    least_words: int = 50
    most_repeated: float = 0.5  # words in three-word windows that the text has twice


def _table(chars: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[[ord(c) for c in chars]] = True
    return found


_SPACE = _table(" \t\n\x0b\x0c\r")
_SYMBOL = _table("#*$%&|<>")
_SIGN = _table("!?#*$%&|<>=+~^_@/\\{}`")
_ENDS = _table(".!?:;\"')")
_BAR = _table("|>")


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])


def _before(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which entries equal an earlier one, among those that count."""
    chosen = np.flatnonzero(counts)
    again = np.ones(len(keys), bool)
    again[chosen[np.unique(keys[chosen], return_index=True)[1]]] = False
    return again & counts


def judge(data: np.ndarray, starts: np.ndarray, rules: LineRules) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts and verdict of each text, then where each line starts (one entry more than lines), its text, and whether it fails."""
    rows = len(starts) - 1
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    edge[1:][data == 10] = True  # a line holds the \n that ends it
    lines = np.flatnonzero(edge)
    of = np.searchsorted(starts, lines[:-1], "right") - 1
    inner = ~_SPACE[data]
    chars = inner & ((data & 0xC0) != 0x80)
    first = inner & np.concatenate([[True], ~inner[:-1]]) | inner & edge[:-1]
    n_chars, n_words = _sums(chars, lines), _sums(first, lines)

    # Punctuation
    sign = _SIGN[data]
    doubled = sign & np.concatenate([[False], data[1:] == data[:-1]]) & ~edge[:-1]
    fails = (_sums(sign, lines) > rules.most_signs * n_chars) | (_sums(doubled, lines) > rules.most_doubled * n_words)
    # Navigation
    bars = _sums(_BAR[data], lines)
    if len(data) > 2:
        bullet = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & (data[2:] == 0xA2))
        bars = bars + np.bincount(np.searchsorted(lines, bullet, "right") - 1, minlength=len(bars))
    fails |= (bars >= 2) & (bars * rules.words_per_item >= n_words)
    last = np.maximum.accumulate(np.where(inner, np.arange(len(data)), -1)) if len(data) else np.zeros(0, np.int64)
    ended = _ENDS[data[last[lines[1:] - 1]]] if len(data) else np.zeros(0, bool)
    fails |= (n_words <= rules.label_words) & ~ended
    # Boilerplate
    end = lines[1:] - (data[lines[1:] - 1] == 10) if len(data) else lines[1:]
    repeated = _before(stretch_hashes(EXACT[data], lines[:-1], end) ^ mix(of + 1), n_words > 0)
    fails |= repeated
    small = data.tobytes().lower()
    for phrase in rules.phrases:
        sought, at = phrase.encode(), small.find(phrase.encode())
        while at >= 0:
            line = int(np.searchsorted(lines, at, "right")) - 1
            fails[line] |= at + len(sought) <= lines[line + 1]
            at = small.find(sought, at + 1)
    fails &= n_words > 0

    hashes, per_text = words(data, starts, EXACT)
    text = np.repeat(np.arange(rows), per_text)
    whole = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.zeros(0, np.int64)
    _, group, size = np.unique(stretch_hashes(hashes, whole, whole + 3) ^ mix(text[whole] + 1), return_inverse=True, return_counts=True)
    often = whole[size[group] > 1] if len(whole) else whole
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[often + k] = True

    per = lambda values: np.bincount(of, values, rows).astype(np.int64)
    counts = {
        "n_words": per_text.astype(np.int64), "word_chars": per(n_chars), "n_symbols": _sums(_SYMBOL[data], starts).astype(np.int64),
        "n_dup_lines": per(repeated), "n_repeat_words": np.bincount(text[covered], minlength=rows).astype(np.int64),
        "lost_chars": per(n_chars * fails),
    }
    counts["base_failed"] = (per_text < rules.least_words) | (counts["n_repeat_words"] > rules.most_repeated * per_text)
    counts["kept"] = ~counts["base_failed"] & (counts["lost_chars"] <= rules.most_lost * counts["word_chars"])
    return counts, lines, of, fails


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_chars")


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Every document without its failing lines, its counts, and whether it is worth keeping.

    Returns ``doc_id``; ``text``, the lines that pass, with their line ends; ``n_words``; ``word_chars`` (code points in words);
    ``n_symbols`` (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier one); ``n_repeat_words``
    (words in windows of three that the text has twice or more, the first ones included); ``lost_chars`` (of word_chars, those in
    failing lines); ``base_failed`` (too few words, or too many repeated); and ``kept`` (neither that nor too much lost).
    All counts but lost_chars are of the text as it came. A null text counts as an empty one, which is not kept. Rows with
    one id stay apart; other columns are ignored.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            for a, b in chunks(starts):
                own, at = data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]
                counts, lines, of, fails = judge(own, at, rules)
                kept = np.repeat(~fails, np.diff(lines))
                sizes = np.bincount(of, np.diff(lines) * ~fails, b - a).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                text = pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(ends), pa.py_buffer(own[kept].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), text.cast(pa.string()), *map(pa.array, counts.values())], ["doc_id", "text", *counts]
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text string, {', '.join(f'{c} long' for c in _COUNTS)}, base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(per_batch, schema)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the line rules find in every document, and which documents they keep."""
    found = clean_lines(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")
