"""Stretches of a text that repeat with a period, found by a suffix automaton with link-cut access.

The automaton's link tree holds every distinct string of words; the path from a prefix to the root holds
the strings that end there. Appending a word colours that path with its place. The segments it
overwrites tell, for every string that ends here, where it ended before: one of length ``m`` that ended
``d`` words ago repeats with period ``d`` over ``m + d`` words. Link-cut trees (preferred paths kept in
splay trees) make the recolouring cheap, however long the path is.

Only stretches in which every few words come again nearby can hold a run. They are found first, for many
texts at once, and the automaton reads nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.arrow import EXACT, chunks, mix, stretch_hashes, utf8, words

#: A run has at least this many words, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3


def _automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: the link and the longest string of every state, and the state of every prefix.

    State 1 is the empty string; 0 stands for none.
    """
    link, longest, after, prefixes, last = [0, 0], [0, 0], [{}, {}], [], 1
    for size, c in enumerate(symbols, 1):
        new = len(link)
        link.append(1)
        longest.append(size)
        after.append({})
        p = last
        while p and c not in after[p]:
            after[p][c] = new
            p = link[p]
        if p:
            q = after[p][c]
            if longest[q] != longest[p] + 1:
                clone = len(link)
                link.append(link[q])
                longest.append(longest[p] + 1)
                after.append(after[q].copy())
                link[q] = clone
                while p and after[p].get(c) == q:
                    after[p][c] = clone
                    p = link[p]
                q = clone
            link[new] = q
        prefixes.append(new)
        last = new
    return link, longest, prefixes


class _Paths:
    """Preferred paths of the link tree, each one colour, in splay trees ordered by depth.

    ``up`` of a splay tree's root is the state above its path, otherwise the parent within the tree.
    """

    def __init__(self, link: list[int]):
        self.up = [0 if x == 1 else x for x in link]  # the empty string never matters
        self.above, self.below, self.colour = [0] * len(link), [0] * len(link), [-1] * len(link)

    def _splay(self, x: int) -> None:
        """Makes ``x`` the root of its tree; the tree's colour moves along."""
        up, above, below = self.up, self.above, self.below
        while True:
            p = up[x]
            if not p or above[p] != x and below[p] != x:
                return
            g = up[p]
            inner = g and (above[g] == p or below[g] == p)
            for y in ((p if (above[g] == p) == (above[p] == x) else x), x) if inner else (x,):
                p = up[y]
                g = up[p]
                if above[p] == y:
                    child = above[p] = below[y]
                    below[y] = p
                else:
                    child = below[p] = above[y]
                    above[y] = p
                if child:
                    up[child] = p
                up[p], up[y] = y, g
                if g:
                    if above[g] == p:
                        above[g] = y
                    elif below[g] == p:
                        below[g] = y
                self.colour[y] = self.colour[p]

    def access(self, x: int, colour: int) -> list[tuple[int, int]]:
        """Colours the path from ``x`` to the root; returns the colour and deepest state of each segment it had, from ``x`` up."""
        start, joined, old = x, 0, []
        while x:
            self._splay(x)
            old.append((self.colour[x], x))
            if deeper := self.below[x]:
                self.colour[deeper] = self.colour[x]
            self.below[x] = joined
            joined, x = x, self.up[x]
        self.colour[joined] = colour
        self._splay(start)
        return old


def stretch_runs(symbols: list[int], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Every run (start, length, smallest period) of at least ``least`` symbols and ``periods`` periods that no neighbour extends."""
    link, longest, prefixes = _automaton(symbols)
    paths, found, n = _Paths(link), [], len(symbols)
    for end, state in enumerate(prefixes):
        for before, deepest in paths.access(state, end):
            if before < 0:
                continue
            period, length = end - before, longest[deepest] + end - before
            if length >= periods * period and length >= least and (end + 1 == n or symbols[end + 1] != symbols[end + 1 - period]):
                found.append((end + 1 - length, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def recurring(hashes: np.ndarray, rows: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """First and last word (exclusive) of the stretches that can hold a run; ``rows`` numbers the text of each word.

    In a run, every ``gram`` neighbouring words come again within it. Words without such a gram are taken
    out, which parts the text into stretches, until each one holds both copies of its grams.
    """
    gram = max(1, -(-least * (periods - 2) // periods))
    places, part = np.arange(len(hashes)), rows.astype(np.int64)
    while len(places) >= gram:
        first = np.arange(len(places) - gram + 1)
        first = first[part[first] == part[first + gram - 1]]
        keys = stretch_hashes(hashes[places], first, first + gram) ^ mix(part[first] + 1)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        cover = np.zeros(len(places) + 1, np.int64)
        np.add.at(cover, first[again], 1)
        np.add.at(cover, first[again] + gram, -1)
        kept = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
        if not len(kept):
            break
        breaks = (places[kept][1:] != places[kept][:-1] + 1) | (part[kept][1:] != part[kept][:-1])
        own = np.concatenate([[0], np.cumsum(breaks)])
        long = np.bincount(own)[own] >= least
        if long.all() and len(kept) == len(places):
            edges = np.flatnonzero(np.concatenate([[True], breaks, [True]]))
            return np.stack([places[edges[:-1]], places[edges[1:] - 1] + 1], axis=1)
        places, part = places[kept][long], own[long]
    return np.zeros((0, 2), np.int64)


RUN = "struct<start: long, length: long, period: long>"


def _collapse(text_words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period, joined by one space."""
    kept = np.ones(len(text_words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(w for w, k in zip(text_words, kept) if k)


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """The runs of words of every text, and the text without their repeats.

    Words are what white space (space and the controls 9 to 13) parts, compared exactly. Returns ``doc_id``;
    ``runs``, each with its first word's number, length and smallest period, by start and period; ``strongest``, the run
    with the most periods (the earliest, then the one with the shortest period among equals; null without runs);
    and ``collapsed``, the words left when each run keeps its first period only, joined by one space. A null or
    empty text has no words. Rows with one id stay apart; other columns are ignored. ``periods`` is 3 or more.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            for a, b in chunks(starts):
                own = data[starts[a] : starts[b]]
                at = starts[a : b + 1] - starts[a]
                hashes, counts = words(own, at, EXACT)
                stretches = recurring(hashes, np.repeat(np.arange(b - a), counts), least, periods)
                before = np.concatenate([[0], np.cumsum(counts)])
                of = np.searchsorted(before, stretches[:, 0], "right") - 1
                runs: list[list] = [[] for _ in range(b - a)]
                for row, (first, last) in zip(of.tolist(), stretches.tolist()):
                    symbols = np.unique(hashes[first:last], return_inverse=True)[1].tolist()
                    shift = first - int(before[row])
                    runs[row] += [(start + shift, length, period) for start, length, period in stretch_runs(symbols, least, periods)]
                whole = own.tobytes()
                texts = [whole[at[k] : at[k + 1]].split() for k in range(b - a)]
                best = [max(r, key=_strength, default=None) for r in runs]
                named = lambda r: r and {"start": r[0], "length": r[1], "period": r[2]}
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array([[named(x) for x in r] for r in runs], pa.list_(_RUN)),
                        pa.array([named(x) for x in best], _RUN),
                        pa.array([_collapse(t, r) if r else b" ".join(t) for t, r in zip(texts, runs)]).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "strongest", "collapsed"],
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, runs array<{RUN}>, strongest {RUN}, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(per_batch, schema)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _strength:
    """Orders runs by exact length over period, then by earlier start and shorter period."""

    def __init__(self, run: tuple[int, int, int]):
        self.start, self.length, self.period = run

    def __gt__(self, other: _strength) -> bool:
        a, b = self.length * other.period, other.length * self.period
        return a > b or a == b and (self.start, self.period) < (other.start, other.period)


def run_report(docs: DataFrame) -> DataFrame:
    """How repetitive each text is: its number of runs, the strongest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the strongest run's length over its period in thousandths, rounded down. ``runs_sha256``
    covers one line ``start,length,period`` for each run; both digests are lower-case hex and never null.
    """
    line = lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    best = F.col("strongest")
    return find_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )
