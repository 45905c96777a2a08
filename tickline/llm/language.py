"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts up to ``ORDER`` bytes long holds how often each byte
followed. A byte costs minus log2 of its share in the longest context seen; a byte new to the
context costs an escape and is looked up in the next shorter one, down to a flat choice of 256.
The statistics are frozen after learning, so every path through the tree is worked out once
into tables, and a text's exact code length is a sum of look-ups. The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrow import utf8
from tickline.llm.common import read

ORDER = 3
PAD = 10  # a text is read as if new lines stood before it
STEP = 1 << 20


def grams(data: np.ndarray, starts: np.ndarray, low: int, high: int) -> np.ndarray:
    """Each byte of ``[low, high)`` with the ORDER bytes before it in its own text, as one number."""
    before = np.concatenate([np.full(max(0, ORDER - low), PAD, np.uint8), data[max(0, low - ORDER) : high]])
    n = high - low
    out = np.zeros(n, np.uint32)
    for k in range(ORDER + 1):
        out = (out << np.uint32(8)) | before[k : k + n]
    heads = starts[:-1][np.diff(starts) > 0]
    for k in range(ORDER):  # bytes near a text's start have another text before them
        at = heads + k
        at = at[(at >= low) & (at < high) & (at < starts[np.searchsorted(starts, heads, "right")])] - low if len(heads) else at
        own = np.uint32(2 ** (8 * (k + 1)) - 1)
        pad = np.uint32(sum(PAD << 8 * j for j in range(k + 1, ORDER + 1)))
        out[at] = (out[at] & own) | pad
    return out


class ContextTrees:
    """Code lengths in bits of a byte after its context, for several languages at once."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: lang, gram (ORDER context bytes and the byte), n."""
        self.langs = sorted(counts.lang.unique())
        lang = np.searchsorted(self.langs, counts.lang)
        gram, n = counts.gram.to_numpy(np.int64), counts.n.to_numpy(np.float64)
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for order in range(ORDER + 1):
            keys, at = np.unique(gram & (2 ** (8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(keys), len(self.langs)))
            np.add.at(seen, (at, lang), n)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.langs)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            whole = np.maximum(total + kinds, 1)
            escape = np.where(kinds > 0, -np.log2(np.maximum(kinds, 1) / whole), 0)
            shorter = self.bits(keys & (2 ** (8 * order) - 1), order - 1)
            bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / whole[of]), escape[of] + shorter)
            self.tables.append((keys.astype(np.uint32), bits.astype(np.float32), contexts.astype(np.uint32), escape.astype(np.float32)))

    def bits(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """A row for each gram, a column for each language."""
        if order < 0:
            return np.full((len(gram), len(self.langs)), 8, np.float32)
        keys, bits, contexts, escape = self.tables[order]
        gram = gram.astype(np.uint32)
        at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
        out = bits[at]
        new = np.flatnonzero(keys[at] != gram)
        if len(new):
            context = gram[new] >> np.uint32(8)
            of = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            shorter = gram[new] & np.uint32(2 ** (8 * order) - 1)
            out[new] = np.where((contexts[of] == context)[:, None], escape[of], 0) + self.bits(shorter, order - 1)
        return out

    def lengths(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Code length in bits of each text (row) in each language (column)."""
        out = np.zeros((len(starts) - 1, len(self.langs)))
        for low in range(0, len(data), STEP):
            high = min(len(data), low + STEP)
            kinds, at = np.unique(grams(data, starts, low, high), return_inverse=True)
            bits = self.bits(kinds)
            first, last = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high, "left")
            rows = np.arange(first, last)
            rows = rows[np.minimum(starts[rows + 1], high) > np.maximum(starts[rows], low)]
            cuts = np.maximum(starts[rows], low) - low
            for k in range(len(self.langs)):
                out[rows, k] += np.add.reduceat(bits[:, k].astype(np.float64)[at], cuts)
        return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            data, starts = utf8(batch.column("text").filter(pa.array(langs == lang)))
            for low in range(0, len(data), STEP):
                gram, n = np.unique(grams(data, starts, low, min(len(data), low + STEP)), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(gram), "gram": gram.astype(np.int64), "n": n})


def learn(docs: DataFrame, docs_per_lang: int = 500) -> ContextTrees | None:
    """Context trees of all languages in ``docs``, or None if no row has a language and a text.

    About ``docs_per_lang`` whole documents of each language are learned from, chosen by a hash of the id.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text != ''")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    kept = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_lang / n))])
    place = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(place < kept[F.col("lang")])
    counts = sample.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    return ContextTrees(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``bits_per_byte`` to ``docs``.

    ``score`` is the language's probability, given the code lengths and equal odds before. A null
    text and one without a letter get ``und``, 0 and null; so do all if nothing was learned. Equal
    lengths go to the first language by name.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def best(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = shared.value
        for texts in parts:
            data, starts = utf8(pa.array(texts, pa.string()))
            bits = trees.lengths(data, starts)
            least = bits.min(axis=1, keepdims=True)
            odds = np.exp2(np.maximum(least - bits, -1000))
            yield pd.DataFrame({
                "lang_pred": np.array(trees.langs, object)[bits.argmin(axis=1)], "score": 1 / odds.sum(axis=1),
                "bits_per_byte": least[:, 0] / np.maximum(np.diff(starts), 1),
            })

    none = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    lettered: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = F.when(lettered, best("text")).otherwise(none) if trees else none
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "bits_per_byte")]
    return docs.select(*own, found.alias("_found")).select(*own, "_found.lang_pred", "_found.score", "_found.bits_per_byte")


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id's digits, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1)).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id", 4) == 2).alias("held_out"))
    trees = learn(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), trees).select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")
