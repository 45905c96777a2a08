"""Text quality by nearest-neighbour voting among labelled documents.

A text's terms are its words (hashed), how its characters follow each other (letters, capitals, digits,
signs, white space, in threes) and how often words come again at once. Their weights in a bounded sample of
labelled documents span a latent semantic space (a truncated singular value decomposition).
Every document is projected into it, its cosine with every labelled document is computed in
blocks, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrow import chunks, utf8, words
from tickline.llm.common import read
from tickline.llm.language import fold

KINDS = 16
LAGS = (1, 2, 3)
WORDS = 1024
FORMS = KINDS**3 + 2 * len(LAGS)
TERMS = FORMS + WORDS

_KIND = np.full(256, 5, np.int64)  # bytes of characters beyond ASCII
for _c in range(128):
    _KIND[_c] = 10 + _c % 6  # signs, in six groups
for _k, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r")):
    _KIND[[ord(c) for c in _chars]] = _k
_KIND[[ord(c) for c in ".,"]] = 6, 7
_KIND[[ord(c) for c in "-'"]] = 8, 9


def term_shares(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row for each text: the square roots of its terms' shares."""
    rows = len(starts) - 1
    out = np.zeros((rows, TERMS), np.float32)
    if not len(data):
        return out
    kind = _KIND[data]
    row = np.repeat(np.arange(rows), np.diff(starts))
    three = (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]
    own = row[:-2] == row[2:]
    counts = np.bincount(row[:-2][own] * KINDS**3 + three[own], minlength=rows * KINDS**3).reshape(rows, -1)
    out[:, : KINDS**3] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    hashes, n = words(data, starts)
    of = np.repeat(np.arange(rows), n)
    for k, lag in enumerate(LAGS):
        same = np.bincount(of[lag:][(hashes[lag:] == hashes[:-lag]) & (of[lag:] == of[:-lag])], minlength=rows)
        share = same / np.maximum(n - lag, 1)
        out[:, KINDS**3 + 2 * k], out[:, KINDS**3 + 2 * k + 1] = share, (n > lag) * (1 - share)
    counts = np.bincount(of * WORDS + (hashes >> np.uint64(32)).astype(np.int64) % WORDS, minlength=rows * WORDS).reshape(rows, -1)
    out[:, FORMS:] = counts / np.maximum(n, 1)[:, None]
    return np.sqrt(out)


class Neighbours:
    """Labelled documents as unit vectors in their latent semantic space."""

    def __init__(self, shares: np.ndarray, labels: np.ndarray, dims: int = 48, nearest: int = 15):
        self.nearest = min(nearest, len(labels))
        holds = (shares > 0).sum(axis=0)
        self.weight = np.log((1 + len(labels)) / (1 + holds)).astype(np.float32) + 1
        _, _, axes = np.linalg.svd(shares * self.weight, full_matrices=False)
        self.axes = axes[:dims].T.astype(np.float32)
        self.labels, self.vectors = labels.astype(np.float32), self.project(shares)

    def project(self, shares: np.ndarray) -> np.ndarray:
        vectors = (shares * self.weight) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """The nearest documents' labels, weighted by cosine; texts near nothing get the mean label."""
        cosine = self.project(shares) @ self.vectors.T
        near = np.argpartition(-cosine, self.nearest - 1, axis=1)[:, : self.nearest]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8
        total = weight.sum(axis=1)
        voted = (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-9, voted, self.labels.mean()), 0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, most_docs: int = 2000) -> Neighbours | None:
    """Neighbours from up to ``most_docs`` documents with a non-null ``quality``, chosen by a hash of the id.

    Several labels of one document are averaged. Returns None if no document has a label and a text.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64(F.lit(3), "doc_id"), "doc_id").limit(most_docs))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").where("text is not null")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            for a, b in chunks(starts):
                rows = term_shares(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), batch.column("label").slice(a, b - a), pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["doc_id", "label", "shares"],
                )

    found = sample.select("doc_id", "label", "text").mapInArrow(shares, "doc_id long, label double, shares binary").toPandas()
    if found.empty:
        return None
    found = found.sort_values(["doc_id", "shares"])
    return Neighbours(np.stack([np.frombuffer(s, np.float32) for s in found.shares]), found.label.to_numpy())


def score_quality(docs: DataFrame, neighbours: Neighbours | None) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) to ``docs``; a null text is scored as an empty one, 0.5 without neighbours."""
    own = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    if neighbours is None:
        return docs.select(*own, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(neighbours)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            data, starts = utf8(pa.array(texts, pa.string()))
            blocks = [shared.value.score(term_shares(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])) for a, b in chunks(starts)]
            yield pd.Series(np.concatenate(blocks).astype(np.float64))

    return docs.select(*own, scored("text").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of them is held out from learning."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out"))
    neighbours = learn_quality(docs.where(~F.col("held_out")), read(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1))
    return score_quality(docs, neighbours).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
