"""Finds credentials in texts and tells copied examples from live-looking ones.

Known forms are found by pattern in each text. Whether a value is a widely copied example or
belongs to one owner shows only over the whole corpus: hashes of all candidate values are counted
by distinct owners (``source``) and documents. Long random-looking tokens in no known form are
reported only when few owners have them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrow import utf8
from tickline.llm.common import durable, read

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: A bare token: 20 or more characters with a digit, a capital and a small letter among them.
BARE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_A-Z-]*[0-9])(?=[0-9+/_A-Z-]*[a-z])(?=[0-9+/_a-z-]*[A-Z])[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "bare")
LEAST = {"assign": 12, "access": 18, "hex": 16}

_HEX = np.zeros(256, bool)
_HEX[[*range(48, 58), *range(97, 103)]] = True


def _some(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows that hold one of the byte positions ``rows``."""
    found = np.zeros(len(starts) - 1, bool)
    found[np.searchsorted(starts, rows, "right") - 1] = True
    return found


def find_spans(text: str, has_hex: bool = True, has_digits: bool = True) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of every candidate, by start and then kind; bare tokens only outside the others."""
    out = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        out += [(m.start(), m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    if "AKIA" in text:
        out += [(m.start(), m.end(), "access", m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    if has_hex:
        out += [(m.start(), m.end(), "hex", m[0]) for m in HEX.finditer(text) if len(m[0]) >= LEAST["hex"]]
    if has_digits:
        out += [(m.start(), m.end(), "bare", m[0]) for m in BARE.finditer(text) if not any(a < m.end() and m.start() < b for a, b, *_ in out)]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string())]))
    for batch in batches:
        data, starts = utf8(batch.column("text"))
        # A run of 16 hex digits covers a whole aligned block of 8, so other texts need no pattern.
        whole = len(data) // 8 * 8
        blocks = np.flatnonzero(_HEX[data[:whole]].reshape(-1, 8).all(axis=1)) * 8
        has_hex = _some(data, starts, blocks) | _some(data, starts, blocks + 7)
        has_digits = _some(data, starts, np.flatnonzero((data >= 48) & (data <= 57)))
        spans = [
            [dict(zip(("start", "end", "kind", "value"), s)) for s in find_spans(t or "", h, d)]
            for t, h, d in zip(batch.column("text").to_pylist(), has_hex, has_digits)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(spans, kind)], ["doc_id", "source", "spans"])


def find_secrets(docs: DataFrame, most_owners: int = 2) -> DataFrame:
    """Credentials of each document with how widely each value is spread.

    Returns one row per input row: ``doc_id`` and ``secrets``, an array of ``start``, ``end`` (code points,
    end exclusive), ``kind``, ``n_owners``, ``n_docs`` and ``live`` (no more than ``most_owners`` sources have
    the value), by start. Candidates of kind ``bare`` are kept only if live. The values themselves are not
    returned. A null text has none; a null source is an owner of its own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(_scan, "doc_id long, source string, spans array<struct<start:long,end:long,kind:string,value:string>>")
    hashed = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), F.xxhash64(s["value"]).alias("h1"), F.xxhash64(F.lit(1), s["value"]).alias("h2")))
    found = durable(found.select("doc_id", "source", hashed.alias("spans"), F.monotonically_increasing_id().alias("row")))
    each = found.select("row", "doc_id", "source", F.explode("spans").alias("s")).select("row", "doc_id", "source", "s.*")
    spread = (
        each.groupBy("h1", "h2", "source", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2", "source").agg(F.count("*").alias("docs"))
        .groupBy("h1", "h2").agg(F.count("*").alias("n_owners"), F.sum("docs").alias("n_docs"))
    )
    live = F.col("n_owners") <= most_owners
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    judged = each.join(spread, ["h1", "h2"]).where((F.col("kind") != "bare") | live).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", order, "end", "kind", "n_owners", "n_docs", live.alias("live")))).alias("secrets")
    )
    kept = F.transform("secrets", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind", "n_owners", "n_docs", "live")]))
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce(kept, F.array()).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those, all spans, and those that look live."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "bare")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), listed(F.filter("secrets", lambda s: s["live"])).alias("live_spans"),
    )
