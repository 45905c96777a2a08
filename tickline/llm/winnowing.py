"""Document fingerprints by winnowing.

Every stretch of GRAM characters is hashed; of each WINDOW neighbouring hashes the least is kept,
the rightmost one where several are equal. Two texts that share SURE = 8 characters in a row therefore
share a kept hash, and its position in both tells where. One rule holds for texts of any length, so a text
that grows keeps the hashes it has.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.arrow import BASE, mix

GRAM, WINDOW = 5, 4
SURE = GRAM + WINDOW - 1
NO_CHARACTER = 0x110000
_MASK = np.uint64(0xFFFFFFFF)


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions in code points; a text under GRAM characters is one stretch, an empty one has none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    if len(codes) < GRAM:
        codes = np.concatenate([codes, np.full(GRAM - len(codes), NO_CHARACTER, np.uint32)])
    mixed, n = mix(codes), len(codes) - GRAM + 1
    rolled = mixed[:n]
    for k in range(1, GRAM):
        rolled = rolled * np.uint64(BASE) + mixed[k : k + n]
    places = np.arange(len(rolled), dtype=np.uint64)
    # Hash first, then how far left: the least of a window is its least hash, rightmost among equals.
    ranked = (mix(rolled) & ~_MASK) | (_MASK - places)
    window, size = min(WINDOW, len(ranked)), 1
    least = ranked
    while size * 2 <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: len(least) - (window - size)], least[window - size :])
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (kept >> np.uint64(32)).astype(np.uint32), (_MASK - (kept & _MASK)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared kept hashes over all kept hashes; 1 for two empty fingerprints."""
    a, b = np.unique(a), np.unique(b)
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared) if len(both) else 1.0


def written(found: tuple[np.ndarray, np.ndarray]) -> str:
    """A fingerprint as text: five bytes for each kept hash, in Base64.

    The first byte is how many characters after the one before it stands (at most WINDOW; the first counts from -1).
    """
    hashes, places = found
    rows = np.empty((len(hashes), 5), np.uint8)
    rows[:, 0] = np.diff(places.astype(np.int64), prepend=-1)
    rows[:, 1:] = hashes.astype(">u4").view(np.uint8).reshape(-1, 4)
    return base64.b64encode(rows.tobytes()).decode()


def parsed(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes and positions of a written fingerprint."""
    rows = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 5)
    return np.ascontiguousarray(rows[:, 1:]).view(">u4").ravel().astype(np.uint32), (np.cumsum(rows[:, 0], dtype=np.int64) - 1).astype(np.uint32)


SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every ``text`` and its ``edited`` form, and the likeness of the text to it and to the text ``following``.

    ``n_chars`` counts code points; ``edited_sha256`` is lower-case hex over UTF-8. A null text is an empty one; two empty
    texts are alike. Rows with one id stay apart; other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in batches:
            out = []
            for doc_id, *texts in zip(*(c.to_pylist() for c in batch.columns)):
                text, edited, following = (t or "" for t in texts)
                own, changed, after = fingerprint(text), fingerprint(edited), fingerprint(following)
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                out.append((doc_id, len(text), digest, written(own), written(changed), likeness(own[0], changed[0]), likeness(own[0], after[0])))
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))))

    return docs.select(F.col("doc_id").cast("long"), "text", "edited", "following").mapInArrow(compare, SCHEMA)
