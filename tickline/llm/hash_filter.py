"""A filter of 64-bit hashes small enough for every executor, which lets all its hashes through and few others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 16 for each hash, up to this many. A fuller filter lets more through, so what it passes must be compared.
MOST_BITS = 1 << 30


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit set of the column ``hash``, of bounded size whatever its number of rows."""
    bits = 1 << 16
    count = hashes.count()
    while bits < min(16 * count, MOST_BITS):
        bits *= 2
    block = min(bits, 1 << 19)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            at = batch.column("hash").to_numpy().view(np.uint64) % np.uint64(bits)
            for k in np.unique(at // np.uint64(block)):
                own = held.setdefault(int(k), np.zeros(block, bool))
                own[at[at // np.uint64(block) == k] % np.uint64(block)] = True
        for k, own in held.items():
            yield pa.RecordBatch.from_pydict({"block": [k], "bits": [np.packbits(own).tobytes()]})

    dealt = hashes.repartition(F.shiftright(F.col("hash").bitwiseAND(bits - 1), 19))
    out = np.zeros(bits // 8, np.uint8)
    for r in dealt.mapInArrow(fill, "block long, bits binary").toLocalIterator():
        out[r.block * block // 8 : (r.block + 1) * block // 8] |= np.frombuffer(r.bits, np.uint8)
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the filter lets through."""
    bit = hashes % np.uint64(len(bits) * 8)
    return (bits[(bit >> np.uint64(3)).astype(np.int64)] >> (7 - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
