"""UTF-8 bytes of a text column in numpy arrays, without a Python object per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that numpy steps work on at a time; temporary arrays take some ten times as much.
CHUNK = 1 << 21


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts (one entry more than rows); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def chunks(starts: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Row ranges ``[first, last)`` of about ``size`` bytes; a longer row comes alone."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, last
        first = last


#: An odd base; sums of symbol * BASE**place modulo 2**64 hash any stretch of a text from one running sum.
BASE = 0x9E3779B97F4A7C15 - 8
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (the finalizer of SplitMix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, CHUNK + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"]


def stretch_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of ``values[first:last]`` for many stretches; ``values`` are mixed 64-bit symbols."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[last] - total[first]) * down[first])


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_SYMBOLS = mix(_FOLDED + 1)
#: Symbols that keep capitals apart from small letters.
EXACT = mix(np.arange(256) + 1)


def words(data: np.ndarray, starts: np.ndarray, symbols: np.ndarray = _SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (a run without white space, by default with A-Z lower-cased), and how many words each row has."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts) - 1, np.int64)
    inner = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before, after = np.concatenate([[False], inner[:-1]]), np.concatenate([inner[1:], [False]])
    first = np.flatnonzero(inner & (~before | edge[:-1]))
    last = np.flatnonzero(inner & (~after | edge[1:])) + 1
    upto = np.searchsorted(first, starts)
    return stretch_hashes(symbols[data], first, last), np.diff(upto)
