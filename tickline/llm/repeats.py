"""Removes stretches of text that an earlier document has, byte by byte.

Suffixes of many documents are ordered together column by column: each round puts one more symbol
before every suffix, sorts by it while keeping the order so far, and derives how long neighbours'
common prefixes are from the round before. The symbols in order are that column of the collection's
Burrows-Wheeler transform; neighbours with a common prefix of LENGTH bytes hold the same string.

Only suffixes that can repeat take part. In every LENGTH bytes one stretch of GRAM bytes, the anchor,
is chosen by its hash alone, so two copies of a string have the same anchor at the same place. Anchors
found in a single document are left out, and the bytes around the others are ordered in sorted
partitions, each read once from front to back. An anchor that very many documents have in different
surroundings is dealt out by whole strings instead, so that it isn't one task. Whole copies of an earlier text need none of this.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrow import _powers, mix, stretch_hashes, utf8
from tickline.llm.arrow import chunks as row_ranges
from tickline.llm.common import NO_ID, checked_broadcast, durable, order_id, read, wide_hash
from tickline.llm.hash_filter import hash_filter, may_hold

LENGTH, GRAM = 50, 20
SPREAD = LENGTH - GRAM  # how far the anchor may lie behind a string's start
WIDTH = LENGTH + SPREAD  # bytes around an anchor that its strings cover
#: Rows are taken half a megabyte at a time, as finding anchors takes several 64-bit numbers for each byte.
chunks = partial(row_ranges, size=1 << 19)
#: Stretches ordered at a time.
BLOCK = 1 << 17
#: An anchor in more documents than this is dealt out by its strings.
HOT = 1 << 14
_LOW = np.uint64(0xFFFFFFFF)
_SYMBOLS = mix(np.arange(1, 257))


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of LENGTH bytes within rows: hash, place, and the first and last string start they stand for."""
    strings = len(data) - LENGTH + 1
    if strings < 1:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOLS[data] * up[:-1], out=total[1:])
    hashes = mix((total[GRAM:] - total[:-GRAM]) * down[: len(data) - GRAM + 1])
    least, size = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64)), 1
    while size * 2 <= SPREAD + 1:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = SPREAD + 1 - size
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    ends = np.zeros(len(data) + 1, np.int64)  # +1 where strings would leave their row, -1 where the next row begins
    np.add.at(ends, np.maximum(starts[1:] - LENGTH + 1, starts[:-1]), 1)
    np.add.at(ends, starts[1:], -1)
    begin = np.flatnonzero(np.cumsum(ends)[:strings] == 0)
    place = (_LOW - (least[begin] & _LOW)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(place)) - 1 if len(new) else new
    return hashes[place[new]], place[new], begin[new], begin[last]


def lay_out(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The bytes of each stretch in a row of WIDTH columns, from its column ``first`` on; other places are 0.

    Places are marked, not numbered, as numbers would take many times the memory of the bytes.
    """
    columns = np.arange(WIDTH)
    within = columns >= first[:, None]
    within &= columns < (first + np.diff(starts))[:, None]
    symbols = np.zeros(within.shape, np.uint8)
    symbols[within] = data
    return symbols


def order_columns(symbols: np.ndarray, docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch the first and last column at which a string starts that a smaller document has too.

    ``symbols`` has a row for each stretch, laid so that anchors share their columns; a stretch has strings
    from column ``first`` to ``last``. Without such a string the first column found is WIDTH.
    """
    n = len(docs)
    order, common = np.arange(n), np.zeros(n, np.int16)
    found_first, found_last = np.full(n, WIDTH), np.full(n, -1)
    for column in range(WIDTH - 1, -1, -1):
        symbol = symbols[order, column]
        moved = np.argsort(symbol, kind="stable")
        # Neighbours with equal symbols share one byte more than the least that lay between them before.
        span = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        same = symbol[moved[1:]] == symbol[moved[:-1]]
        span = span.reshape(-1, 2)[same].ravel()
        longer = np.zeros(n, np.int16)
        if len(span):
            longer[1:][same] = np.minimum.reduceat(np.append(common, 0), span)[::2] + 1
        common, order = np.minimum(longer, LENGTH), order[moved]
        if column <= SPREAD:
            heads = np.flatnonzero(common < LENGTH)
            starts = ((first <= column) & (column <= last))[order]
            own = docs[order]
            least = np.minimum.reduceat(np.where(starts, own, NO_ID), heads)
            hit = order[starts & (own > np.repeat(least, np.diff(np.append(heads, n))))]
            found_first[hit] = column
            found_last[hit] = np.maximum(found_last[hit], column)
    return found_first, found_last


def _anchor_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor once for every document that has it."""
    for batch in batches:
        data, starts = utf8(batch.column("text"))
        for a, b in chunks(starts):
            hashes, place, _, _ = anchors(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
            row = np.searchsorted(starts, place + starts[a], "right")
            order = np.argsort(hashes, kind="stable")  # rows stay in order within a hash
            hashes, row = hashes[order], row[order]
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])[: len(hashes)]
            yield pa.RecordBatch.from_pydict({"gram": hashes[new].view(np.int64)})


def _shared_stretches(data: np.ndarray, starts: np.ndarray, shared: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches around anchors that several documents have: the hash they meet by, their own hash, the anchor's place, and the first and last string start."""
    hashes, place, first, last = anchors(data, starts)
    used = may_hold(shared, hashes)
    hashes, place, first, last = hashes[used], place[used], first[used], last[used]
    # Strings of hot anchors go alone. The filter treats all places of an anchor alike, rightly hot or not.
    dealt = may_hold(hot, hashes)
    strings = np.where(dealt, last - first + 1, 1)
    of = np.repeat(np.arange(len(place)), strings)
    first = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
    hashes, place, dealt = hashes[of], place[of], dealt[of]
    last = np.where(dealt, first, last[of])
    whole = mix(stretch_hashes(_SYMBOLS[data], first, last + LENGTH) + (place - first).astype(np.uint64))
    return np.where(dealt, whole, hashes), whole, place, first, last


STRETCH = "gram long, at long, body long, first long, last long, begin long, bytes binary"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes each byte covered by a string of 50 bytes that also starts in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (runs removed) and
    ``kept`` (the other bytes, joined). Strings are judged on the input and never cross documents. A null
    text is empty. Rows with one id don't count as earlier than each other; rows without an id come last.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    body, body2 = wide_hash(F.col("text"))
    every = docs.select("doc_id", F.col("text").cast("string").alias("text"), order_id("doc_id").alias("at"), body.alias("body"), body2.alias("body2"))
    copied = every.where(F.octet_length("text") >= LENGTH).groupBy("body", "body2").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    copied = checked_broadcast(durable(copied.where("first < last").drop("last")))
    every = every.join(copied, ["body", "body2"], "left").withColumn("copy", F.coalesce(F.col("at") > F.col("first"), F.lit(False)))
    rows = every.where("not copy")
    grams = rows.select("text").mapInArrow(_anchor_grams, "gram long")
    repeated = durable(grams.groupBy(F.col("gram").alias("hash")).count().where("count > 1"))
    shared = spark.sparkContext.broadcast(hash_filter(repeated.select("hash")))
    hot = spark.sparkContext.broadcast(hash_filter(repeated.where(F.col("count") > HOT).select("hash")))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around repeated anchors. Of equal stretches in a batch of documents only the first document's goes on; the others are repeats."""
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            ids, bodies = (batch.column(c).to_numpy() for c in ("at", "body"))
            parts = []
            for a, b in chunks(starts):
                hashes, whole, *places = _shared_stretches(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], shared.value, hot.value)
                parts.append((hashes, whole, *(p + starts[a] for p in places)))
            if not sum(len(p[0]) for p in parts):
                continue
            hashes, whole, place, first, last = map(np.concatenate, zip(*parts))
            row = np.searchsorted(starts, place, "right") - 1
            doc = ids[row]
            order = np.lexsort((doc, whole))
            new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
            least = np.empty(len(doc), np.int64)
            least[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            sent = doc == least  # the same document may have it twice: both may be repeats
            begin, end = first - starts[row], last + LENGTH - starts[row]
            known = np.flatnonzero(~sent)
            # Overlapping repeats of a row become one.
            if len(known):
                gap = np.concatenate([[True], (row[known][1:] != row[known][:-1]) | (begin[known][1:] > end[known][:-1])])
                heads = np.flatnonzero(gap)
                tails = np.append(heads[1:], len(known)) - 1
                h = known[heads]
                yield pa.RecordBatch.from_pydict({"gram": hashes[h].view(np.int64), "at": doc[h], "body": bodies[row[h]], "first": begin[h], "last": end[known[tails]], "begin": begin[h], "bytes": pa.nulls(len(h), pa.binary())})
            view, sent = data.tobytes(), np.flatnonzero(sent)
            for k in range(0, len(sent), BLOCK):
                on = sent[k : k + BLOCK]
                texts = pa.array([view[f : t + LENGTH] for f, t in zip(first[on], last[on])], pa.binary())
                yield pa.RecordBatch.from_pydict({"gram": hashes[on].view(np.int64), "at": doc[on], "body": bodies[row[on]], "first": (first - place)[on] + SPREAD, "last": (last - place)[on] + SPREAD, "begin": begin[on], "bytes": texts})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        room = BLOCK

        def found(table: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
            """Repeated spans, and the rows that others may still need to be compared with."""
            at, body, first, last, begin = (table.column(c).to_numpy() for c in ("at", "body", "first", "last", "begin"))
            low, high = order_columns(lay_out(*utf8_binary(table.column("bytes").combine_chunks()), first), at, first, last)
            hit = high >= 0
            spans = {"at": at[hit], "body": body[hit], "begin": (begin + low - first)[hit], "end": (begin + high - first)[hit] + LENGTH}
            return pa.RecordBatch.from_pydict(spans), ~hit | (first < last)

        for batch in batches:
            known = batch.filter(pc.is_null(batch.column("bytes")))
            yield pa.RecordBatch.from_arrays([known.column(c) for c in ("at", "body", "first", "last")], ["at", "body", "begin", "end"])
            held.append(batch.filter(pc.is_valid(batch.column("bytes"))))
            if sum(map(len, held)) < room:
                continue
            table = pa.Table.from_batches(held)
            gram = table.column("gram").to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))  # the last anchor may go on in the next batch
            repeats, needed = found(table.slice(0, cut or len(table)))
            yield repeats
            # If one anchor or string fills the block, its single strings that are known to repeat are let go.
            held = (table.slice(cut) if cut else table.filter(pa.array(needed))).to_batches()
            room = max(BLOCK, 2 * sum(map(len, held)))
        if held and sum(map(len, held)):
            yield found(pa.Table.from_batches(held))[0]

    spans = "at long, body long, begin long, end long"
    sent = rows.select("at", "body", "text").mapInArrow(stretches, STRETCH)
    compared = sent.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, spans)
    gathered = compared.groupBy("at", "body").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    removed = durable(gathered.mapInArrow(_merge_spans, "at long, body long, spans array<struct<begin:long,end:long>>"))
    removed = checked_broadcast(removed, entries=F.size("spans"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, copy, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data, kept, at, end, runs = (text or "").encode(), [], 0, -1, 0
                spans = [{"begin": 0, "end": len(data)}] if copy else spans or []
                for s in sorted(spans, key=lambda s: (s["begin"], s["end"])):
                    if s["begin"] > end:
                        runs += 1
                        kept.append(data[at : s["begin"]])
                    end = max(end, s["end"])
                    at = end
                kept = b"".join([*kept, data[at:]])
                out.append((doc_id, len(data), len(data) - len(kept), runs, kept))
            yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), map(list, zip(*out)))), schema=KEPT)

    joined = every.join(removed, ["at", "body"], "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "copy", "spans")
    return joined.mapInArrow(cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


SPANS = pa.schema([("at", pa.int64()), ("body", pa.int64()), ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the overlapping and touching spans of each document, which leaves a few of some hundred."""
    for batch in batches:
        spans = batch.column("spans")
        # A text has less than 2**32 bytes, so row and byte fit one number, and spans of two rows never touch.
        row = np.repeat(np.arange(len(batch)) << 32, spans.value_lengths().to_numpy())
        begin, end = (row + pc.struct_field(spans.flatten(), name).to_numpy() for name in ("begin", "end"))
        order = np.argsort(begin)
        begin, reach = begin[order], np.maximum.accumulate(end[order])
        heads = np.flatnonzero(np.concatenate([[True], begin[1:] > reach[:-1]])[: len(begin)])
        begin, end = begin[heads], reach[np.append(heads[1:], len(reach)) - 1] if len(heads) else reach
        starts = np.searchsorted(begin, np.arange(len(batch) + 1) << 32).astype(np.int32)
        merged = pa.StructArray.from_arrays([begin & 0xFFFFFFFF, end & 0xFFFFFFFF], ["begin", "end"])
        yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("body"), pa.ListArray.from_arrays(starts, merged)], schema=SPANS)


KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def utf8_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`utf8`, for a binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many an earlier document has in strings of 50, and the SHA-256 of the rest."""
    out = remove_repeats(read(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
