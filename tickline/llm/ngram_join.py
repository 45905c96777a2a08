"""Links documents whose sets of word n-grams are alike, by the Jaccard measure, and groups them.

N-grams are hashed into groups, and how many fall into each group makes a document a point. The
smaller counts of two points, summed, bound their shared n-grams from above, for single points as
for boxes around many. A packed R-tree over the points finds the pairs that may be alike; only
those are compared n-gram by n-gram.

One tree over a corpus would not do: boxes in so many dimensions overlap nearly everywhere. So
documents first meet exactly: two alike sets differ in at most H n-grams. Dealt into more than H
groups, they agree in a whole group at least. Documents that share a whole group form clusters, and
trees are searched within clusters, in blocks of bounded size. A shared passage can tie many
documents that are otherwise unlike, so a first search has the points alone, which are small; texts
are sent and compared only where the bound leaves room for a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrow import chunks, mix, utf8, words
from tickline.llm.common import checked_broadcast, durable, read
from tickline.llm.components import components
from tickline.llm.hash_filter import hash_filter, may_hold

#: Points in a box, and documents in a block.
BOX, BLOCK = 32, 4096
#: The bits of a key that name its size class; there are fewer than 128.
CLASS = np.uint64(127)


def ngram_sets(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of all rows, sorted within each row, and how many each row has."""
    hashes, n = words(data, starts)
    first = np.concatenate([[0], np.cumsum(n)])
    rows = len(n)
    count = np.where(n >= length, n - length + 1, (n > 0).astype(np.int64))
    of = np.repeat(np.arange(rows), count)
    place = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + first[of]
    grams = np.zeros(len(of), np.uint64)
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    for k in range(length):  # rows with fewer words are one n-gram of all their words
        grams = mix(grams + np.where(place + k < first[of + 1], padded[place + k], np.uint64(0)) + np.uint64(k + 1))
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], np.bincount(of[new], minlength=rows)


def group_counts(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points of all rows, one after the other, and the dimensions of each.

    Dimensions are a power of two that leaves at most four n-grams to a group on average, so that
    bounds stay sharp for long texts; counts then fit into a byte.
    """
    bits = np.ceil(np.log2(np.maximum(n, 64) / 4)).astype(np.int64)
    dims = 1 << bits
    of = np.repeat(np.arange(len(n)), n)
    at = (np.cumsum(dims) - dims)[of] + (grams >> (64 - bits[of]).astype(np.uint64)).astype(np.int64)
    return np.bincount(at, minlength=dims.sum()).astype(np.uint8), dims


def one_space(points: list[np.ndarray]) -> np.ndarray:
    """Points of different dimensions in the fewest of them: neighbouring groups are added up."""
    dims = min(len(p) for p in points)
    return np.stack([p.reshape(dims, -1).sum(axis=1, dtype=np.int32) for p in points])


class Groups:
    """How many groups a set of each size is dealt into, so that alike sets agree in one."""

    def __init__(self, percent: int):
        if not 70 <= percent <= 100:
            raise ValueError("the least likeness must be between 70 and 100 percent")
        self.percent = percent
        lows = [1, 2]
        while lows[-1] < 2**40:
            lows.append(max(lows[-1] + 1, lows[-1] * 3 // 2))
        self.lows = np.array(lows)
        most = (self.lows[1:] - 1) * (100 + percent) // percent  # n-grams of two alike sets of a class, together
        self.differ = most * (100 - percent) // (100 + percent)
        # Some more groups than differences, as a few groups stay empty and tell nothing.
        self.groups = np.where(self.differ > 0, self.differ + self.differ // 5 + 3, 0)

    def keys(self, grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all rows' groups, and how many each row has: in its own size class, and in the one below if alike sets may lie there.

        The last bits of a key hold the size class.
        """
        own = np.searchsorted(self.lows, n, "right") - 1
        below = (n > 0) & (-(-n * self.percent // 100) < self.lows[np.maximum(own, 0)])
        found, rows, kinds = [], [], []
        for kind, in_use in ((own, n > 0), (own - 1, below)):
            size = np.where(in_use, self.groups[np.maximum(kind, 0)], 0)
            base = np.cumsum(size) - size
            of = np.repeat(np.arange(len(n)), n)
            used = size[of] > 0
            of, own_grams = of[used], grams[used]
            group = ((own_grams >> np.uint64(24)) % size[of].astype(np.uint64)).astype(np.int64)
            held = np.zeros(size.sum(), np.uint64)
            np.add.at(held, base[of] + group, own_grams)
            row = np.repeat(np.arange(len(n)), size)
            number = np.arange(len(row)) - base[row]
            label = (kind[row].astype(np.uint64) << np.uint64(48)) + number.astype(np.uint64)
            filled = held != 0
            found.append(mix(held + mix(label + np.uint64(1)))[filled])
            rows.append(row[filled])
            # Sets with so few filled groups that all may differ meet under one key of their class.
            few = np.flatnonzero((size > 0) & (np.bincount(row[filled], minlength=len(n)) <= self.differ[np.maximum(kind, 0)]))
            found.append(mix((kind[few].astype(np.uint64) << np.uint64(48)) + np.uint64(2**40)))
            rows.append(few)
            kinds += [kind[r] for r in rows[-2:]]
        row = np.concatenate(rows)
        order = np.argsort(row, kind="stable")
        keys = (np.concatenate(found) & ~CLASS) | (np.concatenate(kinds).astype(np.uint64) & CLASS)
        return keys[order], np.bincount(row, minlength=len(n))


class PackedTree:
    """A two-level R-tree over points of group counts, packed in order of size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points[:, 0], sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.cuts = np.arange(0, len(sizes), BOX)
        self.tops = np.maximum.reduceat(self.points, self.cuts, axis=0)

    def may_share(self, point: np.ndarray, size: int, least: int, percent: int) -> np.ndarray:
        """Rows of at least ``least`` n-grams whose points leave room for enough n-grams shared with ``point``."""
        low, high = np.searchsorted(self.sizes, (least, size * 100 // percent + 1))
        boxes = np.arange(low // BOX, -(-high // BOX))
        need = (size + self.sizes[self.cuts[boxes]]) * percent / (100 + percent)
        boxes = boxes[np.minimum(self.tops[boxes], point).sum(axis=1, dtype=np.int32) >= need]
        if not len(boxes):
            return boxes
        # Reading a stretch of rows takes a quarter of the time that gathering single boxes does.
        at = slice(max(low, boxes[0] * BOX), min(high, (boxes[-1] + 1) * BOX))
        need = (size + self.sizes[at]) * percent / (100 + percent)
        return self.order[at][np.minimum(self.points[at], point).sum(axis=1, dtype=np.int32) >= need]


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of all their n-grams."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared) > 0


def block_links(
    ids: list[int], left: np.ndarray, sizes: np.ndarray, points: np.ndarray, percent: int, alike: Callable[[int, int], bool] = lambda a, b: True
) -> list[tuple[int, int]]:
    """Links that join all alike rows of a block; those that link what is joined already are left out.

    Rows whose points leave room for a link are linked if ``alike`` says so. ``left`` marks the rows of
    the first of two blocks; if any is set, only pairs across the blocks count.
    """
    across = left.any() and not left.all()
    probes = np.flatnonzero(left) if across else np.arange(len(sizes))
    within = np.flatnonzero(~left) if across else probes
    tree, part, links = PackedTree(points[within], sizes[within]), np.arange(len(sizes)), []
    for k in probes:
        size = int(sizes[k])
        near = within[tree.may_share(points[k], size, -(-size * percent // 100) if across else size, percent)]  # the smaller finds the larger
        while len(near := near[part[near] != part[k]]):
            other, near = near[0], near[1:]
            if alike(k, other):
                links.append((ids[k], ids[other]))
                part[part == part[other]] = part[k]
    return links


BLOCK_KEY = ["component", "i", "j"]


def in_blocks(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of every cluster in pairs of blocks of bounded size, each pair in one task, together.

    ``members`` gives each ``doc_id, component`` its block ``own``, the number of ``blocks`` and how many of them ``lead``:
    those meet all blocks, the others only them.
    """
    paired = rows.join(checked_broadcast(members), "doc_id")
    meets = F.when(F.col("own") < F.col("lead"), F.col("blocks")).otherwise(F.col("lead"))
    paired = paired.withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1)))
    blocks = F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") < F.col("other")).alias("left")
    return paired.select("component", *blocks, *rows.columns).repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY)


def links_of_blocks(rows: DataFrame, members: DataFrame, find: Callable[..., list[tuple[int, int]]]) -> DataFrame:
    """The links ``a, b`` that ``find`` reports for each pair of blocks, given ``left`` and the columns of ``rows`` as tuples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None

        def links() -> pa.RecordBatch:
            found = find(*zip(*held))
            return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:3] != at:
                    yield links()
                    held = []
                at = row[:3]
                held.append(row[3:])
        if held:
            yield links()

    return in_blocks(rows, members).mapInArrow(run, "a long, b long")


def links_of_clusters(rows: DataFrame, clusters: DataFrame, find: Callable[..., list[tuple[int, int]]]) -> DataFrame:
    """Links that join all rows of a cluster (``doc_id, component``) which ``find`` can link, directly or by way of others.

    First, one block of each cluster meets all its blocks. In a large group of near copies that joins nearly
    every row to the same part, and rows of one part need not meet again. So then only the rows outside the
    cluster's largest part meet all others, and the work grows with the cluster, not with its square.
    """
    block = lambda blocks: F.pmod(F.xxhash64("doc_id"), blocks)
    several = lambda n: F.ceil(F.col(n) / BLOCK)
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    members = durable(clusters.join(sizes, "component").select("doc_id", "component", several("n").alias("blocks")))
    first = durable(links_of_blocks(rows, members.withColumns({"own": block(F.col("blocks")), "lead": F.lit(1)}), find))
    large = members.where("blocks > 1").select("doc_id", "component")
    if large.isEmpty():
        return first
    parts = components(first).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    large = durable(large.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id")))
    counted = large.groupBy("component", "part").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"), F.max("n").alias("joined"), F.sum("n").alias("n")
    )
    counted = counted.where("joined < n").withColumn("n", F.col("n") - F.col("joined"))
    counted = counted.select("component", "largest", several("n").alias("lead"), several("joined").alias("rest"))
    own = F.when(F.col("part") == F.col("largest"), F.col("lead") + block(F.col("rest"))).otherwise(block(F.col("lead")))
    left = durable(large.join(counted, "component").select("doc_id", "component", own.alias("own"), "lead", (F.col("lead") + F.col("rest")).alias("blocks")))
    return first.union(links_of_blocks(rows, left, find))


def link_documents(docs: DataFrame, length: int = 3, percent: int = 90) -> DataFrame:
    """Groups documents that are linked by sharing ``percent`` of their distinct word n-grams.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest id that links lead to. Words are split at white space, A-Z lower-cased. A text with fewer
    than ``length`` words is one n-gram; one without words, or a null text, links to nothing. Rows
    without an id get a null component. An empty table gives an empty result.
    """
    spark, groups = docs.sparkSession, Groups(percent)

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            for a, b in chunks(starts):
                grams, n = ngram_sets(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], length)
                cuts = np.concatenate([[0], np.cumsum(n)])
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(g, dtype=np.uint64)]) for g in (grams, mix(grams + np.uint64(9)))]
                keys, each = groups.keys(grams, n)
                points, dims = group_counts(grams, n)
                ends = np.concatenate([[0], np.cumsum(dims)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a), "n": n.astype(np.int64),
                    **{f"s{k}": (s[cuts[1:]] - s[cuts[:-1]]).view(np.int64) for k, s in enumerate(sums)},
                    "keys": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(each)]).astype(np.int32), keys.view(np.int64)),
                    "point": pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(points)]),
                })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    outlined = durable(rows.mapInArrow(outlines, "doc_id long, n long, s0 long, s1 long, keys array<long>, point binary"))
    named = outlined.where("doc_id is not null and n > 0")
    same = named.groupBy("n", "s0", "s1").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    same = checked_broadcast(durable(same.drop("last")))

    # One document stands for all with its set. Few keys are found in several sets; only those are joined.
    standing = named.join(same, ["n", "s0", "s1"], "left").where("first is null or doc_id = first").select("doc_id", "keys")
    repeated = durable(standing.select(F.explode("keys").alias("hash")).groupBy("hash").count().where("count > 1").select("hash"))
    bits = spark.sparkContext.broadcast(hash_filter(repeated))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").flatten().to_numpy()
            ids = np.repeat(batch.column("doc_id").to_numpy(), batch.column("keys").value_lengths().to_numpy())
            held = may_hold(bits.value, keys.view(np.uint64))
            yield pa.RecordBatch.from_pydict({"doc_id": ids[held], "key": keys[held]})

    # Each key ties its documents to the first of them.
    standing = durable(standing.mapInArrow(likely, "doc_id long, key long").join(repeated.withColumnRenamed("hash", "key"), "key"))
    pivots = standing.groupBy("key").agg(F.min("doc_id").alias("b"))
    # A document is a node of its own in each size class, so that clusters hold sets of like size only.
    # Should two nodes have one hash, their clusters are searched as one, with the same links.
    node = lambda doc_id: F.xxhash64(doc_id, F.col("key").bitwiseAND(int(CLASS)))
    tied = durable(standing.join(pivots, "key").select("doc_id", node("doc_id").alias("a"), node("b").alias("b")).distinct())
    clusters = tied.select("doc_id", F.col("a").alias("node")).distinct().join(components(tied.select("a", "b")), "node")

    def near(left: tuple, ids: tuple, sizes: tuple, points: tuple) -> list[tuple[int, int]]:
        return block_links(list(ids), np.array(left), np.array(sizes), one_space([np.frombuffer(p, np.uint8) for p in points]), percent)

    def linked_texts(left: tuple, ids: tuple, texts: tuple) -> list[tuple[int, int]]:
        data, starts = utf8(pa.array(texts, pa.string()))
        sets: list[np.ndarray] = []
        points: list[np.ndarray] = []
        for a, b in chunks(starts):
            grams, n = ngram_sets(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], length)
            counts, dims = group_counts(grams, n)
            sets += np.split(grams, np.cumsum(n)[:-1])
            points += np.split(counts, np.cumsum(dims)[:-1])
        sizes = np.array([len(s) for s in sets])
        return block_links(list(ids), np.array(left), sizes, one_space(points), percent, lambda a, b: alike(sets[a], sets[b], percent))

    # Texts take less room than their sets, which are made anew where they are compared.
    close = components(links_of_clusters(named.select("doc_id", "n", "point"), clusters.select("doc_id", "component"), near))
    links = links_of_clusters(rows, close.withColumnRenamed("node", "doc_id"), linked_texts)
    linked = components(links)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first"))
    return (
        outlined.drop("keys", "point").join(same, ["n", "s0", "s1"], "left").withColumn("first", F.coalesce("first", "doc_id"))
        .join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are linked to one with a smaller id; rows without an id stay."""
    linked = link_documents(docs, length, percent).where("component_id < doc_id").select(F.col("doc_id").alias("_linked")).distinct()
    return docs.join(checked_broadcast(durable(linked)), F.col("doc_id") == F.col("_linked"), "left_anti")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(read(spark, tables_dir, "documents"))
