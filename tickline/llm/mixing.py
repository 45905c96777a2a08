"""Mixing sources to target weights with a low-discrepancy schedule.

Each source is a line of equal-token blocks in shuffled document order. A golden-ratio
sequence deals slots to the sources by their shares; the n-th slot of a source takes its
n-th block, starting over after the last one. Neighbouring slots thus hold all sources in
proportion, at every point of the schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickline.llm.common import WORD, columns, durable, order_id, read

#: The golden ratio's fraction times 2**31, made odd, so that 2**31 slots pass before a point comes again.
STEP, PERIOD = 1327217885, 2**31
#: Cells of the unit interval by which points find their source.
CELLS = 4096
#: Runs of documents or slots that are numbered on their own, so that no source is one task.
PARTS_BITS, SLOTS_PER_PART = 10, 65536


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``source_no``, ``target`` and the source's interval ``[low, high)`` of all targets to ``(source, source_size)``.

    Sources in code-point order (null last) take the weights in turn. They share ``share`` times
    all words by weight, but none gets more than ``most`` times its own words; what it can't take
    goes to the others by weight. That is ``min(most * size, level * weight)`` for one level, found
    from running sums over the sources in the order in which they fill up. One row per source.
    """
    everything = W.partitionBy()
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    fills = W.orderBy("full_at", "source_no").rowsBetween(W.unboundedPreceding, -1)
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    before = lambda c: F.coalesce(F.sum(c).over(fills), F.lit(0.0))
    out = (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", turn)
        .withColumn("bound", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("bound") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * float(share) - before("bound")) / (F.sum("weight").over(everything) - before("weight")))
        .withColumn("target", F.least("bound", F.max("level").over(everything) * F.col("weight")))
    )
    upto = F.sum("target").over(W.orderBy("source_no"))
    total = F.sum("target").over(everything)
    part = lambda c: F.when(total > 0, c / total).otherwise(0.0)
    return out.select("source", "source_no", "source_size", "target", part(upto - F.col("target")).alias("low"), part(upto).alias("high"))


def _places(sized: DataFrame) -> DataFrame:
    """Adds ``start``, the place of a document's first word on its source's line, and (part, place), which names the row."""
    part = F.shiftright("shuffled", 64 - PARTS_BITS)
    inside = W.partitionBy("source_no", "part").orderBy("shuffled", "doc_id", "size")
    rows = sized.withColumn("part", part)
    offsets = rows.groupBy("source_no", "part").agg(F.sum("size").alias("held")).select(
        "source_no", "part",
        F.coalesce(F.sum("held").over(W.partitionBy("source_no").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
    )
    placed = rows.withColumn("place", F.row_number().over(inside)).withColumn("upto", F.sum("size").over(inside.rowsBetween(W.unboundedPreceding, 0)))
    return placed.join(offsets, ["source_no", "part"]).withColumn("start", F.col("offset") + F.col("upto") - F.col("size")).drop("offset", "upto")


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots in order: ``slot``, ``source_no``, ``rank`` within the source (from 0), the ``block`` taken and the ``words`` taken of it.

    A source gets just the slots that its target needs; the last one takes only the words still missing. What the
    sequence has dealt a source too few, by its discrepancy, follows at the end.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = spark.range(int(-(-total // block_words))).select(
        F.col("id").alias("slot"), (((F.col("id") % PERIOD) * STEP % PERIOD) / float(PERIOD)).alias("point")
    )
    # All blocks of a source so many times, then its first words up to the target.
    goal = F.round("target").cast("long")
    blocks = F.ceil(F.col("source_size") / block_words)
    rest = goal % F.col("source_size")
    sized = targets.where("high > low").withColumns({"blocks": blocks, "rest": rest}).withColumn(
        "slots", F.floor(goal / F.col("source_size")) * blocks + F.ceil(F.col("rest") / block_words)
    )
    cell = lambda c: F.floor(F.col(c) * CELLS)
    spans = sized.withColumn("cell", F.explode(F.sequence(cell("low"), cell("high"))))
    dealt = slots.withColumn("cell", cell("point")).join(spans, "cell").where("point >= low and point < high")
    dealt = dealt.select("slot", "source_no", F.floor(F.col("slot") / SLOTS_PER_PART).alias("run"))
    runs = dealt.groupBy("source_no", "run").count()
    earlier = runs.select(
        "source_no", "run",
        F.coalesce(F.sum("count").over(W.partitionBy("source_no").orderBy("run").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
    )
    ranked = dealt.withColumn("rank", F.row_number().over(W.partitionBy("source_no", "run").orderBy("slot")) - 1)
    ranked = ranked.join(earlier, ["source_no", "run"]).select("slot", "source_no", (F.col("rank") + F.col("earlier")).alias("rank"))
    short = sized.join(runs.groupBy("source_no").agg(F.sum("count").alias("dealt")), "source_no", "left").na.fill(0, ["dealt"]).where("dealt < slots")
    added = short.select(F.lit(2**62).alias("slot"), "source_no", F.explode(F.sequence("dealt", F.col("slots") - 1)).alias("rank"))
    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest") % block_words > 0)
    return ranked.unionByName(added).join(sized.select("source_no", "blocks", "slots", "rest"), "source_no").where("rank < slots").select(
        "slot", "source_no", "rank", (F.col("rank") % F.col("blocks")).alias("block"), F.when(last, F.col("rest") % block_words).otherwise(block_words).alias("words")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 64, seed: int = 11
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` (words its source should give) and ``taken`` (words that the
    schedule takes, repeats counted). A source's taken words are its target, rounded. No document
    is taken more than ``most`` times, rounded up.
    A null source is a source of its own; repeated rows are documents of their own; equal seeds
    give equal mixes. An empty table gives an empty result.
    """
    sized = durable(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), order_id("doc_id")).alias("shuffled"),
    ))
    targets = durable(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    of_source = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select("d.*", "source_no", "source_size", "target")
    placed = _places(of_source)
    last = F.floor((F.col("start") + F.greatest(F.col("size"), F.lit(1)) - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
    # Where the piece begins and ends in its block; a slot takes the block's first words.
    begin = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    slots = schedule(targets, block_words).groupBy("source_no", "block", "words").agg(F.count("*").alias("times"))
    times = slots.groupBy("source_no", "block").agg(
        F.sum(F.when(F.col("words") == block_words, F.col("times"))).alias("times"), F.max(F.when(F.col("words") < block_words, F.col("words"))).alias("part_of")
    )
    inside = (end - begin) * F.coalesce("times", F.lit(0)) + F.greatest(F.least(end, F.coalesce("part_of", F.lit(0))) - begin, F.lit(0))
    return (
        pieces.join(times, ["source_no", "block"], "left").withColumn("inside", inside)
        .groupBy("source_no", "part", "place", "doc_id", "source", "size", "source_size", "target")
        .agg(F.sum("inside").cast("long").alias("taken"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents that the mix takes words from, with ``taken``; see :func:`mix_sources` for the settings.

    Rows with one id get the most that the mix takes of one of them. Rows without an id are known by their source and text.
    """
    own = columns(docs, "taken")
    named = docs.select(*own, F.coalesce("doc_id", F.xxhash64("source", "text")).alias("_mixed"))
    mix = mix_sources(named.select(F.col("_mixed").alias("doc_id"), "source", "text"), **settings)
    taken = mix.where("taken > 0").groupBy(F.col("doc_id").alias("_mixed")).agg(F.max("taken").alias("taken"))
    return named.join(taken, "_mixed").select(*own, "taken")


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: weights 5, 2, 1 in turn, one and a half times all words, no source more than twice."""
    return mix_sources(read(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
