"""Finds benchmark items quoted in documents, also with words replaced.

Fixed masks of 1 and 0 slide over the words of items and documents; the words under the ones
are hashed. A replaced word under a zero leaves the hash as it is, so quotes with substitutions
still meet. Around each hit the item is laid over the document, and the equal words are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.common import SPACES, ascii_lower, checked_broadcast, durable, read

#: Four words count. Where every fourth, third or second word is replaced, one of the masks fits; of items with
#: half their words replaced at random, about one in sixteen has no place where any does.
MASKS = ("1111", "11011", "1101001", "1010101")
SPAN = 7
#: An item of fewer words is found in nearly any text, so only a document that has nothing else quotes it.
SHORTEST = 4
#: Four equal words are often chance, so a document laid over an item counts from this many, or from the least share.
LEAST_EQUAL = 6
#: Words of an item that in a row are a quote by themselves, however long the item is; a quarter may be replaced.
PASSAGE = 13


def _words(text):
    return F.split(F.trim(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(SPACES)), r"[\x20\x09-\x0D]+")


def _seeds(rows: DataFrame, masks: tuple[str, ...] = MASKS, span: int = SPAN) -> DataFrame:
    """A row for each place ``at`` and mask of ``words``, with the hash ``seed``."""
    places = rows.where(F.size("words") >= span).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - span)))
    hashes = [F.xxhash64(F.lit(m), *[F.get("words", F.col("at") + i) for i, c in enumerate(m) if c == "1"]) for m in masks]
    return places.withColumn("seed", F.explode(F.array(*hashes)))


def _short_quotes(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of under SPAN words, which a document quotes by having all their words in a row; under SHORTEST, by having no others."""
    short = durable(items.where((F.size("words") < SPAN) & (F.get("words", F.lit(0)) != "")).select("item_id", "words", F.size("words").alias("n")))
    found = None
    for n in [r.n for r in short.select("n").distinct().collect()]:  # six lengths at most
        own = docs if n >= SHORTEST else docs.where(F.size("words") == n)
        same = _seeds(own, ("1" * n,), n).select("doc_id", "seed", "at").join(_seeds(short.where(F.col("n") == n), ("1" * n,), n).select("seed", "item_id"), "seed")
        quotes = same.groupBy("doc_id", "item_id").agg(F.min("at").alias("start")).select("doc_id", "item_id", F.lit(n).alias("item_words"), F.lit(n).alias("equal_words"), "start")
        found = quotes if found is None else found.unionByName(quotes)
    return found


def _has_passage(same):
    """Whether sorted places hold a stretch of PASSAGE or more, from an equal word to an equal word, with at most a quarter between them replaced."""
    def opens(place, i):
        found = F.lit(False)
        for equal in range(-(-PASSAGE * 3 // 4), PASSAGE + 1):
            found = found | (F.get(same, i + equal - 1) - place + 1).between(PASSAGE, equal * 4 // 3)
        return found

    return F.size(F.filter(same, opens)) > 0


def quoted_items(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5, most_seeds: int = 1_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it quotes.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``equal_words`` (places of the item whose word the
    document has in line with a hit) and ``start`` (word of the document where the item begins; below 0
    if its beginning is cut off), for pairs with at least ``least_share`` equal words or a passage of 13
    words, of which a quarter may be replaced. Items under 7 words need all their words in a row, and under 4 a document without any
    others. Words are split at white space, A-Z lower-cased. Null or empty texts match nothing. Repeated rows count once;
    rows without an id form one document or item.
    """
    items = durable(benchmark.select("item_id", _words(F.col("text")).alias("words")).distinct())
    split = docs.select("doc_id", _words(F.col("text")).alias("words"))
    seeds = _seeds(items).select("seed", "item_id", F.size("words").alias("n"), F.col("at").alias("item_at")).distinct()
    seeds, start = durable(seeds), F.col("at") - F.col("item_at")
    if seeds.count() <= most_seeds:
        hits = _seeds(split).join(F.broadcast(seeds), "seed")
    else:  # the seeds meet in a shuffle, and only the documents that are hit bring their words
        places = _seeds(split).select("doc_id", "seed", "at").join(seeds, "seed").select("doc_id", "item_id", "n", start.alias("at"), F.lit(0).alias("item_at")).distinct()
        hits = places.alias("p").join(split.alias("s"), F.expr("p.doc_id <=> s.doc_id")).select("p.*", "words")
    laid = hits.select(
        "doc_id", "item_id", "n", start.alias("start"), F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n") + F.least(start, F.lit(0))).alias("over")
    ).groupBy("doc_id", "item_id", "n", "start").agg(F.max("over").alias("over"))
    skipped = F.greatest(-F.col("start"), F.lit(0))
    same = F.filter(F.sequence(skipped, F.col("n") - 1), lambda i: F.get("over", i - skipped) == F.get("words", i))
    enough = F.size("same") >= F.least(F.lit(LEAST_EQUAL), least_share * F.col("n"))
    compared = laid.alias("l").join(items.alias("i"), F.expr("l.item_id <=> i.item_id and l.n = size(i.words)"))
    long = (
        compared.select("doc_id", "l.item_id", "n", "start", same.alias("same"))
        .where(enough)
        .groupBy("doc_id", "item_id", F.col("n").alias("item_words"))
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("same")))).alias("equal_words"), F.max_by("start", F.size("same")).alias("start"),
             F.max(_has_passage(F.col("same"))).alias("passage"))
        .where((F.col("equal_words") >= least_share * F.col("item_words")) | F.col("passage"))
        .select("doc_id", "item_id", "item_words", "equal_words", "start")
    )
    short = _short_quotes(split, items)
    return long if short is None else long.unionByName(short)


def drop_quoting(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item. Those without an id are told apart by their texts."""
    name = F.coalesce("doc_id", F.xxhash64("text"))
    found = quoted_items(docs.select(name.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_quoting")).distinct()
    return docs.join(checked_broadcast(durable(found)), name == F.col("_quoting"), "left_anti")


def benchmark_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and how much of it."""
    return quoted_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
