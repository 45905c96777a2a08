"""Removal of lines that an earlier document already has.

The keys seen so far lie in sorted runs. Documents come in batches by ascending id; the first
holders of a batch's keys are merge-joined against the runs, and the keys found in none become
a new run. When a level has ``fan_in`` runs, they are merged into one run of the next level, so
a batch meets few runs however many batches came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.common import SPACES, ascii_lower, columns, durable, order_id, read, wide_hash
from tickline.runtime import new_run_dir

KEY = ["h1", "h2"]


class KeyRuns:
    """Levelled sorted runs of line keys ``h1, h2`` with the first ``owner`` of each."""

    def __init__(self, spark: SparkSession, fan_in: int = 2):
        self.spark, self.fan_in = spark, fan_in
        self.folder = new_run_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, keys: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        keys.repartition(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def all(self) -> DataFrame | None:
        """Every key with its owner, or None before the first run."""
        paths = [p for level in self.levels for p in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, firsts: DataFrame) -> None:
        """Adds the keys of ``firsts`` that no run has, and merges full levels."""
        seen = self.all()
        self._write(firsts if seen is None else firsts.join(seen.hint("merge"), KEY, "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._write(self.spark.read.parquet(*full), level + 1)
            level += 1


def drop_seen_lines(docs: DataFrame, min_chars: int = 10, batches: int = 3, fan_in: int = 2) -> DataFrame:
    """Drops every line whose key an earlier document (by ``doc_id``) has.

    A key is the line without white space at its ends, with A-Z lower-cased; keys under
    ``min_chars`` code points always stay. Within its first document a line may repeat.
    Returns one row per input row: its columns, with ``text`` replaced by the lines that stay, and
    ``n_lines`` and ``n_dropped`` added. A null or empty text is one empty line. Rows with the same id are one document; rows without an id
    are one document after all others. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    own = columns(docs, "text", "n_lines", "n_dropped")
    rows = docs.select(F.struct(*own).alias("own"), F.coalesce("text", F.lit("")).alias("text"), order_id("doc_id").alias("at"))
    rows = rows.withColumn("body", F.xxhash64("text"))
    split = F.split("text", "\n")
    key = ascii_lower(F.trim(F.col("line"), F.lit(SPACES)))
    h1, h2 = wide_hash(F.col("key"))
    lines = durable(
        rows.select("at", "body", F.posexplode(split).alias("pos", "line")).select("at", "body", "pos", key.alias("key"))
        .where(F.length("key") >= min_chars).select("at", "body", "pos", h1.alias("h1"), h2.alias("h2"))
    )
    cuts = lines.agg(F.percentile_approx("at", [i / batches for i in range(1, batches)], 1000)).first()[0] if batches > 1 else None
    bounds = [None, *sorted(set(cuts or [])), None]
    runs = KeyRuns(spark, fan_in)
    for low, high in zip(bounds, bounds[1:]):
        batch = lines if low is None else lines.where(F.col("at") > low)
        batch = batch if high is None else batch.where(F.col("at") <= high)
        runs.add(batch.groupBy(*KEY).agg(F.min("at").alias("owner")))
    owned = runs.all().select(*KEY, F.col("owner").alias("at"))
    # Joined by key and document, so a line that every document has is still many small groups.
    dropped = lines.join(owned, [*KEY, "at"], "left_anti").groupBy("at", "body").agg(F.collect_set("pos").alias("gone"))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.coalesce("gone", F.array().cast("array<int>"))),
        lambda i: F.get("_lines", i),
    )
    out = rows.join(dropped, ["at", "body"], "left").withColumn("_lines", split)
    return out.select(
        "own.*", F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many an earlier document has, and the SHA-256 of the rest."""
    out = drop_seen_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
