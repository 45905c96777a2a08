"""Versioned folders of a streaming run, of which only the newest are kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickline.streaming.runner import versioned


class Versions:
    """Tables ``root/batch_id=N``, one for each micro-batch (or one for several, in folders below it).

    A micro-batch reads the version before its own; once it runs, still older ones serve nothing.
    ``forget`` removes those that this object wrote, and leaves any others alone: after a restart, the
    last versions of the run before stay.
    """

    def __init__(self, root: str):
        self.root = root
        self.written: set[int] = set()

    def path(self, version: int, *names: str) -> str:
        return os.path.join(versioned(self.root, version), *names)

    def write(self, rows: DataFrame, version: int, *names: str) -> None:
        """Writes or, when a micro-batch is replayed, rewrites a table of a version."""
        rows.write.mode("overwrite").parquet(self.path(version, *names))
        self.written.add(version)

    def forget(self, spark: SparkSession, before: int) -> None:
        """Removes what this object wrote for versions under ``before``."""
        for version in sorted(v for v in self.written if v < before):
            folder = spark._jvm.org.apache.hadoop.fs.Path(self.path(version))
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.written.remove(version)
