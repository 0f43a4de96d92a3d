"""A keyed table written as per-batch changes.

Each micro-batch writes the rows it changed (absolute values, not deltas; one
row per key) under ``<path>/batch_id=<n>/``.  The table is the latest row per
key over all committed batches.  Writes cost the size of the change, not of the
table; a replayed batch overwrites its own folder with the same rows.

From time to time the table as of a batch is written to ``<path>/merged/batch_id=<n>/``.
Readers start from the newest such copy and skip the changes that it holds, so
reading does not slow down with the age of a stream.  Older folders are not
removed; whoever owns the table may delete those up to the newest copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sinks.commits import is_committed, list_folders


#: Batches between two merged copies.
MERGE_EVERY = 100


class ChangelogTable:
    """Latest value per key, assembled from per-batch change folders."""

    def __init__(self, spark: SparkSession, path: str, key: list[str],
                 merge_every: int = MERGE_EVERY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.merge_every = merge_every

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows, and a merged copy when it is due."""
        changes.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        copy = f"{self.path}/merged/batch_id={batch_id}"
        if (batch_id + 1) % self.merge_every == 0 and not is_committed(self.spark, copy):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema)
            self.read(columns).write.mode("overwrite").parquet(copy)

    def _complete(self, folder: str, after: int = -1) -> Iterator[int]:
        """Batches beyond ``after`` with a complete table in ``folder``, newest first."""
        batches = (int(name.removeprefix("batch_id="))
                   for name in list_folders(self.spark, folder, "batch_id="))
        return (n for n in sorted(batches, reverse=True)
                if n > after and is_committed(self.spark, f"{folder}/batch_id={n}"))

    def read(self, schema: str) -> DataFrame:
        """The current table: for each key, its row from the latest batch."""
        merged = next(self._complete(f"{self.path}/merged"), -1)
        parts = [(f"{self.path}/merged", [merged] if merged >= 0 else []),
                 (self.path, list(self._complete(self.path, merged)))]
        tables = [self.spark.read.schema(f"{schema}, batch_id bigint").option("basePath", folder)
                  .parquet(*[f"{folder}/batch_id={n}" for n in batches])
                  for folder, batches in parts if batches]
        if not tables:
            return self.spark.createDataFrame([], schema)
        changes = reduce(DataFrame.unionByName, tables)
        values = [c for c in changes.columns if c not in self.key and c != "batch_id"]
        if sum(len(batches) for _, batches in parts) == 1:
            # A single batch has each key once, so no shuffle is needed to find the latest row.
            return changes.select(*self.key, *values)
        latest = F.max_by(F.struct(*values), "batch_id")
        return (changes.groupBy(*self.key).agg(latest.alias("_v"))
                .select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values]))
