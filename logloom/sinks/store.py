"""Versioned table stores on a shared file system.

``SnapshotStore`` keeps a keyed table as of every run.  Rows lie in buckets by
the hash of their key.  A run writes the buckets that it changes, under
``<path>/run_id=<id>/``, and its entry in the commit log names, for every bucket,
the run that wrote it last.  The last entry is the current table, whatever the
run ids.  A run id that is committed is not written again, so a rerun changes
nothing, and a failed run never becomes current.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.session import checkpoint_root
from logloom.sinks.commits import CommitLog, list_folders

#: Column, and folder prefix, of a row's bucket.
BUCKET = "store_bucket"


class SnapshotStore:
    """A keyed table as of each run id.

    ``buckets`` counts for a new store; an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | list[str], buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.log = CommitLog(spark, f"{self.path}/_commits")
        last = self.log.last()
        self.buckets = buckets if last is None else last["buckets"]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def runs(self) -> list[str]:
        """Committed run ids in the order of their commits."""
        return [entry["run_id"] for entry in self.log.entries()]

    def has(self, run_id: str) -> bool:
        """Whether a run is committed."""
        return self.log.find(run_id) is not None

    def table_of(self, entry: dict, buckets: set[str] | None = None) -> DataFrame:
        """The table of an entry, or some of its buckets."""
        schema = StructType.fromJson(json.loads(entry["schema"]))
        folders: dict[str, list[str]] = {}
        for bucket, run_id in entry["parts"].items():
            if buckets is None or bucket in buckets:
                folders.setdefault(run_id, []).append(f"{self.path}/run_id={run_id}/{BUCKET}={bucket}")
        tables = [self.spark.read.schema(schema).parquet(*paths) for paths in folders.values()]
        return reduce(DataFrame.union, tables) if tables else self.spark.createDataFrame([], schema)

    def read(self, run_id: str) -> DataFrame:
        """The table as committed by ``run_id``."""
        entry = self.log.find(run_id)
        if entry is None:
            raise KeyError(f"no committed run {run_id!r}")
        return self.table_of(entry)

    def current(self) -> DataFrame | None:
        """The latest committed table, or None for an empty store."""
        last = self.log.last()
        return None if last is None else self.table_of(last)

    def _written(self, run_id: str) -> dict[str, str]:
        """The buckets that a run has written, each with the run id."""
        return {name.removeprefix(f"{BUCKET}="): run_id for name in
                list_folders(self.spark, f"{self.path}/run_id={run_id}", f"{BUCKET}=")}

    def _commit(self, run_id: str, parts: dict[str, str], schema: StructType, **facts) -> None:
        self.log.add(run_id, parts=parts, schema=schema.json(), buckets=self.buckets, **facts)

    def _write_buckets(self, table: DataFrame, run_id: str) -> dict[str, str]:
        (table.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/run_id={run_id}"))
        return self._written(run_id)

    def write(self, table: DataFrame, run_id: str, **facts) -> DataFrame:
        """Commit ``table`` as run ``run_id`` unless that run is committed.

        ``facts`` are kept in the run's entry in the log.
        """
        if not self.has(run_id):
            self._commit(run_id, self._write_buckets(table, run_id), table.schema, **facts)
        return self.read(run_id)

    def write_runs(self, tables: DataFrame, run_ids: list[str], **facts) -> None:
        """Commit several new runs in order, given whole tables with a column ``run_id``.

        A run without rows in ``tables`` repeats the table before it.  All tables
        are complete before the first run is committed.
        """
        (tables.withColumn(BUCKET, self._bucket()).hint("rebalance", "run_id", BUCKET)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id", BUCKET).parquet(self.path))
        last = self.log.last()
        parts = {} if last is None else last["parts"]
        for run_id in run_ids:
            parts = self._written(run_id) or parts
            self._commit(run_id, parts, tables.drop("run_id").schema, **facts)

    def upsert(self, rows: DataFrame, run_id: str, **facts) -> DataFrame:
        """Insert or replace ``rows`` by key; other rows of the store stay.

        Only the buckets that hold a key of ``rows`` are read and written.
        """
        last = self.log.last()
        if last is None or self.has(run_id):
            return self.write(rows, run_id, **facts)
        checkpoint_root(self.spark)
        rows = rows.checkpoint()
        touched = {str(row[0]) for row in rows.select(self._bucket()).distinct().collect()}
        before = self.table_of(last, touched)
        merged = before.join(rows.select(*self.key), self.key, "left_anti").select(*before.columns)
        parts = self._write_buckets(merged.unionByName(rows.select(*before.columns)), run_id)
        self._commit(run_id, {**last["parts"], **parts}, before.schema, **facts)
        return self.read(run_id)


def accumulate_counters(store: SnapshotStore, deltas: DataFrame, batch_id: int,
                        value: str = "value") -> DataFrame:
    """Add per-key deltas to the stored counters as the snapshot of ``batch_id``.

    A key absent from the store starts at zero.  The new snapshot is the
    previous one plus the deltas, summed per key; a batch id that is already
    committed is not applied again, so a replayed batch never counts twice.
    Counter tables hold one row per key (metric and name), so rewriting the
    snapshot costs the number of counters, not the number of events.
    """
    run_id = f"{batch_id:012d}"
    if store.has(run_id):
        return store.read(run_id)
    current = store.current()
    merged = deltas if current is None else current.unionByName(deltas)
    totals = merged.groupBy(*store.key).agg(F.sum(value).alias(value))
    return store.write(totals, run_id)
