"""File-backed streaming sources."""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logloom.sources.messages import MESSAGE_SCHEMA

#: Keeps stream state on disk, where it may outgrow memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Offsets whose deliveries are remembered in one state row; a power of two.
OFFSETS_PER_BLOCK = 1 << 16


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_files(spark: SparkSession, path: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``path`` (or the single file ``path``).

    New files dropped into the folder are picked up by later micro-batches.
    A single file is addressed through a one-name glob, since a file stream
    otherwise expects a folder.
    """
    source = path
    if _is_file(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        source = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_messages(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message envelopes from files."""
    return stream_files(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def stream_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str]) -> DataFrame:
    """Subscribe to topics from the earliest offset as message envelopes.

    Needs the Kafka connector on the classpath; message keys are ignored.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest").load()
            .selectExpr("topic", "partition", "offset", "timestamp AS ts",
                        "CAST(value AS STRING) AS value"))


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """Each message of a stream once, however late it or its repeats arrive.

    Topic partitions are read at different speeds and files come late, so no
    arrival time tells that a message cannot follow.  The state therefore marks
    every offset that was seen, for good, in one row per block of neighbouring
    offsets.  A block without gaps takes a few bytes, any other at most one bit
    per offset.
    """
    messages.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    columns = messages.columns
    block = F.shiftright("offset", OFFSETS_PER_BLOCK.bit_length() - 1)

    def first_deliveries(key: tuple, chunks: Iterator[pd.DataFrame],
                         state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.zeros(OFFSETS_PER_BLOCK, bool)
        if state.exists:
            seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool)
        for rows in chunks:
            place = rows["offset"].to_numpy() % OFFSETS_PER_BLOCK
            new = ~seen[place] & ~rows["offset"].duplicated().to_numpy()
            seen[place] = True
            yield rows.loc[new, columns]
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    return (messages.withColumn("_block", block).groupBy("topic", "partition", "_block")
            .applyInPandasWithState(first_deliveries, messages.schema, "seen binary", "append",
                                    GroupStateTimeout.NoTimeout))
