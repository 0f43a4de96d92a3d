"""Readers and small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import checkpoint_root, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name``; also makes sure that the session can write checkpoints."""
    checkpoint_root(spark)
    return spark.read.parquet(table_path(tables_dir, name))


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove each query's shuffle files at its end, not at some later time."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def checksum_remainder(doc_id: Column, parts: int) -> Column:
    """Stable part number of a document: CRC-32 of its id as text; null ids go to part 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))
