"""Readers for line-oriented inputs.

Every raw input is a table of text lines (column ``value``), optionally with
extra columns such as a landing date or a message envelope.  Lines stored as
Parquet keep those columns; plain text files give ``value`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table as it is."""
    return spark.read.parquet(path)


def read_lines(spark: SparkSession, path: str, *extra_columns: str) -> DataFrame:
    """Read one row per line with column ``value`` (plus ``extra_columns``).

    Parquet inputs are pruned to the requested columns at the scan; any other
    path is read as plain text.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("value", *extra_columns)
    if extra_columns:
        raise ValueError("plain text inputs carry only the line text")
    return spark.read.text(path)
