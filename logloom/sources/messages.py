"""Message envelopes as delivered by a topic: topic, partition, offset, ts, value.

A message can be delivered more than once; every delivery repeats the whole
row, so (topic, partition, offset) identifies a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_KEY = ("topic", "partition", "offset")
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, value string"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a message table with the envelope columns."""
    return spark.read.parquet(path).select("topic", "partition", "offset", "ts", "value")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message key.

    Deliveries of one message are identical rows, so whichever is kept is
    the message.  Project to the needed columns (and filter) before calling
    this: it is a shuffle on the key.
    """
    return messages.dropDuplicates(list(MESSAGE_KEY))
