"""Delivery audits across the order, purchase and chat topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.plans.orders import batch_start
from logloom.session import table_path
from logloom.sources.messages import distinct_messages, read_messages

MESSAGE_TABLES = ("order_messages", "purchase_messages", "text_messages")

#: Arrival-batch length per topic in seconds; other topics use the default.
BATCH_SECONDS = {"shop_events": 20}
DEFAULT_BATCH_SECONDS = 10


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct messages, repeats and offset span."""
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("offset").alias("messages"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
            .select("topic", "partition", "rows", "messages",
                    (F.col("rows") - F.col("messages")).alias("repeats"),
                    "min_offset", "max_offset"))


def _batch_start_by_topic(batch_seconds: dict[str, int], default: int) -> F.Column:
    expr = batch_start("ts", default)
    for topic, seconds in batch_seconds.items():
        expr = F.when(F.col("topic") == topic, batch_start("ts", seconds)).otherwise(expr)
    return expr


def offset_report(messages: DataFrame, batch_seconds: dict[str, int] | None = None,
                  default_seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """First offset and message count per (topic, arrival batch, partition)."""
    seconds = BATCH_SECONDS if batch_seconds is None else batch_seconds
    distinct = distinct_messages(messages.select("topic", "partition", "offset", "ts"))
    return (distinct.withColumn("batch_start", _batch_start_by_topic(seconds, default_seconds))
            .groupBy("topic", "batch_start", "partition")
            .agg(F.min("offset").alias("from_offset"), F.count(F.lit(1)).alias("messages")))


def all_messages(spark: SparkSession, tables_dir: str,
                 tables: tuple[str, ...] = MESSAGE_TABLES) -> DataFrame:
    """The message tables as one envelope table."""
    return reduce(DataFrame.unionByName,
                  [read_messages(spark, table_path(tables_dir, t)) for t in tables])


def redelivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat deliveries per topic partition over the three topics."""
    return redelivery_report(all_messages(spark, tables_dir).select("topic", "partition", "offset"))


def offset_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First offset per batch and partition over the three topics."""
    return offset_report(all_messages(spark, tables_dir))
