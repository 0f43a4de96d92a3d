"""Streaming jobs: running counts, windowed counts, the order pipeline and landing.

Each ``*_stream`` function builds the streaming DataFrame; ``run_*`` starts it
with a checkpoint and a sink.  The ``*_job`` functions run a stream over a
folder of tables until all available input is processed and return the
resulting table, which is how batch-style callers and tests use them.  In
production the same functions run with a processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.range_lookup import BucketedRanges
from logloom.plans import geo, orders, profiles, purchases, ranking, words
from logloom.session import job_folder, table_path
from logloom.sinks.changelog import ChangelogTable
from logloom.sinks.store import SnapshotStore, accumulate_counters
from logloom.sources.ip_ranges import load_ip_ranges
from logloom.sources.messages import MESSAGE_SCHEMA, read_messages
from logloom.streaming.sources import dedupe_redeliveries, stream_files, stream_messages


def _no_dedupe(df: DataFrame) -> DataFrame:
    return df


def _start(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_changelog(updates: DataFrame, table: ChangelogTable, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a changelog table.

    Without ``trigger`` the query processes what is available and stops.
    """
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: table.write_batch(df, batch_id))
    return _start(writer, checkpoint, trigger)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()


# --- stream builders ----------------------------------------------------------

def teacher_counts_stream(lines: DataFrame) -> DataFrame:
    """Running visits per (subject, teacher) from a stream of URL log lines."""
    return ranking.count_visits(ranking.extract_visits(lines))


def province_hits_stream(lines: DataFrame, ranges: BucketedRanges) -> DataFrame:
    """Running hits per province from a stream of access log lines.

    The range table is static: a stream-static join against the bucketed
    dimension loaded once at start.
    """
    return geo.hits_by_province(ranges.lookup(geo.parse_hits(lines), "ip_num"))


def usage_totals_stream(lines: DataFrame) -> DataFrame:
    """Running duration and uses per (mdn, app id) from a stream of usage lines."""
    return profiles.usage_totals(profiles.kept_usage(profiles.usage_records(lines)))


def word_counts_stream(messages: DataFrame) -> DataFrame:
    """Running occurrences per word from a stream of chat messages."""
    distinct = dedupe_redeliveries(messages)
    return words.word_counts(words.explode_words(distinct, dedupe=_no_dedupe))


def batch_word_counts_stream(messages: DataFrame, seconds: int = 10) -> DataFrame:
    """Occurrences per word per epoch-aligned arrival interval.

    Intervals stay open: a message that is read late still counts where it arrived.
    """
    distinct = dedupe_redeliveries(messages)
    exploded = words.explode_words(distinct, "ts", dedupe=_no_dedupe)
    return (exploded.groupBy(F.window("ts", f"{seconds} seconds"), "word")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("window.start").alias("batch_start"), "word", "cnt"))


def purchase_rollup_stream(messages: DataFrame, seconds: int = 20) -> DataFrame:
    """Purchase quantities per arrival interval, key, partition and block of offsets.

    No state row holds all texts of a group with very many purchases;
    ``purchases.combine_blocks`` joins the blocks when the result is read.
    """
    records = purchases.purchase_records(dedupe_redeliveries(messages),
                                         dedupe=_no_dedupe)
    windowed = records.withColumn("_w", F.window("ts", f"{seconds} seconds"))
    rolled = purchases.combine_by_block(windowed, "_w", *purchases.PURCHASE_KEY)
    return rolled.select(F.col("_w.start").alias("batch_start"), *purchases.PURCHASE_KEY, "partition",
                         "_block", "quantity_concat", "quantity_sum", "messages")


def revenue_counters_stream(messages: DataFrame, ranges: BucketedRanges) -> DataFrame:
    """Running revenue counters (metric, key, value) from a stream of orders."""
    clean = orders.clean_orders(messages, dedupe=dedupe_redeliveries)
    return orders.running_counters(orders.with_province(clean, ranges))


def landing_stream(*message_streams: DataFrame) -> DataFrame:
    """The union of message streams with each message kept once."""
    union = reduce(DataFrame.unionByName,
                   [m.select("topic", "partition", "offset", "ts", "value")
                    for m in message_streams])
    return dedupe_redeliveries(union)


# --- the order pipeline -------------------------------------------------------

class OrderPipeline:
    """Per micro-batch: quarantine rejects, archive accepted orders, update counters.

    The three outputs are written from the same cached batch.  Rejects and
    the archived batch are folders per batch id (overwritten on replay); counters
    are a snapshot per batch id built from the previous one, skipped when
    that batch id is already committed, so a replay never counts twice.
    Batches without an accepted order leave archive and counters untouched.
    """

    REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reject_reason string"
    COUNTER_SCHEMA = "metric string, key string, value double"

    def __init__(self, spark: SparkSession, folder: str, ranges: BucketedRanges):
        self.spark = spark
        self.ranges = ranges
        self.rejects_path = f"{folder}/rejects"
        self.orders = orders.StreamArchive(spark, f"{folder}/archive")
        self.counters = SnapshotStore(spark, f"{folder}/counters", ["metric", "key"], buckets=1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            validated = orders.validate_orders(batch, dedupe=_no_dedupe)
            (validated.where(F.col("reject_reason").isNotNull())
             .write.mode("overwrite").parquet(f"{self.rejects_path}/batch_id={batch_id}"))
            accepted = orders.clean_orders(batch, dedupe=_no_dedupe).persist()
            try:
                if accepted.isEmpty():
                    return
                self.orders.write(accepted, batch_id)
                deltas = orders.running_counters(orders.with_province(accepted, self.ranges))
                accumulate_counters(self.counters, deltas, batch_id)
            finally:
                accepted.unpersist()
        finally:
            batch.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
        distinct = dedupe_redeliveries(
            messages.select("topic", "partition", "offset", "ts", "value"))
        writer = distinct.writeStream.foreachBatch(self.process)
        return _start(writer, checkpoint, trigger)

    def counter_table(self) -> DataFrame:
        current = self.counters.current()
        return current if current is not None else self.spark.createDataFrame(
            [], self.COUNTER_SCHEMA)

    def archive(self) -> DataFrame:
        return self.orders.read()

    def rejects(self) -> DataFrame:
        """The quarantine of rejected messages."""
        return self.spark.read.schema(self.REJECT_SCHEMA).parquet(self.rejects_path)


# --- per micro-batch offset audit ---------------------------------------------

AUDIT_SCHEMA = ("topic string, partition int, from_offset bigint, until_offset bigint, "
                "messages bigint, batch_id bigint")


class OffsetAudit:
    """For each micro-batch: the offset range and message count per topic partition.

    Only partitions that delivered rows in the batch appear.  Each batch is
    written to its own ``batch_id=<n>`` folder, so a replay rewrites it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("topic", "partition")
         .agg(F.min("offset").alias("from_offset"), F.max("offset").alias("until_offset"),
              F.count(F.lit(1)).alias("messages"))
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))

    def start(self, messages: DataFrame, checkpoint: str,
              trigger: str | None = None) -> StreamingQuery:
        writer = messages.select("topic", "partition", "offset").writeStream.foreachBatch(
            self.process)
        return _start(writer, checkpoint, trigger)

    def table(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).option("basePath", self.path).parquet(
            f"{self.path}/batch_id=*")


# --- jobs over a folder of tables -----------------------------------------------

def _run_to_table(spark: SparkSession, updates: DataFrame, key: list[str], schema: str,
                  name: str, folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, name)
    table = ChangelogTable(spark, f"{folder}/table", key)
    _finish(run_changelog(updates, table, f"{folder}/checkpoint"))
    return table.read(schema)


def _ranges(spark: SparkSession, tables_dir: str) -> BucketedRanges:
    return BucketedRanges(load_ip_ranges(spark, table_path(tables_dir, "ip_ranges")))


def running_teacher_counts_job(spark: SparkSession, tables_dir: str,
                               folder: str | None = None) -> DataFrame:
    """Stream the URL log and return the running visit counts."""
    lines = stream_files(spark, table_path(tables_dir, "course_visits"), "value string")
    return _run_to_table(spark, teacher_counts_stream(lines), ["subject", "teacher"],
                         "subject string, teacher string, cnts bigint",
                         "running_teacher_counts", folder)


def running_province_hits_job(spark: SparkSession, tables_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Stream the access log and return running hits per province."""
    lines = stream_files(spark, table_path(tables_dir, "access_log"), "value string")
    return _run_to_table(spark, province_hits_stream(lines, _ranges(spark, tables_dir)),
                         ["province"], "province string, hits bigint",
                         "running_province_hits", folder)


def running_hourly_hits_job(spark: SparkSession, tables_dir: str,
                            folder: str | None = None) -> DataFrame:
    """Stream the access log and return hits per request hour and province.

    A hit counts in its hour however late it comes, also in hours reported before.
    """
    lines = stream_files(spark, table_path(tables_dir, "access_log"), "value string")
    located = _ranges(spark, tables_dir).lookup(geo.parse_hits(lines), "ip_num")
    return _run_to_table(spark, geo.hourly_hits_by_province(located), ["hour", "province"],
                         "hour timestamp, province string, hits bigint",
                         "running_hourly_hits", folder)


def running_usage_totals_job(spark: SparkSession, tables_dir: str,
                             folder: str | None = None) -> DataFrame:
    """Stream the usage log and return running totals per subscriber and app."""
    lines = stream_files(spark, table_path(tables_dir, "usage_log"),
                         "log_date date, value string")
    return _run_to_table(spark, usage_totals_stream(lines), ["mdn", "app_id"],
                         "mdn string, app_id string, total_duration bigint, use_count bigint",
                         "running_usage_totals", folder)


def running_word_counts_job(spark: SparkSession, tables_dir: str,
                            folder: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Stream chat messages and return running word counts."""
    messages = stream_messages(spark, table_path(tables_dir, "text_messages"), files_per_batch)
    return _run_to_table(spark, word_counts_stream(messages), ["word"],
                         "word string, cnt bigint", "running_word_counts", folder)


def batch_word_counts_job(spark: SparkSession, tables_dir: str,
                          folder: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Stream chat messages and return word counts per 10-second arrival batch."""
    messages = stream_messages(spark, table_path(tables_dir, "text_messages"), files_per_batch)
    return _run_to_table(spark, batch_word_counts_stream(messages, 10),
                         ["batch_start", "word"],
                         "batch_start timestamp, word string, cnt bigint",
                         "batch_word_counts", folder)


def batch_purchase_rollup_job(spark: SparkSession, tables_dir: str,
                              folder: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Stream purchases and return the roll-up per 20-second arrival batch."""
    messages = stream_messages(spark, table_path(tables_dir, "purchase_messages"), files_per_batch)
    key = ["batch_start", *purchases.PURCHASE_KEY]
    blocks = _run_to_table(
        spark, purchase_rollup_stream(messages, 20), [*key, "partition", "_block"],
        "batch_start timestamp, user string, category string, product string, price string, "
        "partition int, _block bigint, quantity_concat string, quantity_sum bigint, messages bigint",
        "batch_purchase_rollup", folder)
    return purchases.combine_blocks(blocks, *key).drop("messages")


def running_revenue_job(spark: SparkSession, tables_dir: str,
                        folder: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream order messages and return running revenue counters."""
    messages = stream_messages(spark, table_path(tables_dir, "order_messages"), files_per_batch)
    return _run_to_table(spark, revenue_counters_stream(messages, _ranges(spark, tables_dir)),
                         ["metric", "key"], "metric string, key string, value double",
                         "running_revenue", folder)


def run_order_pipeline(spark: SparkSession, tables_dir: str, folder: str,
                       files_per_batch: int | None = None) -> OrderPipeline:
    """Process all order messages that are available and return the pipeline with its outputs."""
    pipeline = OrderPipeline(spark, folder, _ranges(spark, tables_dir))
    messages = stream_messages(spark, table_path(tables_dir, "order_messages"), files_per_batch)
    _finish(pipeline.start(messages, f"{folder}/checkpoint"))
    return pipeline


def order_stream_job(spark: SparkSession, tables_dir: str,
                     folder: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Run the order pipeline over the order topics and return the final counters."""
    folder = folder or job_folder(spark, "order_pipeline")
    return run_order_pipeline(spark, tables_dir, folder, files_per_batch).counter_table()


def order_stream_audit_job(spark: SparkSession, tables_dir: str, folder: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the order pipeline and reconcile what it wrote with the messages delivered."""
    folder = folder or job_folder(spark, "order_pipeline")
    pipeline = run_order_pipeline(spark, tables_dir, folder, files_per_batch)
    return orders.reconcile(read_messages(spark, table_path(tables_dir, "order_messages")),
                            pipeline.archive(), pipeline.rejects())


def message_landing_job(spark: SparkSession, tables_dir: str,
                        folder: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Land the three topics once each into one table and return it."""
    folder = folder or job_folder(spark, "message_landing")
    streams = [stream_messages(spark, table_path(tables_dir, t), files_per_batch)
               for t in ("order_messages", "purchase_messages", "text_messages")]
    query = _start(landing_stream(*streams).writeStream.format("parquet")
                   .option("path", f"{folder}/table").outputMode("append"),
                   f"{folder}/checkpoint", None)
    _finish(query)
    return spark.read.parquet(f"{folder}/table").select(
        "topic", "partition", "offset", "ts", "value")
