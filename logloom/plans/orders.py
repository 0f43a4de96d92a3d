"""Order analytics over the order topics.

A message value is ``user ip category product price quantity`` separated by
single spaces (trailing empty fields dropped).  It is accepted when it has
exactly six fields, the address passes the strict IPv4 check and both price
and quantity are finite numbers, the quantity as a 32-bit float.  Rejects
are classed ``shape`` (field count or address) or ``number``.  The line
total is the price times the quantity widened to double.

Deliveries of one message (same topic, partition and offset) count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.ip import ip_number, is_strict_ipv4
from logloom.functions.numbers import finite_decimal, finite_float
from logloom.functions.text import piece, split_fields, with_split
from logloom.functions.time import interval_start, utc_date, utc_hour, utc_hour_of_day
from logloom.operators.range_lookup import BucketedRanges
from logloom.operators.ranking import top_n_per_group
from logloom.session import job_folder, table_path
from logloom.sinks.commits import CommitLog, is_committed, list_folders
from logloom.sources.ip_ranges import load_ip_ranges
from logloom.sources.messages import distinct_messages, read_messages

CLEAN_COLUMNS = ("topic", "partition", "offset", "ts", "user", "ip_num", "category",
                 "product", "price", "quantity", "total")

ARCHIVE_HOUR = ("year", "month", "day", "hour")
ARCHIVE_COLUMNS = ("topic", "partition", "offset", "user", "ip_num", "category", "product",
                   "price", "quantity", "total", *ARCHIVE_HOUR)

#: Quantiles of order totals reported per category.
TOTAL_QUANTILES = (0.5, 0.9, 0.99)


def _reject_reason(fields: Column, value: Column) -> Column:
    shape_ok = (F.coalesce(F.size(fields) == 6, F.lit(False))
                & is_strict_ipv4(piece(fields, 1)))
    numbers_ok = (finite_decimal(piece(fields, 4)).isNotNull()
                  & finite_float(piece(fields, 5)).isNotNull())
    return (F.when(value.isNull() | ~shape_ok, F.lit("shape"))
            .when(~numbers_ok, F.lit("number")))


def validate_orders(messages: DataFrame, dedupe=distinct_messages) -> DataFrame:
    """Every message once, with ``reject_reason`` null when accepted."""
    distinct = dedupe(messages.select("topic", "partition", "offset", "ts", "value"))
    return distinct.withColumn(
        "reject_reason", _reject_reason(split_fields("value", " "), F.col("value")))


def clean_orders(messages: DataFrame, dedupe=distinct_messages) -> DataFrame:
    """Accepted messages, typed, with their line total; one row per message.

    ``dedupe`` removes repeat deliveries; streams pass one that keeps state.
    """
    fields = F.col("_f")
    parsed = (with_split(messages, "value", " ")
              .where(_reject_reason(fields, F.col("value")).isNull())
              .select("topic", "partition", "offset", "ts",
                      piece(fields, 0).alias("user"),
                      ip_number(piece(fields, 1)).alias("ip_num"),
                      piece(fields, 2).alias("category"),
                      piece(fields, 3).alias("product"),
                      finite_decimal(piece(fields, 4)).alias("price"),
                      finite_float(piece(fields, 5)).alias("quantity")))
    # Parse and filter before removing repeat deliveries: copies parse alike,
    # and the key shuffle then carries only accepted, typed rows.
    return (dedupe(parsed)
            .withColumn("total", F.col("price") * F.col("quantity").cast("double")))


def revenue_total(orders: DataFrame) -> DataFrame:
    """Total revenue; no row when there are no orders."""
    return (orders.agg(F.sum("total").alias("revenue"))
            .where(F.col("revenue").isNotNull()))


def revenue_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Revenue per key."""
    return orders.groupBy(*keys).agg(F.sum("total").alias("revenue"))


def revenue_and_orders_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Revenue and order count per key."""
    return orders.groupBy(*keys).agg(F.sum("total").alias("revenue"),
                                     F.count(F.lit(1)).alias("orders"))


def with_province(orders: DataFrame, ranges: BucketedRanges) -> DataFrame:
    """Add the buyer's province from the range lookup of ``ip_num``."""
    return ranges.lookup(orders, "ip_num")


def buyer_revenue(orders: DataFrame) -> DataFrame:
    """Revenue, order count and distinct categories per buyer."""
    return orders.groupBy("user").agg(F.sum("total").alias("revenue"),
                                      F.count(F.lit(1)).alias("orders"),
                                      F.count_distinct("category").alias("categories"))


def top_buyers(located: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` buyers with the highest revenue per province."""
    per_buyer = revenue_by(located, "province", "user")
    top = top_n_per_group(per_buyer, ["province"], [F.desc("revenue"), F.asc("user")],
                          n, "rank")
    return top.select("province", F.col("rank").cast("int"), "user", "revenue")


def total_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per category.

    ``percentile_approx`` keeps a mergeable summary per category; each result
    is an actual total whose rank is within ``n / accuracy`` of the target.
    """
    q = F.percentile_approx("total", list(TOTAL_QUANTILES), accuracy)
    return (orders.groupBy("category").agg(q.alias("_q"))
            .select("category", *[F.col("_q")[i].alias(name)
                                  for i, name in enumerate(("q50", "q90", "q99"))]))


def reject_summary(validated: DataFrame) -> DataFrame:
    """Rejected messages per topic, arrival hour and reason."""
    return (validated.where(F.col("reject_reason").isNotNull())
            .groupBy("topic", utc_hour("ts").alias("hour"),
                     F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


def counter_deltas(located: DataFrame, *extra_keys: str) -> DataFrame:
    """Each order's total under its three counters.

    The counters are ``('total', '')``, ``('category', category)`` and
    ``('province', province)``: one keyed space, so names never collide
    across metrics.
    """
    counters = F.array(
        F.struct(F.lit("total").alias("metric"), F.lit("").alias("key")),
        F.struct(F.lit("category").alias("metric"), F.col("category").alias("key")),
        F.struct(F.lit("province").alias("metric"), F.col("province").alias("key")),
    )
    return (located.select(*extra_keys, "total", F.explode(counters).alias("_c"))
            .select(*extra_keys, "_c.metric", "_c.key", F.col("total").alias("value")))


def running_counters(located: DataFrame) -> DataFrame:
    """Counter values over all orders: (metric, key, value)."""
    return (counter_deltas(located).groupBy("metric", "key")
            .agg(F.sum("value").alias("value")))


def batch_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long interval holding ``ts``."""
    return interval_start(ts, seconds)


def counter_snapshots(located: DataFrame, seconds: int = 10) -> DataFrame:
    """Counters after each arrival batch, for the counters the batch changed.

    The running sum is a window per counter ordered by batch: one row per
    batch in which the counter moved, so a counter's history is bounded by
    the number of batches, not by the number of orders.
    """
    per_batch = (counter_deltas(located.withColumn("batch_start", batch_start("ts", seconds)),
                                "batch_start")
                 .groupBy("batch_start", "metric", "key")
                 .agg(F.sum("value").alias("delta")))
    history = Window.partitionBy("metric", "key").orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_batch.select("batch_start", "metric", "key",
                            F.sum("delta").over(history).alias("value"))


def with_arrival_hour(orders: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add UTC year, month, day and hour of ``time_col`` as archive partitions."""
    day = utc_date(time_col)
    return (orders.withColumn("year", F.year(day)).withColumn("month", F.month(day))
            .withColumn("day", F.dayofmonth(day)).withColumn("hour", utc_hour_of_day(time_col)))


ARCHIVE_SCHEMA = ("topic string, partition int, offset bigint, user string, ip_num bigint, "
                  "category string, product string, price double, quantity float, "
                  "total double, year int, month int, day int, hour int")


def archive_orders(orders: DataFrame, path: str) -> None:
    """Write orders under year/month/day/hour folders of their arrival time.

    The write replaces only the hour folders it produces, so writing the same
    orders again leaves the archive unchanged.
    """
    _write_hours(with_arrival_hour(orders), path, "dynamic")


def _write_hours(orders: DataFrame, path: str, overwrite: str = "static") -> None:
    """Write orders that have their hour columns under one folder per hour.

    Rows are range-partitioned on the hour columns and then the message key:
    each task holds a contiguous run of hours, so the files number about one
    per hour plus one per task, and a hot hour is split over several tasks
    by offset instead of landing in one.
    """
    tasks = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (orders.select(*ARCHIVE_COLUMNS)
     .repartitionByRange(tasks, *ARCHIVE_HOUR, "topic", "partition", "offset")
     .write.mode("overwrite").option("partitionOverwriteMode", overwrite)
     .partitionBy(*ARCHIVE_HOUR).parquet(path))


class StreamArchive:
    """An hourly archive that a stream adds to batch by batch.

    Every batch first gets a folder of its own, which writing it again replaces.
    Once a batch brings orders of a later hour, all batches before it are merged
    into hour folders, so files number by hours and not by batches.  The log names
    the merged folders and the last batch that they hold; readers take these and
    the batches since.  Merged batch folders are not removed; whoever owns the
    archive may delete all folders ``since=<n>`` but the last.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/_merges")
        self.open_hour = None

    def _merged(self) -> tuple[list[str], int]:
        """Folders of merged batches, and the last batch in them."""
        last = self.log.last()
        return ([], -1) if last is None else (last["folders"], last["upto"])

    def _batches(self, upto: int) -> list[str]:
        """Complete folders of the batches after ``upto``, in no merged folder yet."""
        folder = f"{self.path}/since={upto}"
        return [f"{folder}/{name}" for name in list_folders(self.spark, folder, "batch_id=")
                if is_committed(self.spark, f"{folder}/{name}")]

    def write(self, orders: DataFrame, batch_id: int) -> None:
        """Archive one batch, first merging those before it if it begins an hour."""
        hour = orders.agg(F.max(utc_hour("ts"))).first()[0]
        if self.open_hour is not None and hour is not None and hour > self.open_hour:
            self.merge(batch_id - 1)
        self.open_hour = max(filter(None, (hour, self.open_hour)), default=None)
        _write_hours(with_arrival_hour(orders), f"{self.path}/since={self._merged()[1]}/batch_id={batch_id}")

    def merge(self, upto: int) -> None:
        """Merge the batches up to ``upto`` that are in no merged folder yet."""
        folders, merged = self._merged()
        batches = [name for name in self._batches(merged) if int(name.rpartition("=")[2]) <= upto]
        if batches:
            name = f"merged/upto={upto}"
            _write_hours(self._read(batches), f"{self.path}/{name}")
            self.log.add(str(upto), upto=upto, folders=[*folders, name])

    def _read(self, folders: list[str]) -> DataFrame:
        tables = [self.spark.read.schema(ARCHIVE_SCHEMA).parquet(folder) for folder in folders]
        return reduce(DataFrame.unionByName, tables) if tables else self.spark.createDataFrame(
            [], ARCHIVE_SCHEMA)

    def read(self) -> DataFrame:
        """All archived orders, each once."""
        folders, upto = self._merged()
        return self._read([f"{self.path}/{name}" for name in folders] + self._batches(upto))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an order archive back with its partition columns typed."""
    if list_folders(spark, path, "since="):
        return StreamArchive(spark, path).read()
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def reconcile(messages: DataFrame, archived: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Delivered messages against what was written of them, per topic and arrival hour.

    Counts of distinct ``messages``, of those found in the archive and in the
    quarantine, of those ``missing`` from both, and of ``extra`` rows beyond one per
    message, rows of unknown messages included.
    """
    key = ["topic", "partition", "offset"]
    archive_hour = F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0), F.lit("UTC"))
    rows = reduce(DataFrame.unionByName, [
        table.select(*key, hour.alias("hour"), F.lit(origin).alias("origin")) for table, hour, origin in (
            (messages, utc_hour("ts"), "delivered"), (archived, archive_hour, "archived"),
            (quarantined, utc_hour("ts"), "quarantined"))])
    found = {origin: F.count_if(F.col("origin") == origin)
             for origin in ("delivered", "archived", "quarantined")}
    per_message = rows.groupBy(*key).agg(
        F.coalesce(F.min(F.when(F.col("origin") == "delivered", F.col("hour"))), F.min("hour")).alias("hour"),
        *[count.alias(origin) for origin, count in found.items()])
    written = F.col("archived") + F.col("quarantined")
    known = F.col("delivered") > 0
    return per_message.groupBy("topic", "hour").agg(
        F.count_if(known).alias("messages"), F.count_if(known & (F.col("archived") > 0)).alias("archived"),
        F.count_if(known & (F.col("quarantined") > 0)).alias("quarantined"),
        F.count_if(known & (written == 0)).alias("missing"),
        F.sum(F.greatest(written - known.cast("int"), F.lit(0))).alias("extra"))


# --- jobs over a folder of tables -------------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, "order_messages"))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_orders(_messages(spark, tables_dir))


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranges = BucketedRanges(load_ip_ranges(spark, table_path(tables_dir, "ip_ranges")))
    return with_province(_clean(spark, tables_dir), ranges)


def order_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order message with its reject reason (null when accepted)."""
    return validate_orders(_messages(spark, tables_dir)).drop("ts")


def clean_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed accepted orders with line totals."""
    return _clean(spark, tables_dir).select(*CLEAN_COLUMNS)


def revenue_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue of accepted orders."""
    return revenue_total(_clean(spark, tables_dir))


def revenue_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category."""
    return revenue_by(_clean(spark, tables_dir), "category")


def revenue_by_province_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per buyer province."""
    return revenue_by(_located(spark, tables_dir), "province")


def revenue_by_province_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per province and category."""
    return revenue_and_orders_by(_located(spark, tables_dir), "province", "category")


def hourly_revenue_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per arrival hour and category."""
    hourly = _clean(spark, tables_dir).withColumn("hour", utc_hour("ts"))
    return revenue_and_orders_by(hourly, "hour", "category")


def buyer_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and categories per buyer."""
    return buyer_revenue(_clean(spark, tables_dir))


def top_buyers_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top buyers per province."""
    return top_buyers(_located(spark, tables_dir), n)


def total_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of order totals per category."""
    return total_quantiles(_clean(spark, tables_dir))


def reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected order messages per topic, hour and reason."""
    return reject_summary(validate_orders(_messages(spark, tables_dir)))


def counter_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running revenue counters after each 10-second arrival batch."""
    return counter_snapshots(_located(spark, tables_dir), 10)


def order_archive_job(spark: SparkSession, tables_dir: str,
                      output: str | None = None) -> DataFrame:
    """Archive accepted orders by arrival hour and return the archive."""
    output = output or job_folder(spark, "order_archive")
    archive_orders(_clean(spark, tables_dir), output)
    return read_archive(spark, output)
