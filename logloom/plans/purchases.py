"""Purchase roll-ups over the shop topic.

A message value is ``user,category,product,price,quantity,purchase_time``.
Split at every comma (trailing empty pieces dropped), a message with fewer
than five pieces is malformed.  The first five pieces are kept as text: a
price of ``5`` and ``5.0`` are different keys.  Quantities are combined two
ways: their texts concatenated in (partition, offset) order, and the sum of
those that are plain integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import INTEGER_TEXT, bounded_integer
from logloom.functions.text import piece, split_fields, with_split
from logloom.plans.orders import batch_start
from logloom.session import job_folder, table_path
from logloom.sources.messages import distinct_messages, read_messages

PURCHASE_FIELDS = ("user", "category", "product", "price", "quantity")
PURCHASE_KEY = ("user", "category", "product", "price")
#: Quantities of 2**16 neighbouring offsets are joined before those of a whole group.
OFFSET_BLOCK_BITS = 16


def _well_formed(fields) -> F.Column:
    return F.coalesce(F.size(fields) >= 5, F.lit(False))


def purchase_records(messages: DataFrame, dedupe=distinct_messages) -> DataFrame:
    """The five text fields of each well-formed message, with its key."""
    fields = F.col("_f")
    distinct = dedupe(messages.select("topic", "partition", "offset", "ts", "value"))
    return (with_split(distinct, "value", ",")
            .where(_well_formed(fields))
            .select("topic", "partition", "offset", "ts",
                    *[piece(fields, i).alias(name) for i, name in enumerate(PURCHASE_FIELDS)]))


def purchase_rejects(messages: DataFrame) -> DataFrame:
    """Messages without the five required fields, as delivered."""
    return (distinct_messages(messages.select("topic", "partition", "offset", "ts", "value"))
            .where(~_well_formed(split_fields("value", ","))))


def combine_quantities(records: DataFrame, *keys: str) -> DataFrame:
    """Concatenate and sum quantities per key.

    ``listagg`` orders each group's texts by (partition, offset) inside the
    aggregate, so the result does not depend on how rows were shuffled.
    """
    qty_num = bounded_integer(F.trim(F.col("quantity"), F.lit(" ")), INTEGER_TEXT)
    return records.groupBy(*keys).agg(
        F.expr("listagg(quantity, '') WITHIN GROUP (ORDER BY partition, offset)")
        .alias("quantity_concat"),
        F.sum(qty_num).alias("quantity_sum"),
        F.count(F.lit(1)).alias("messages"))


def purchase_quantities(records: DataFrame) -> DataFrame:
    """Combined quantities per (user, category, product, price) over all messages.

    Texts are joined per block of offsets first, so that the rows of a group
    with very many purchases are spread over tasks; only its blocks meet in one.
    """
    return combine_blocks(combine_by_block(records, *PURCHASE_KEY), *PURCHASE_KEY)


def combine_by_block(records: DataFrame, *keys: str) -> DataFrame:
    """Quantities combined per key, partition and ``_block`` of neighbouring offsets."""
    return combine_quantities(
        records.withColumn("_block", F.shiftright("offset", OFFSET_BLOCK_BITS)), *keys, "partition", "_block")


def combine_blocks(blocks: DataFrame, *keys: str) -> DataFrame:
    """The blocks of ``combine_by_block`` joined per key, in the order of their offsets."""
    return blocks.groupBy(*keys).agg(
        F.expr("listagg(quantity_concat, '') WITHIN GROUP (ORDER BY partition, _block)")
        .alias("quantity_concat"),
        F.sum("quantity_sum").alias("quantity_sum"), F.sum("messages").alias("messages"))


def batch_purchase_rollup(records: DataFrame, seconds: int = 20) -> DataFrame:
    """Combined quantities per key within each epoch-aligned arrival batch."""
    batched = records.withColumn("batch_start", batch_start("ts", seconds))
    return combine_quantities(batched, "batch_start", *PURCHASE_KEY).drop("messages")


# --- jobs over a folder of tables -------------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, "purchase_messages"))


def purchase_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase messages as five text fields."""
    return purchase_records(_messages(spark, tables_dir)).drop("ts")


def purchase_quantities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined quantities per user, category, product and price text."""
    return purchase_quantities(purchase_records(_messages(spark, tables_dir)))


def batch_purchase_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined quantities per 20-second arrival batch."""
    return batch_purchase_rollup(purchase_records(_messages(spark, tables_dir)), 20)


def purchase_rejects_job(spark: SparkSession, tables_dir: str,
                         output: str | None = None) -> DataFrame:
    """Quarantine malformed purchase messages and return them."""
    output = output or job_folder(spark, "purchase_rejects")
    purchase_rejects(_messages(spark, tables_dir)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
