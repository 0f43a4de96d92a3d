"""Price history of products, rebuilt from their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.time import utc_hour
from logloom.plans.orders import clean_orders
from logloom.session import table_path
from logloom.sources.messages import read_messages

PRODUCT = ("category", "product")


def price_periods(orders: DataFrame) -> DataFrame:
    """One row per longest run of a product's consecutive orders at one price.

    Runs are built within each hour first, so that the orders of a very popular
    product are spread over tasks; only its hourly runs meet in one.
    """
    single = orders.select(*PRODUCT, utc_hour("ts").alias("hour"), "price", F.lit(1).alias("orders"),
                           F.struct("ts", "topic", "partition", "offset").alias("first"))
    periods = _joined(_joined(single, *PRODUCT, "hour"), *PRODUCT)
    in_order = Window.partitionBy(*PRODUCT).orderBy("first")
    return periods.select(*PRODUCT, F.row_number().over(in_order).alias("period"), "price",
                          F.col("first.ts").alias("valid_from"),
                          F.lead("first.ts").over(in_order).alias("valid_to"), "orders")


def _joined(runs: DataFrame, *keys: str) -> DataFrame:
    """Neighbouring runs of each group joined where the price stays the same."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    changes = ~F.col("price").eqNullSafe(F.lag("price").over(in_order))
    return (runs.withColumn("_changes", changes.cast("int"))
            .withColumn("_number", F.sum("_changes").over(in_order))
            .groupBy(*keys, "_number")
            .agg(F.min("price").alias("price"), F.sum("orders").alias("orders"),
                 F.min("first").alias("first")).drop("_number"))


def product_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's prices with the time from which and until which they held."""
    return price_periods(clean_orders(read_messages(spark, table_path(tables_dir, "order_messages"))))
