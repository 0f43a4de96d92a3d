"""Products that the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.ranking import top_n_per_group
from logloom.plans.purchases import purchase_records
from logloom.session import table_path
from logloom.sources.messages import read_messages

#: Products of one buyer that one task pairs with all of that buyer's products.
PRODUCTS_PER_TASK = 200


def bought_products(records: DataFrame) -> DataFrame:
    """Distinct (user, product) of purchases that name both."""
    return records.where("user <> '' AND product <> ''").select("user", "product").distinct()


def bought_together(bought: DataFrame, n: int = 5, per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """Per product the ``n`` others that most of its buyers also bought.

    ``share`` is the part of the product's buyers.  The products of very active
    buyers are dealt into parts that different tasks pair with the whole list.
    """
    size = F.count("*").over(Window.partitionBy("user"))
    dealt = bought.withColumn("parts", F.ceil(size / per_task))
    own = dealt.select("user", "product", F.pmod(F.xxhash64("product"), "parts").alias("part"))
    other = dealt.select("user", F.col("product").alias("companion"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    pairs = (own.join(other, ["user", "part"]).where("product <> companion")
             .groupBy("product", "companion").agg(F.count("*").alias("buyers")))
    top = top_n_per_group(pairs, ["product"], [F.desc("buyers"), F.asc("companion")], n, "rank")
    buyers = bought.groupBy("product").agg(F.count("*").alias("all_buyers"))
    return top.join(buyers, "product").select(
        "product", F.col("rank").cast("int"), "companion", "buyers",
        (F.col("buyers") / F.col("all_buyers")).alias("share"))


def products_bought_together_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Recommendations for every product: what its buyers also bought."""
    # Repeat deliveries add nothing to distinct products, so they may stay.
    messages = read_messages(spark, table_path(tables_dir, "purchase_messages"))
    return bought_together(bought_products(purchase_records(messages, dedupe=lambda rows: rows)), n)
