"""What single buyers do: how valuable they are, and orders that they can hardly have placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.numbers import finite_decimal
from logloom.functions.time import utc_hour
from logloom.operators.range_lookup import BucketedRanges
from logloom.operators.ranking import positions_within_groups
from logloom.plans.orders import clean_orders
from logloom.session import checkpoint_root, table_path
from logloom.sources.ip_ranges import load_ip_ranges
from logloom.sources.messages import read_messages

EARTH_RADIUS_KM = 6371.0
#: What orders of one buyer are sorted by.
ORDER_SEQUENCE = ("ts", "topic", "partition", "offset")


def buyer_segments(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Every buyer's last order, orders and revenue, each scored from 1 to ``levels``.

    A score is 1 plus the whole part of ``levels`` times the share of buyers with a
    lower value, so equal values score alike.  It depends only on the values at
    ``levels - 1`` places of the sorted list.  These are found by a sort over all
    tasks, and every buyer is then compared with them.
    """
    checkpoint_root(orders.sparkSession)
    buyers = orders.groupBy("user").agg(
        F.max("ts").alias("last_order"), F.count("*").alias("orders"),
        F.round(F.sum("total"), 2).alias("revenue")).checkpoint()
    measures = {"recency": F.unix_micros("last_order").cast("double"),
                "frequency": F.col("orders").cast("double"), "monetary": F.col("revenue")}
    values = buyers.select("user", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])))
    # A value has at least ``place`` lower ones if it exceeds the one at ``place``.
    places = [-(-buyers.count() * level // levels) for level in range(1, levels)]
    cuts = {(row.measure, row.position): row.value for row in
            positions_within_groups(values, ["measure"], ["value", "user"])
            .where(F.col("position").isin(places)).collect()}

    def score(name: str) -> Column:
        passed = [(measures[name] > cuts[name, place]).cast("int") for place in places if (name, place) in cuts]
        return sum(passed, F.lit(1)).alias(name)

    return buyers.select("*", *[score(name) for name in measures])


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two places with ``longitude`` and ``latitude`` in degrees."""
    def half_sine_squared(name: str) -> Column:
        return F.pow(F.sin(F.radians(b[name] - a[name]) / 2), F.lit(2.0))

    chord = half_sine_squared("latitude") + half_sine_squared("longitude") * (
        F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def with_place(orders: DataFrame, ranges: DataFrame) -> DataFrame:
    """Orders whose address has a province and a place, given ranges with places."""
    values = ("province", "longitude", "latitude")
    located = BucketedRanges(ranges, value_cols=values).lookup(orders, "ip_num", default=None)
    return (located.withColumns({name: finite_decimal(name) for name in values[1:]})
            .where("abs(longitude) <= 180 AND abs(latitude) <= 90"))


def with_order_before(orders: DataFrame, *columns: str) -> DataFrame:
    """Add ``before``: ``columns`` of the same buyer's previous order, null for the first.

    Orders are compared within each hour.  Only the last one of an hour is passed on
    to the buyer's next hour, so a very active buyer is spread over many tasks.
    """
    key = ["user", "hour"]
    hourly = orders.withColumn("hour", utc_hour("ts"))
    kept = F.struct(*columns)
    last = hourly.groupBy(key).agg(F.max_by(kept, F.struct(*ORDER_SEQUENCE)).alias("last"))
    earlier = last.select(*key, F.lag("last").over(Window.partitionBy("user").orderBy("hour")).alias("earlier"))
    within = F.lag(kept).over(Window.partitionBy(key).orderBy(*ORDER_SEQUENCE))
    return (hourly.withColumn("before", within).join(earlier, key)
            .withColumn("before", F.coalesce("before", "earlier")).drop("hour", "earlier"))


def impossible_travel(placed: DataFrame, km_per_hour: float = 1000.0) -> DataFrame:
    """Orders too far from the buyer's previous one to have been reached since."""
    pairs = with_order_before(placed, "ts", "province", "longitude", "latitude")
    hours = (F.unix_micros("ts") - F.unix_micros("before.ts")) / 3_600_000_000
    here = F.struct("longitude", "latitude")
    return (pairs.where("before IS NOT NULL").withColumn("km", distance_km(F.col("before"), here))
            .where(F.col("km") > km_per_hour * hours)
            .select("topic", "partition", "offset", "user", F.col("before.ts").alias("previous_ts"), "ts",
                    F.col("before.province").alias("from_province"), F.col("province").alias("to_province"),
                    "km"))


# --- jobs over a folder of tables -------------------------------------------

def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_orders(read_messages(spark, table_path(tables_dir, "order_messages")))


def buyer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all buyers for recency, frequency and revenue."""
    return buyer_segments(_orders(spark, tables_dir))


def impossible_travel_job(spark: SparkSession, tables_dir: str, km_per_hour: float = 1000.0) -> DataFrame:
    """Orders that hint at a stolen account: their buyer was too far away just before."""
    ranges = load_ip_ranges(spark, table_path(tables_dir, "ip_ranges"), places=True)
    return impossible_travel(with_place(_orders(spark, tables_dir), ranges), km_per_hour)
