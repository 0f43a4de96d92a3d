"""The audience of apps: how many use one at once, and which apps reach most people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.numbers import DIGITS_TEXT, bounded_integer
from logloom.functions.text import piece, with_split
from logloom.functions.time import parse_utc
from logloom.plans import profiles
from logloom.session import checkpoint_root, table_path
from logloom.sources.lines import read_lines

_DAY = 86_400


def app_uses(lines: DataFrame) -> DataFrame:
    """Distinct (app_id, mdn, start, end) of records with valid times, in seconds since 1970."""
    fields = F.col("_f")
    return (with_split(lines, "value", "|").where(F.coalesce(F.size(fields) >= 16, F.lit(False)))
            .select(bounded_integer(piece(fields, 15), DIGITS_TEXT).alias("app_id"),
                    piece(fields, 0).alias("mdn"),
                    F.unix_seconds(parse_utc(piece(fields, 3))).alias("start"),
                    F.unix_seconds(parse_utc(piece(fields, 4))).alias("end"))
            .where("mdn <> '' AND app_id IS NOT NULL AND end > start").distinct())


def _merged(uses: DataFrame, *keys: str) -> DataFrame:
    """Overlapping and adjoining uses of each group as one."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    until = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (uses.withColumn("_begins", F.coalesce(F.col("start") > until, F.lit(False)).cast("int"))
            .withColumn("_number", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("_number"))


def peak_users(uses: DataFrame) -> DataFrame:
    """Per app the most subscribers at one moment, the first such moment and its end.

    Each subscriber's uses are merged by day of their start and then as a whole.
    What remains are the moments at which an app gains or loses users.  These are
    added up within each day, and the days of an app are joined by their totals, so
    the users of a popular app are spread over many tasks.
    """
    person = ("app_id", "mdn")
    daily = uses.withColumn("day", F.floor(F.col("start") / _DAY))
    changes = (_merged(_merged(daily, *person, "day"), *person)
               .select("app_id", F.inline(F.array(
                   F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
                   F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))))
               .groupBy("app_id", "moment").agg(F.sum("change").alias("change")).where("change <> 0")
               .withColumn("day", F.floor(F.col("moment") / _DAY)))
    in_day = Window.partitionBy("app_id", "day").orderBy("moment")
    # Of equal numbers of users, the earliest moment makes the greatest struct.
    days = (changes.select("app_id", "day", "moment", "change", F.sum("change").over(in_day).alias("users"),
                           F.lead("moment").over(in_day).alias("next"))
            .groupBy("app_id", "day")
            .agg(F.max(F.struct("users", (-F.col("moment")).alias("before"), "next")).alias("peak"),
                 F.min("moment").alias("first"), F.sum("change").alias("change")))
    by_day = Window.partitionBy("app_id").orderBy("day")
    earlier = F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return (days.withColumns({"earlier": F.coalesce(earlier, F.lit(0)), "next_day": F.lead("first").over(by_day)})
            .groupBy("app_id").agg(F.max(F.struct(
                (F.col("peak.users") + F.col("earlier")).alias("users"), "peak.before",
                F.coalesce("peak.next", "next_day").alias("next"))).alias("peak"))
            .select("app_id", F.col("peak.users").alias("peak_users"),
                    F.timestamp_seconds(-F.col("peak.before")).alias("peak_start"),
                    F.timestamp_seconds("peak.next").alias("peak_end")))


def reach_plan(uses: DataFrame, target: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` apps, each reaching most of the ``target`` (mdn) whom no earlier one reaches.

    ``uses`` holds (mdn, app_num).  Each subscriber's apps are written once as an
    array, at most as long as the list of apps.  A choice is then one pass that skips
    everybody reached so far, and only the chosen app comes to the driver.
    """
    spark = uses.sparkSession
    checkpoint_root(spark)
    target = target.distinct()
    apps = (uses.distinct().join(target, "mdn").groupBy("mdn")
            .agg(F.collect_list("app_num").alias("apps")).select("apps").checkpoint())
    chosen, people, reached = [], target.count(), 0
    while len(chosen) < n:
        taken = F.array(*[F.lit(row[1]).cast("bigint") for row in chosen]).cast("array<bigint>")
        best = (apps.where(~F.arrays_overlap("apps", taken)).select(F.explode("apps").alias("app_id"))
                .groupBy("app_id").agg(F.count("*").alias("added"))
                .orderBy(F.desc("added"), "app_id").first())
        if best is None:
            break
        reached += best.added
        chosen.append((len(chosen) + 1, best.app_id, best.added, reached, reached / people))
    return spark.createDataFrame(
        chosen, "rank int, app_id bigint, new_subscribers bigint, reached bigint, share double")


# --- jobs over a folder of tables -------------------------------------------

def peak_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest moment of every app."""
    return peak_users(app_uses(read_lines(spark, table_path(tables_dir, "usage_log"))))


def campaign_reach_job(spark: SparkSession, tables_dir: str, target: str = "female > male",
                       n: int = 10) -> DataFrame:
    """Apps in which to advertise to subscribers whose refreshed profile meets ``target``."""
    usage = profiles.kept_usage(profiles.usage_records(
        read_lines(spark, table_path(tables_dir, "usage_log"), "log_date")))
    weights = profiles.app_weights(read_lines(spark, table_path(tables_dir, "app_weights"), "line_no"))
    stored = profiles.stored_profiles(spark.read.parquet(table_path(tables_dir, "profile_cells")))
    refreshed = profiles.refresh_profiles(usage, weights, stored)
    checkpoint_root(spark)
    people = refreshed.where(target).select("mdn").checkpoint()
    return reach_plan(profiles.with_app_number(usage).select("mdn", "app_num"), people, n)
