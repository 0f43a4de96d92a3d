"""Return visits of app users by the day of their first use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.text import piece, with_split
from logloom.session import table_path
from logloom.sources.lines import read_lines

_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def active_days(lines: DataFrame) -> DataFrame:
    """(mdn, day) of every usage record with a subscriber and a valid start time."""
    fields = F.col("_f")
    started = piece(fields, 3)
    return (with_split(lines, "value", "|").where(F.coalesce(F.size(fields) >= 16, F.lit(False)))
            .select(piece(fields, 0).alias("mdn"),
                    F.when(started.rlike(_TIME), F.substring(started, 1, 10).try_cast("date")).alias("day"))
            .where("mdn <> '' AND day IS NOT NULL"))


def retention(active: DataFrame) -> DataFrame:
    """Per first day and days since: how many subscribers were active, and their share.

    Each subscriber's days are collected as a set, one entry per day however often
    the apps were used.
    """
    days = active.groupBy("mdn").agg(F.collect_set("day").alias("days"))
    counts = (days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
              .agg(F.count("*").alias("subscribers")))
    cohort = F.first("subscribers").over(Window.partitionBy("cohort_day").orderBy("days_later"))
    return counts.withColumn("share", F.col("subscribers") / cohort)


def subscriber_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of app users by the day of their first use."""
    return retention(active_days(read_lines(spark, table_path(tables_dir, "usage_log"))))
