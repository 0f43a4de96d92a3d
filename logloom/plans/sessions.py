"""Visitor sessions of the access log.

A visitor is an address with a user agent.  Hits of a visitor belong to one
session until a pause longer than the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.ip import ip_number
from logloom.functions.text import piece
from logloom.functions.time import parse_utc_compact, utc_hour
from logloom.operators.range_lookup import BucketedRanges
from logloom.plans.geo import parse_hits
from logloom.session import table_path
from logloom.sources.ip_ranges import load_ip_ranges
from logloom.sources.lines import read_lines

VISITOR = ("ip", "user_agent")


def timed_hits(lines: DataFrame) -> DataFrame:
    """(ip, user_agent, host, at) of lines with a usable address and a valid request time."""
    fields = F.col("_fields")
    text = piece(fields, 0)
    micros = F.unix_micros(parse_utc_compact(F.substring(text, 1, 14))) + F.substring(text, 15, 6).cast("int")
    return (parse_hits(lines).where(text.rlike(r"\A[0-9]{20}\z"))
            .select("ip", F.coalesce(piece(fields, 4), F.lit("")).alias("user_agent"),
                    F.coalesce(piece(fields, 2), F.lit("")).alias("host"),
                    F.timestamp_micros(micros).alias("at")).where("at IS NOT NULL"))


def visitor_sessions(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: start_time, end_time, hits and distinct hosts.

    Hits are joined to stretches within each hour first.  A visitor with very many
    hits, such as a gateway, is thus spread over tasks by the hour, and only its
    stretches, a few per hour, meet in one.
    """
    hourly = (hits.groupBy(*VISITOR, "at").agg(F.count("*").alias("hits"), F.collect_set("host").alias("hosts"))
              .select(*VISITOR, utc_hour("at").alias("hour"), F.col("at").alias("start_time"),
                      F.col("at").alias("end_time"), "hits", "hosts"))
    return (_joined(_joined(hourly, gap_minutes, *VISITOR, "hour"), gap_minutes, *VISITOR)
            .select(*VISITOR, "start_time", "end_time", "hits", F.size("hosts").cast("long").alias("hosts")))


def _joined(stretches: DataFrame, gap_minutes: int, *keys: str) -> DataFrame:
    """Neighbouring stretches of each group joined unless a longer pause parts them."""
    in_order = Window.partitionBy(*keys).orderBy("start_time")
    pause: Column = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(in_order))
    begins = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(False)).cast("int")
    return (stretches.withColumn("_begins", begins)
            .withColumn("_number", F.sum("_begins").over(in_order))
            .groupBy(*keys, "_number")
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("hits").alias("hits"),
                 F.array_distinct(F.flatten(F.collect_list("hosts"))).alias("hosts")).drop("_number"))


def access_sessions_job(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visitor sessions with the province of their address."""
    hits = timed_hits(read_lines(spark, table_path(tables_dir, "access_log")))
    ranges = BucketedRanges(load_ip_ranges(spark, table_path(tables_dir, "ip_ranges")))
    sessions = visitor_sessions(hits, gap_minutes).withColumn("ip_num", ip_number(F.col("ip")))
    return ranges.lookup(sessions, "ip_num").drop("ip_num")
