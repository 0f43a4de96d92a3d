"""Forecast of which app users will stay away.

The model learns from the past: at each of a few earlier days it compares what
subscribers had done until then with whether they came back in the days after.
All features are small whole numbers, so the examples shrink to a table of
distinct cases with their counts, whose size does not depend on the log's.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import piece, with_split
from logloom.session import checkpoint_root, table_path
from logloom.sources.lines import read_lines

FEATURES = ("days_since_use", "days_of_last_3", "days_of_last_7", "days_of_last_14", "log_uses")


def uses_by_day(lines: DataFrame) -> DataFrame:
    """(mdn, log_date, uses) from usage lines of 16 or more fields that name a subscriber."""
    fields = F.col("_f")
    return (with_split(lines, "value", "|").where(F.coalesce(F.size(fields) >= 16, F.lit(False)))
            .select("log_date", piece(fields, 0).alias("mdn")).where("mdn <> ''")
            .groupBy("mdn", "log_date").agg(F.count("*").alias("uses")))


def activity(days: DataFrame, cutoffs: list[datetime.date], horizon: int) -> DataFrame:
    """Features of each subscriber with a use before a cutoff, and ``returned`` within the horizon."""
    age = F.date_diff("cutoff", "log_date")
    past = age > 0
    return (days.withColumn("cutoff", F.explode(F.array(*[F.lit(day) for day in cutoffs])))
            .groupBy("mdn", "cutoff")
            .agg(F.least(F.min(F.when(past, age)), F.lit(14)).alias("days_since_use"),
                 *[F.count_if(past & (age <= n)).alias(f"days_of_last_{n}") for n in (3, 7, 14)],
                 F.floor(F.log2(F.sum(F.when(past, F.col("uses"))))).alias("log_uses"),
                 F.max((age <= 0) & (age > -horizon)).alias("returned"))
            .where("log_uses IS NOT NULL"))


def risk_of_absence(examples: DataFrame) -> Column | None:
    """Probability of no return as an expression over the features; None without examples."""
    # Sorted in one partition, equal cases always give exactly equal weights.
    cases = (examples.groupBy(*FEATURES, "returned").agg(F.count("*").cast("double").alias("cases"))
             .withColumn("absent", (~F.col("returned")).cast("double"))
             .coalesce(1).sortWithinPartitions(*FEATURES, "absent").checkpoint())
    if cases.isEmpty():
        return None
    model = LogisticRegression(labelCol="absent", weightCol="cases", regParam=0.001).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(cases))
    total = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)),
                F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-total))


def churn_forecast(days: DataFrame, last: datetime.date, horizon: int = 3, rehearsals: int = 3) -> DataFrame:
    """Per subscriber whether they returned in the ``horizon`` days up to ``last``, and the risk forecast before.

    The model sees only earlier days: it learns from ``rehearsals`` cutoffs whose
    horizons end before the forecast begins.  The risk is null where no such cutoff
    has any use before it.
    """
    checkpoint_root(days.sparkSession)
    days = days.checkpoint()
    start = last - datetime.timedelta(days=horizon - 1)
    cutoffs = [start - datetime.timedelta(days=horizon + i) for i in range(rehearsals)]
    risk = risk_of_absence(activity(days.where(F.col("log_date") < start), cutoffs, horizon))
    return activity(days, [start], horizon).select(
        "mdn", "returned", (F.lit(None).cast("double") if risk is None else risk).alias("churn_risk"))


def churn_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of every app user to stay away over the log's last three days, and who did."""
    lines = read_lines(spark, table_path(tables_dir, "usage_log"), "log_date")
    # A day counts even if none of its lines can be read.
    last = lines.agg(F.max("log_date")).first()[0] or datetime.date(1970, 1, 1)
    return churn_forecast(uses_by_day(lines), last)
