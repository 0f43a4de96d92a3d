"""Teacher popularity from a URL log.

Each line of the log is one visit, ``scheme://host[:port]/teacher[/more]``.
Split on ``/`` (trailing empty pieces dropped), piece 2 is the host, whose
text before the first dot is the subject, and piece 3 is the teacher, kept
exactly as written.  Lines with fewer than four pieces are malformed.

The jobs count visits per (subject, teacher) and rank teachers within each
subject: the top ``n``, each subject's whole ranking, the top distinct counts,
one chosen subject, and per-subject output folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import piece, with_split
from logloom.operators.ranking import positions_within_groups, top_n_per_group
from logloom.session import job_folder, table_path
from logloom.sources.lines import read_lines

_FIELDS = "_fields"


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_split(lines, "value", "/", _FIELDS)


def _well_formed() -> F.Column:
    return F.coalesce(F.size(_FIELDS) >= 4, F.lit(False))


def extract_visits(lines: DataFrame) -> DataFrame:
    """One (subject, teacher) row per well-formed line, repeats included."""
    fields = F.col(_FIELDS)
    return (_with_fields(lines)
            .where(_well_formed())
            .select(F.substring_index(piece(fields, 2), ".", 1).alias("subject"),
                    piece(fields, 3).alias("teacher")))


def visit_line_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines with how often each distinct text occurs."""
    return (_with_fields(lines)
            .where(~_well_formed())
            .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences")))


def count_visits(visits: DataFrame) -> DataFrame:
    """Visits per (subject, teacher) as ``cnts``."""
    return visits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnts"))


def top_teachers(counts: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` most visited teachers per subject; ties go to the smaller name."""
    return (top_n_per_group(counts, ["subject"], [F.desc("cnts"), F.asc("teacher")], n)
            .select("subject", "teacher", "cnts", F.col("rk").cast("int")))


def ranked_teachers(counts: DataFrame) -> DataFrame:
    """Every teacher of every subject with its 1-based position."""
    ranked = positions_within_groups(counts, ["subject"],
                                     [F.desc("cnts"), F.asc("teacher")])
    return ranked.select("subject", "teacher", F.col("cnts").alias("visits"), "position")


def top_distinct_counts(counts: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` largest distinct counts per subject, one teacher for each.

    Teachers sharing a count collapse into the smallest name, so counts
    3, 3, 1 give rows for 3 and 1.
    """
    per_count = counts.groupBy("subject", "cnts").agg(F.min("teacher").alias("teacher"))
    top = top_n_per_group(per_count, ["subject"], [F.desc("cnts")], n, "position")
    return top.select("subject", F.col("position").cast("int"), "teacher",
                      F.col("cnts").alias("visits"))


def subject_ranking(counts: DataFrame, subject: str = "bigdata") -> DataFrame:
    """The whole ranking of one subject, matched exactly, without the subject."""
    one = counts.where(F.col("subject") == F.lit(subject))
    ranked = positions_within_groups(one, ["subject"], [F.desc("cnts"), F.asc("teacher")])
    return ranked.select("teacher", "cnts", "position")


def distinct_subjects(visits: DataFrame) -> DataFrame:
    """The distinct subjects of a visit table."""
    return visits.select("subject").distinct()


#: Top-n teachers per subject as SQL over a temporary view of visits, named
#: by ``{visits}``; ``:n`` is bound as a named parameter.
TOP_TEACHERS_SPARK_SQL = """
WITH counts AS (
  SELECT subject, teacher, count(*) AS cnts FROM {visits} GROUP BY subject, teacher
), ranked AS (
  SELECT subject, teacher, cnts,
         row_number() OVER (PARTITION BY subject ORDER BY cnts DESC, teacher) AS rk
  FROM counts
)
SELECT subject, teacher, cnts, CAST(rk AS INT) AS rk FROM ranked WHERE rk <= :n
"""


def top_teachers_sql(spark: SparkSession, visits: DataFrame, n: int = 2) -> DataFrame:
    """``top_teachers`` expressed as SQL text over a temporary view.

    The view gets a name of its own per call and is dropped once the query is
    analysed, so concurrent callers on one session do not see each other's.
    """
    view = f"visits_{uuid.uuid4().hex}"
    visits.createOrReplaceTempView(view)
    try:
        return spark.sql(TOP_TEACHERS_SPARK_SQL.format(visits=view), args={"n": n})
    finally:
        spark.catalog.dropTempView(view)


def write_rankings_by_subject(ranked: DataFrame, path: str) -> None:
    """Write one folder per subject holding (teacher, visits) by position.

    The global range sort keeps each folder's files in position order by
    part number; Spark escapes subjects that are unsafe in paths and
    restores them when the folder is read back.
    """
    (ranked.orderBy("subject", "position")
     .select("subject", "teacher", "visits")
     .write.mode("errorifexists").partitionBy("subject").parquet(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a result as JSON Lines, one object per row."""
    df.write.mode("errorifexists").json(path)


def write_top_distinct_by_subject(top: DataFrame, path: str) -> None:
    """Write the top distinct counts with one output folder per subject."""
    (top.repartition("subject").sortWithinPartitions("subject", "position")
     .write.mode("errorifexists").partitionBy("subject").parquet(path))


# --- jobs over a folder of tables -------------------------------------------

def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_visits(read_lines(spark, table_path(tables_dir, "course_visits")))


def top_teachers_job(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Top ``n`` teachers per subject of the URL log."""
    return top_teachers(count_visits(_visits(spark, tables_dir)), n)


def visit_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit table of the URL log."""
    return _visits(spark, tables_dir)


def distinct_subjects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subjects that occur in the URL log."""
    return distinct_subjects(_visits(spark, tables_dir))


def visit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per subject and teacher."""
    return count_visits(_visits(spark, tables_dir))


def ranked_teachers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subject's whole teacher ranking."""
    return ranked_teachers(count_visits(_visits(spark, tables_dir)))


def rankings_by_subject_job(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """Write each subject's ranking to its own folder and return the ranking."""
    ranked = ranked_teachers(count_visits(_visits(spark, tables_dir)))
    output = output or job_folder(spark, "rankings_by_subject")
    write_rankings_by_subject(ranked, output)
    back = spark.read.schema("teacher string, visits bigint, subject string").parquet(output)
    # An empty subject is stored as the null partition; no real subject is null.
    back = back.select(F.coalesce("subject", F.lit("")).alias("subject"), "teacher",
                       F.col("visits").alias("cnts"))
    return ranked_teachers(back)


def top_distinct_counts_job(spark: SparkSession, tables_dir: str, n: int = 2,
                            output: str | None = None) -> DataFrame:
    """Top distinct visit counts per subject, written one folder per subject."""
    top = top_distinct_counts(count_visits(_visits(spark, tables_dir)), n)
    output = output or job_folder(spark, "top_distinct_counts")
    write_top_distinct_by_subject(top, output)
    back = spark.read.schema(
        "position int, teacher string, visits bigint, subject string").parquet(output)
    return back.select(F.coalesce("subject", F.lit("")).alias("subject"),
                       "position", "teacher", "visits")


def top_teachers_sql_json_job(spark: SparkSession, tables_dir: str, n: int = 2,
                              output: str | None = None) -> DataFrame:
    """Top ``n`` teachers through SQL text, written as JSON lines and read back."""
    result = top_teachers_sql(spark, _visits(spark, tables_dir), n)
    output = output or job_folder(spark, "top_teachers_json")
    write_json_lines(result, output)
    return spark.read.schema(
        "subject string, teacher string, cnts bigint, rk int").json(output)


def subject_ranking_job(spark: SparkSession, tables_dir: str,
                        subject: str = "bigdata") -> DataFrame:
    """The whole ranking of one subject."""
    return subject_ranking(count_visits(_visits(spark, tables_dir)), subject)


def visit_line_rejects_job(spark: SparkSession, tables_dir: str,
                           output: str | None = None) -> DataFrame:
    """Quarantine malformed URL log lines and return their counts."""
    rejects = visit_line_rejects(read_lines(spark, table_path(tables_dir, "course_visits")))
    output = output or job_folder(spark, "visit_line_rejects")
    rejects.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
