"""URL filter: host and path rules, and a classifier for the pages that no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and
path.  Everything runs as built-in column functions and Spark ML transformers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labelled URLs that the classifier is trained on at most.
TRAINING_ROWS = 5_000
#: Lengths of the character n-grams, and buckets that they are hashed into.
GRAMS = (3, 4, 5)
BUCKETS = 1 << 14


@dataclass(frozen=True)
class Rule:
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z as a-z, and path; both empty for null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring_index(url, "://", 1))
    after = F.coalesce(F.substr(url, F.length(rest) + 4), F.lit(""))
    return (F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def character_grams(host: Column, path: Column) -> Column:
    """Distinct n-grams of both parts, marked by part, with the parts' ends included."""

    def grams(text: Column, mark: str, size: int) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        return F.when(F.length(framed) >= size, F.transform(
            F.sequence(F.lit(1), F.length(framed) - size + 1),
            lambda i: F.concat(F.lit(mark), F.substr(framed, i, F.lit(size))))
        ).otherwise(F.array(F.concat(F.lit(mark), framed)))

    return F.array_distinct(F.flatten(F.array(*[
        grams(text, mark, size) for text, mark in ((host, "h"), (path, "p")) for size in GRAMS])))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES,
               labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    The longest fitting rule decides; without one, ``rule`` is null and the
    classifier decides.  It learns from ``labelled`` (``url``, ``verdict``), by
    default from pages that a rule decides, and from at most TRAINING_ROWS distinct
    rows of host, path and verdict, chosen by hash.  Without labels it allows
    everything.  Repeated rows are judged each.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda rule: (-len(rule.text), rule.text))

    def decided(value) -> Column:
        choices = [F.when(r.fits(F.col("host"), F.col("path")), value(r)) for r in longest_first]
        return F.coalesce(*choices, F.lit(None).cast("string"))

    ruled = parted.select("*", decided(lambda r: r.text).alias("rule"),
                          decided(lambda r: r.verdict).alias("ruled"))
    if labelled is None:
        examples = ruled.where("ruled IS NOT NULL").select("host", "path", "ruled")
    else:
        examples = labelled.where("verdict IS NOT NULL").select(
            host.alias("host"), path.alias("path"), F.col("verdict").alias("ruled"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    grams = character_grams(F.col("host"), F.col("path"))
    # Often repeated URLs, also with changing query strings, would crowd out the others.
    chosen = (examples.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "ruled")
              .limit(TRAINING_ROWS)
              .select(grams.alias("grams"), (F.col("ruled") == "block").cast("double").alias("label"))
              .checkpoint())
    kinds = [row.label for row in chosen.select("label").distinct().collect()]
    if len(kinds) == 2:
        model = LogisticRegression(regParam=0.01, maxIter=40).fit(hashing.transform(chosen))
        scored = model.transform(hashing.transform(ruled.withColumn("grams", grams)))
        learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:  # labels of one kind, or none, leave nothing to tell apart
        scored, learned = ruled, F.lit("block" if kinds == [1.0] else "allow")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce("ruled", learned).alias("verdict"))


def judged_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
