"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, tables folder).  ``run`` writes
every stage's result to the checkpoint folder and reads it back for the next
one, so a lost executor costs at most the stage that it was working on.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import packing, personal_data, repeats, simhash, toxicity
from logloom.llm.tables import read_table, tokenizer_file
from logloom.session import job_folder

#: Documents with this toxicity score or more are rejected.
TOXIC = 0.7
#: Passages that repeat for this many bytes are removed: about 45 words of prose.
REPEATED_BYTES = 250
#: Whole texts that a Python worker gets at a time.  Workers live through all stages
#: and keep the memory that their largest batch took.
TEXTS_AT_A_TIME = 1_000


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.train(read_table(spark, tables_dir, "documents"), labels)
    return docs.where(toxicity.toxicity(spark, model)("text") < TOXIC)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document, or the text itself, had before."""
    return with_new_length(repeats.with_shorter_text(docs, REPEATED_BYTES))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind in brackets."""
    redact = personal_data.redaction(spark, personal_data.train(docs))
    return with_new_length(docs.withColumn("text", redact("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def with_new_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send Python workers at most ``TEXTS_AT_A_TIME`` rows at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(TEXTS_AT_A_TIME))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), job_folder(spark, "corpus_pipeline")
    with small_batches(spark):
        for name, stage in STAGES:
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    return docs
