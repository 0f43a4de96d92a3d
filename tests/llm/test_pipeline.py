"""Each stage of the pipeline on texts made up for these tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logloom.llm import repeats, toxicity

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "sa", "to", "ve") for b in ("ran", "sol", "tik", "mer", "n")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, rank int"


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture
def docs(spark):
    def make(texts):
        return spark.createDataFrame([(i, text, "en", "s", len(text or ""), "own", 7)
                                      for i, text in enumerate(texts)], SCHEMA)
    return make


def texts_after(stage, spark, found, tables=""):
    result = dict(corpus_pipeline.STAGES)[stage](spark, found, tables)
    assert result.columns == found.columns
    rows = {row.doc_id: row for row in result.collect()}
    assert all(row.kept == "own" and row["rank"] == 7 for row in rows.values())
    assert all(row.text is None or row.n_chars == len(row.text) for row in rows.values())
    return {doc_id: row.text for doc_id, row in rows.items()}


def test_passages_of_fifty_words_are_removed_once(spark, docs):
    passage = prose("shared", 50)
    texts = [f"{prose(i, 60)} {passage} {prose(f"tail {i}", 60)}" for i in range(4)] + [None, "", prose(99, 80)]
    left = texts_after("repeated_passages", spark, docs(texts))
    assert len(left) == 7 and left[0] == texts[0] and left[6] == texts[6]
    for i in (1, 2, 3):
        assert passage[10:-10] not in left[i]
        assert left[i].startswith(prose(i, 60)[:-10]) and left[i].endswith(prose(f"tail {i}", 60)[10:])


def test_one_near_copy_stays(spark, docs):
    text = prose("copied", 400)
    left = texts_after("near_duplicates", spark, docs([text, text, text + " end", prose(1, 400), "", None]))
    assert set(left) == {0, 3, 4}


def test_personal_data_is_redacted(spark, docs):
    plain = prose(5, 40)
    left = texts_after("personal_data", spark, docs(
        [f"write to someone@example.org or 192.0.2.7 {plain}", plain, None, ""]))
    assert "example.org" not in left[0] and "192.0.2.7" not in left[0] and left[1] == plain


def test_toxic_documents_go(spark, data_root):
    tables = f"{data_root}/sf0.1"  # smaller tables hold too few toxic texts to learn from
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    kept = dict(corpus_pipeline.STAGES)["toxicity"](spark, documents, tables)
    assert kept.columns == documents.columns
    taught = labels.where(~toxicity.held_out(F.col("doc_id")))
    toxic = taught.where("toxic = 1")
    assert kept.join(toxic, "doc_id").count() <= 0.1 * toxic.count()
    clean = labels.where("toxic = 0")
    assert kept.join(clean, "doc_id").count() >= 0.99 * clean.count()


def test_packing_places_every_document(spark, docs):
    packed = dict(corpus_pipeline.STAGES)["packing"](spark, docs(["", None, prose(1, 5000)]), "").collect()
    assert {row.doc_id for row in packed} == {0, 1, 2}
    assert max(row.offset + row.length for row in packed) <= 2048


@pytest.mark.parametrize("stage", ["near_duplicates", "repeated_passages", "personal_data", "packing"])
def test_no_documents(spark, docs, stage):
    empty = docs(["x"]).where(F.lit(False))
    assert dict(corpus_pipeline.STAGES)[stage](spark, empty, "").count() == 0


def test_workers_get_few_texts_at_a_time(spark, tmp_path, docs, monkeypatch):
    def sizes(spark, found, tables):
        def count(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

        return found.coalesce(1).mapInArrow(count, "rows long")

    docs([prose(i, 5) for i in range(3000)]).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    assert [row["rows"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [1000] * 3
    assert spark.conf.get(setting) == before


def test_texts_pass_through_one_python_worker_per_task(spark, docs):
    def python_steps(found):
        return found._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")

    found = docs(["write to someone@example.org", "", None])
    stages = dict(corpus_pipeline.STAGES)
    assert python_steps(stages["personal_data"](spark, found, "")) == 1
    assert (python_steps(stages["repeated_passages"](spark, found, ""))
            == python_steps(repeats.without_repeats(found)))
