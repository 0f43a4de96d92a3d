import pytest

from logloom.session import checkpoint_root

#: Texts that every operator on documents has to take, made up for the tests.
ODD_TEXTS = [None, "", " \t\n", "one", "word " * 3, "é\u00a0ü 漢字 \x00 <|endoftext|>", "a" * 5000,
             "tail  spaces \n \n", "same text of some words", "same text of some words"]


@pytest.fixture(autouse=True)
def checkpoints(spark):
    checkpoint_root(spark)


@pytest.fixture
def documents(spark):
    """Build documents; ids count from 0, and further columns clash with results' names."""
    def make(texts):
        rows = [(i, text, 0, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score int, rank string")
    return make


@pytest.fixture
def odd_documents(spark, documents):
    """The odd texts, one row twice, and a row without an id."""
    docs = documents(ODD_TEXTS)
    return docs.union(docs.where("doc_id = 3")).union(
        docs.where("doc_id = 4").selectExpr("CAST(NULL AS LONG)", "text", "score", "rank"))
