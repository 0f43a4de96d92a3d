from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import vectors as blocks
from logloom.llm.top_k import SortedLists, exact_top_k, threshold_search
from logloom.session import checkpoint_root

ODD = [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [None] + [1.0] * 7),
       (None, [1.0] * 8), (1100, [1.0] * 3), (1150, [])]


@pytest.fixture
def vectors(spark):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(800, 8)).astype(np.float32)
    rows[100:400] = rows[100]  # one very common vector
    table = [(i, row.tolist()) for i, row in enumerate(rows)]
    return rows.astype(float), spark.createDataFrame(
        table + table[:3] + ODD, "vec_id long, embedding array<float>").repartition(5)


def best(scores, own, k):
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [int(i) for i in order if i != own][:k]


def test_exact_search_equals_scoring_all(vectors):
    rows, table = vectors
    whole = np.floor(256 * rows)
    found = exact_top_k(table, "vec_id % 50 = 0").where("query_id < 800").toPandas()
    assert found.query_id.nunique() == 16
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = whole @ whole[query]
        zeros = [950] if sorted(scores)[-6] < 0 else []  # the all-zero vector scores 0
        assert not zeros and own.vec_id.tolist() == best(scores, query, 5)
        assert own.score.tolist() == scores[own.vec_id].tolist()


def test_matches_are_written_before_the_next_block_of_queries(spark, vectors, monkeypatch):
    rows = blocks.usable_vectors(vectors[1])
    queries = rows.where("vec_id % 50 = 0")
    whole = blocks.search_in_blocks(rows, queries, 5, "long", threshold_search(5)).collect()
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before, written = set(folder.rglob("*.parquet")), []

    def task(share):
        written.append(len(set(folder.rglob("*.parquet")) - before))
        return threshold_search(5)(share)

    monkeypatch.setattr(blocks, "QUERIES_AT_A_TIME", 6)
    found = blocks.search_in_blocks(rows, queries, 5, "long", task).collect()
    assert sorted(found) == sorted(whole)
    assert len(written) == 3 and 0 == written[0] < written[1] < written[2]


def test_bound_ends_a_search_early():
    """Few rows are large in the query's main dimension, so the others need no score."""
    draw = np.random.default_rng(5)
    rows = np.floor(256 * draw.pareto(1.5, size=(20_000, 4)))
    lists, best = SortedLists(np.arange(20_000), rows), blocks.BestFound(np.array([-1]), 5, np.int64)
    query = np.array([300.0, 2.0, 0.0, 1.0])
    lists.search(query, 0, best)
    assert lists.met < 2_000
    scores = rows @ query
    assert best.ids[0].tolist() == np.lexsort((np.arange(20_000), -scores))[:5].tolist()


def test_scores_beyond_exact_doubles(spark):
    rows = [(i, [1e6 + i / 256, 3.0, 1 / 256]) for i in range(0, 400, 50)] + [(1, [1e15, 0.0, 0.0])]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 50")
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(1, 2**63 - 1)] + [
        (i, (256_000_000 + 50) * (256_000_000 + i) + 768 * 768 + 1) for i in (350, 300, 250, 200)]
