import numpy as np
import pytest

from logloom.llm.hard_negatives import hard_negatives
from tests.llm.test_vectors import ODD

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def by_scoring_all(rows, labels, anchors):
    whole = [[int(x) for x in row] for row in np.floor(256 * rows)]
    found = []
    for anchor in anchors:
        scores = [sum(a * b for a, b in zip(whole[anchor], row)) for row in whole]
        same = [(-s, i) for i, s in enumerate(scores) if i != anchor and labels[i] == labels[anchor]]
        for negated, positive in sorted(same)[:5]:
            others = [(-s, i) for i, s in enumerate(scores)
                      if labels[i] != labels[anchor] and 50 * -negated <= 100 * s <= 95 * -negated]
            found += [(anchor, positive, rank, i, -negated, -s)
                      for rank, (s, i) in enumerate(sorted(others)[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("dimensions, scale, kinds", [(4, 1, 3), (20, 0.02, 3), (5, 1e6, 3), (30, 1, 80)])
def test_negatives_equal_scoring_all(spark, dimensions, scale, kinds):
    """With 80 labels most anchors have fewer than five positives."""
    draw = np.random.default_rng(dimensions)
    rows = draw.normal(size=(300, dimensions)) * scale
    rows[50:150], rows[200:210] = rows[50], 0  # a very common vector, and zeros
    labels = draw.integers(0, kinds, 300).tolist()
    table = [(i, row.tolist(), label, "x") for i, (row, label) in enumerate(zip(rows, labels))]
    odd = [(vec_id, vector, 1, "x") for vec_id, vector in ODD] + [(990, rows[0].tolist(), None, "x")]
    found = hard_negatives(spark.createDataFrame(table + table[:4] + odd, SCHEMA).repartition(3),
                           "vec_id % 10 = 0 AND vec_id < 300")
    expected = by_scoring_all(rows, labels, range(0, 300, 10))
    assert len(expected) > 100
    if scale > 1:
        assert max(abs(row[4]) for row in expected) > 2**53
    assert sorted(map(tuple, found.collect())) == expected


def test_few_rows_and_none(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, "")], SCHEMA)
    assert hard_negatives(two, "vec_id = 0").count() == 0
    third = spark.createDataFrame([(2, [0.9, 0.0], 2, "")], SCHEMA)
    assert [tuple(r) for r in hard_negatives(two.union(third), "vec_id = 0").collect()] == [
        (0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives(two.where("vec_id > 5"), "vec_id = 0").count() == 0
