"""Exact top-k search by inner product with the threshold algorithm.

Every dimension has a list of the rows sorted by that component.  All lists
are read from their best end for a query at the same pace, and each row met is
scored in full.  No unread row can score more than the components last read
give together, so reading stops once the k-th best score lies above that bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logloom.llm.tables import read_table
from logloom.llm.vectors import (
    EXACT, BestFound, as_matrix, exact_products, search_in_blocks, usable_vectors, whole_numbers,
)

_FIRST_READ = 64


class SortedLists:
    """Rows of whole numbers with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.greatest = np.abs(rows).max(initial=0)
        self.met = 0  # rows scored in the last search
        self.order = np.argsort(rows, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(rows, self.order.T, axis=0).T.copy()

    def search(self, query: np.ndarray, number: int, best: BestFound) -> None:
        count, self.met = len(self.ids), 0
        small = self.greatest * np.abs(query).max(initial=0) * len(query) < EXACT
        used = np.flatnonzero(query)
        rising = query[used] < 0  # for these, the smallest components are best
        met = np.zeros(count, bool)
        read, upto = 0, min(_FIRST_READ, count)
        while read < count:
            fresh = np.zeros(count, bool)
            fresh[self.order[used[rising], read:upto]] = True
            fresh[self.order[used[~rising], count - upto:count - read]] = True
            if not len(used) or met.sum() + fresh.sum() > count // 2:
                fresh[:] = True  # most rows are met anyway: score the rest in one go
                upto = count
            rows = np.flatnonzero(fresh & ~met)
            met |= fresh
            self.met += len(rows)
            scored = self.rows if len(rows) == count else self.rows[rows]
            scores = scored @ query if small else exact_products(scored, query)
            good = scores >= best.bar(number)
            if good.any():
                rows, scores = rows[good], scores[good]
                if len(rows) > 4 * best.k:  # keep what may rank, with all ties
                    least = np.partition(scores, -best.k - 1)[-best.k - 1]
                    rows, scores = rows[scores >= least], scores[scores >= least]
                best.add(number, self.ids[rows], scores)
            last = np.where(rising, self.values[used, upto - 1], self.values[used, count - upto])
            slack = 1e-12 * (np.abs(last) @ np.abs(query[used]))  # for sums that doubles round
            if best.bar(number) > last @ query[used] + slack:
                break
            read, upto = upto, min(4 * upto, count)


def threshold_search(k: int) -> Callable[[pa.Table], Callable]:
    def task(queries: pa.Table) -> Callable:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not queries.num_rows:
                return
            wanted = whole_numbers(as_matrix(queries["embedding"], queries.num_rows))
            best = BestFound(queries["vec_id"].to_numpy(), k, np.int64)
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = whole_numbers(as_matrix(batch["embedding"], batch.num_rows))
                lists = SortedLists(batch["vec_id"].to_numpy(), rows)
                for number, query in enumerate(wanted):
                    lists.search(query, number, best)
            yield best.batch(pa.int64())

        return scan

    return task


def exact_top_k(rows: DataFrame, query_condition: str, k: int = 5) -> DataFrame:
    """The ``k`` rows of highest score for each row that meets ``query_condition``.

    Scores are inner products of the whole-number components.  A row never
    answers itself; with fewer than ``k`` others all are returned.  See
    ``usable_vectors`` for rows that take no part.  Scores that no long can
    hold become the nearest number that it can.
    """
    vectors = usable_vectors(rows)
    return search_in_blocks(vectors, vectors.where(query_condition), k, "long", threshold_search(k))


def exact_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all embeddings."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")
