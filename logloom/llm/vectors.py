"""Vector tables, and searches of a stated set of queries against all rows.

Queries are taken in blocks of a fixed size.  One block at a time is sent to
all tasks, which scan their share of the rows and write their best few for each
query before the next block is read.  Memory depends on the block, never on the
number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import job_folder

#: Queries sent to all tasks at a time; 16,384 vectors of 64 numbers take 8 MB.
QUERIES_AT_A_TIME = 16_384

#: Up to here doubles add and multiply whole numbers exactly.
EXACT = 2.0**53

FOUND = "query_id long, vec_id long, score {}"


def usable_vectors(rows: DataFrame, zero: bool = True, also: tuple[str, ...] = (),
                   kind: str = "array<double>") -> DataFrame:
    """``vec_id`` and ``embedding`` (of type ``kind``) of the rows that can be compared, written once.

    Columns named in ``also`` are kept.

    Rows take no part whose id or vector is null, whose vector holds null or
    non-finite numbers, is all zero (unless ``zero``), or has another length
    than most vectors.  Of several vectors with one id the greatest counts.
    """
    fit = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    fit &= F.size("embedding") > 0
    if not zero:
        fit &= F.exists("embedding", lambda x: x != 0)
    kept = rows.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(fit).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(kind), *also)
    common = (kept.groupBy(F.size("embedding").alias("size")).count()
              .orderBy(F.desc("count"), "size").first())
    return (kept.where(F.size("embedding") == (common.size if common else 0))
            .groupBy("vec_id").agg(F.max(F.struct("embedding", *also)).alias("row"))
            .select("vec_id", "row.*").checkpoint())


def as_matrix(vectors: pa.Array | pa.ChunkedArray, count: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten()).reshape(count, -1)


def scan_in_blocks(vectors: DataFrame, queries: DataFrame, schema: str,
                   task: Callable[[pa.Table], Callable],
                   kept: Callable[[DataFrame], DataFrame] = lambda found: found) -> DataFrame:
    """What the tasks find in their share of ``vectors`` for all ``queries``.

    ``task`` gets a block of queries and returns the function that scans a
    partition for them.  ``kept`` picks what is written of a block's matches.
    """
    blocks = max(1, -(-queries.count() // QUERIES_AT_A_TIME))
    folder = job_folder(vectors.sparkSession, "vector_matches")
    for block in range(blocks):
        share = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        # No name is kept for the collected block, so that it is freed before the next.
        found = kept(vectors.mapInArrow(task(share.toArrow()), schema))
        found.write.mode("append").parquet(folder)
    return vectors.sparkSession.read.schema(found.schema).parquet(folder)


def search_in_blocks(vectors: DataFrame, queries: DataFrame, k: int, score_type: str,
                     task: Callable[[pa.Table], Callable]) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries``, ranked from 1.

    Ties go to the smaller ``vec_id``; see ``scan_in_blocks`` for ``task``.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return (found.distinct().withColumn("rank", F.row_number().over(order))
                .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    return scan_in_blocks(vectors, queries, FOUND.format(score_type), task, best)


def whole_numbers(vectors: np.ndarray, scale: int = 256) -> np.ndarray:
    """Components multiplied by ``scale`` and rounded down."""
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(scale * vectors))


def stay_exact(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether doubles hold all inner products of these whole numbers exactly."""
    return bool(np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[-1] < EXACT)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers with ``right``, a row or as many rows.

    Products that doubles cannot hold are computed with unlimited integers; what
    no long can hold becomes the nearest number that it can.
    """
    with np.errstate(all="ignore"):
        scores = np.einsum("ij,ij->i", left, right) if right.ndim == 2 else left @ right
        if stay_exact(left, right):
            return scores.astype(np.int64)
        greatest = np.abs(left).max(axis=1) * np.abs(right).max(axis=-1)
        large = greatest * left.shape[1] >= EXACT
    exact = np.where(large, 0, scores).astype(np.int64)
    limits = np.iinfo(np.int64)
    for row in np.flatnonzero(large):
        other = right[row] if right.ndim == 2 else right
        score = sum(int(a) * int(b) for a, b in zip(left[row].tolist(), other.tolist()))
        exact[row] = min(max(score, limits.min + 1), limits.max)
    return exact


class BestFound:
    """The best ``k`` ids and scores so far for each of some queries."""

    def __init__(self, query_ids: np.ndarray, k: int, kind: type = np.float64):
        self.query_ids, self.k, self.kind = query_ids, k, kind
        self.ids = [np.empty(0, np.int64)] * len(query_ids)
        self.scores = [np.empty(0, kind)] * len(query_ids)

    def bar(self, query: int) -> float:
        """The score below which a row can no longer enter."""
        return self.scores[query][-1] if len(self.scores[query]) == self.k else -np.inf

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer rows; the query's own row and rows seen before do not count."""
        new = ids != self.query_ids[query]
        ids = np.concatenate([self.ids[query], ids[new]])
        scores = np.concatenate([self.scores[query], scores[new]])
        ids, first = np.unique(ids, return_index=True)
        order = np.lexsort((ids, -scores[first]))[:self.k]
        self.ids[query], self.scores[query] = ids[order], scores[first][order]

    def batch(self, score_type: pa.DataType) -> pa.RecordBatch:
        counts = [len(ids) for ids in self.ids]
        scores = np.concatenate([*self.scores, np.empty(0, self.kind)])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.query_ids, counts), pa.int64()),
             pa.array(np.concatenate([*self.ids, np.empty(0, np.int64)]), pa.int64()),
             pa.array(scores).cast(score_type)], ["query_id", "vec_id", "score"])
