"""Hard negatives: rows of another label that are nearly as close as the positives.

For each anchor and each of its closest rows of the same label (its positives),
the best rows of other labels are wanted whose score lies in a window below the
positive's.  Both searches are threshold joins over an inverted index:

* With the dimensions in a fixed order, the part of a row from some dimension on
  can add at most the product of that part's norm and the anchor's norm.  Where
  that stays below the lowest threshold, the index leaves the part out.
* Partial scores are summed over the index.  A row is scored in full only if its
  partial score and the norms of the missing parts can reach the threshold.
* Thresholds start high and are lowered until an anchor's windows are full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.vectors import as_matrix, exact_products, scan_in_blocks, usable_vectors, whole_numbers

#: Anchors whose partial scores a task holds at a time, each for one batch of rows.
ANCHORS_AT_A_TIME = 256
#: Pairs of an anchor and a row that are scored in full at a time.
PAIRS_AT_A_TIME = 100_000
#: Dimensions whose lists are read together.
PANEL = 16

FOUND = "anchor_id long, window int, vec_id long, score long"


def norms_from(rows: np.ndarray) -> np.ndarray:
    """For each row the norms of its parts from dimension 0, 1, ... and from its end on."""
    squares = np.cumsum(rows[:, ::-1]**2, axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


class PartialIndex:
    """An inverted index of rows without the parts that cannot matter.

    Rows are sorted by the number of dimensions that they keep, so the list of
    every dimension is a run of rows from the top.
    """

    def __init__(self, rows: np.ndarray, least_norm: float):
        norms = norms_from(rows)
        kept = (norms[:, :-1] >= least_norm).sum(axis=1)
        self.order = np.argsort(-kept, kind="stable")[:np.count_nonzero(kept)]
        self.kept = kept[self.order]
        self.left_out = norms[self.order, self.kept]
        self.entries = np.where(np.arange(rows.shape[1]) < self.kept[:, None], rows[self.order], 0)

    def bounds(self, anchors: np.ndarray, anchor_norms: np.ndarray) -> np.ndarray:
        """The most that each row (in ``order``) can score with each anchor."""
        sums = self.left_out[:, None] * anchor_norms.T[self.kept]
        for start in range(0, anchors.shape[1], PANEL):
            count = np.searchsorted(-self.kept, -start)  # rows in the lists from ``start`` on
            panel = slice(start, start + PANEL)
            sums[:count] += self.entries[:count, panel] @ anchors[:, panel].T
        return sums


class Windows:
    """The best ``k`` rows so far in each window of scores."""

    def __init__(self, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.owner, self.low, self.high, self.k = owner, low, high, k
        self.window = self.ids = self.scores = np.empty(0, np.int64)
        self.bar = low.copy()  # scores below it can no longer enter

    def least_wanted(self, starts: np.ndarray) -> np.ndarray:
        """The least score that any window of each owner still takes."""
        return np.minimum.reduceat(self.bar, starts).astype(float)

    def add(self, owners: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer rows, each to all windows of its owner."""
        first = np.searchsorted(self.owner, owners)
        count = np.searchsorted(self.owner, owners, side="right") - first
        pair = np.repeat(np.arange(len(owners)), count)
        window = first[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        fits = (scores[pair] >= self.bar[window]) & (scores[pair] <= self.high[window])
        pair, window = pair[fits], window[fits]
        window = np.concatenate([self.window, window])
        ids = np.concatenate([self.ids, ids[pair]])
        scores = np.concatenate([self.scores, scores[pair]])
        order = np.lexsort((ids, -scores, window))
        window = window[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        best = order[place < self.k]
        self.window, self.ids, self.scores = window[place < self.k], ids[best], scores[best]
        full = place[place < self.k] == self.k - 1
        self.bar[self.window[full]] = self.scores[full]


def _offer(windows: Windows, index: PartialIndex, rows: np.ndarray, ids: np.ndarray,
           anchors: np.ndarray, first: int, possible: np.ndarray) -> None:
    """Score the ``possible`` pairs of (row in the index, anchor) in full and offer them."""
    place, anchor = np.nonzero(possible)
    for start in range(0, len(place), PAIRS_AT_A_TIME):
        part = slice(start, start + PAIRS_AT_A_TIME)
        row = index.order[place[part]]
        windows.add(first + anchor[part], ids[row], exact_products(rows[row], anchors[anchor[part]]))


def _fill_windows(k: int, same_label: bool) -> Callable[[pa.Table], Callable]:
    """A task finding the best ``k`` rows of the same, or of other, labels in every window."""

    def task(queries: pa.Table) -> Callable:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not queries.num_rows:
                return
            anchors = whole_numbers(as_matrix(queries["embedding"], queries.num_rows))
            heavy_first = np.argsort(-np.abs(anchors).sum(axis=0), kind="stable")
            anchors = anchors[:, heavy_first]
            anchor_ids, labels = queries["vec_id"].to_numpy(), queries["label"].to_numpy()
            norms = norms_from(anchors)
            lengths = queries["lows"].combine_chunks().value_lengths().to_numpy()
            windows = Windows(np.repeat(np.arange(len(anchors)), lengths),
                              queries["lows"].combine_chunks().flatten().to_numpy(),
                              queries["highs"].combine_chunks().flatten().to_numpy(), k)
            starts = np.cumsum(lengths) - lengths
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = whole_numbers(as_matrix(batch["embedding"], batch.num_rows))[:, heavy_first]
                ids, row_labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
                for first in range(0, len(anchors), ANCHORS_AT_A_TIME):
                    part = slice(first, first + ANCHORS_AT_A_TIME)
                    lowest = windows.least_wanted(starts)[part]
                    with np.errstate(all="ignore"):
                        needed = np.where(lowest > 0, lowest / norms[part, 0] * (1 - 1e-9), 0)
                        index = PartialIndex(rows, needed.min())
                        bounds = index.bounds(anchors[part], norms[part])
                        bounds += 1e-9 * np.abs(bounds) + 1e-9  # for sums that doubles round
                    bounds = np.nan_to_num(bounds, nan=1e300, posinf=1e300)
                    wrong = (row_labels[index.order, None] == labels[part]) != same_label
                    wrong |= ids[index.order, None] == anchor_ids[part]
                    bottom = bounds.min(axis=0, initial=1e300)
                    bounds[wrong] = -np.inf
                    top = bounds.max(axis=0, initial=-np.inf)
                    above, reach = np.full(len(top), np.inf), 1 / 16
                    while True:
                        lowest = np.maximum(windows.least_wanted(starts)[part], bottom)
                        unsettled = (above > lowest) & (top >= lowest)
                        if not unsettled.any():
                            break
                        threshold = lowest
                        if reach < 1:  # the last step goes down to the lowest without rounding
                            down = top - reach * (np.where(unsettled, top, 0) - lowest)
                            threshold = np.minimum(np.maximum(down, lowest), above)
                        possible = (bounds >= threshold) & (bounds < above) & unsettled
                        _offer(windows, index, rows, ids, anchors[part], first, possible)
                        above, reach = threshold, 2 * reach
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor_ids[windows.owner[windows.window]]),
                 pa.array((windows.window - starts[windows.owner[windows.window]]).astype(np.int32)),
                 pa.array(windows.ids), pa.array(windows.scores)],
                ["anchor_id", "window", "vec_id", "score"])

        return scan

    return task


def hard_negatives(rows: DataFrame, anchor_condition: str, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """The best ``negatives`` per anchor and positive, as whole-number inner products.

    Anchors are the ``rows`` (vec_id, embedding, label) that meet
    ``anchor_condition``; their positives are the ``positives`` other rows of the
    same label with the highest scores.  A negative has another label and a score
    from ``low_percent`` to ``high_percent`` of the positive's.  Equal scores go by
    the smaller ``vec_id``.  Rows without a label take no part, nor do those that
    ``usable_vectors`` leaves out; with fewer matches than wanted all are returned.
    Result: anchor_id, positive_id, rank (from 1), negative_id and both scores.
    """
    vectors = usable_vectors(rows.where("label IS NOT NULL"), also=("label",))
    anchors = vectors.where(anchor_condition)
    anything = anchors.selectExpr("*", "array(-9223372036854775807L) AS lows",
                                  "array(9223372036854775807L) AS highs")
    same = _best(scan_in_blocks(vectors, anything, FOUND, _fill_windows(positives, True)), positives)
    wanted = (same.select("anchor_id", F.col("vec_id").alias("positive_id"),
                          F.col("score").alias("positive_score"),
                          F.expr(f"CAST(ceil(CAST(score AS decimal(20, 0)) * {low_percent} / 100)"
                                 " AS long)").alias("low"),
                          F.expr(f"CAST(floor(CAST(score AS decimal(20, 0)) * {high_percent} / 100)"
                                 " AS long)").alias("high"))
              .where("low <= high").groupBy("anchor_id")
              .agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score", "low", "high")))
                   .alias("positives")).checkpoint())
    below = (anchors.join(wanted, F.col("vec_id") == F.col("anchor_id"))
             .select("vec_id", "embedding", "label", F.col("positives.low").alias("lows"),
                     F.col("positives.high").alias("highs")))
    others = _best(scan_in_blocks(vectors, below, FOUND, _fill_windows(negatives, False)), negatives)
    return (others.join(wanted, "anchor_id").withColumn("positive", F.col("positives")[F.col("window")])
            .select("anchor_id", "positive.positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive.positive_score", F.col("score").alias("negative_score")))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of all tasks' rows per window, ranked from 1."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
