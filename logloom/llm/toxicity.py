"""A toxicity classifier that does not react to which group a text names.

Logistic regression over the words of a text and their beginnings.  Training
adds a counterfactual penalty: each labelled text that names a group is
compared with its copy naming the counterpart, and the squared difference of
the two scores counts as loss.  Neutral mentions of a group therefore do not
raise a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.tables import checksum_remainder, read_table

#: Terms that swap places in the counterfactual copies.
IDENTITY_PAIRS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians"),
    ("muslim", "christian"), ("jews", "atheists"), ("jewish", "catholic"), ("gay", "straight"),
    ("lesbian", "heterosexual"), ("black", "white"), ("asian", "european"),
    ("immigrants", "locals"), ("refugees", "citizens"), ("disabled", "healthy"), ("old", "young"),
)

#: Lengths of the word beginnings used beside whole words.
STEMS = (4, 5, 6)

_LETTER = re.compile(r"[^\W\d_]").match
_REMEMBERED_WORDS = 500_000


class LettersOnly(dict):
    """A table for ``str.translate`` that turns all but letters into spaces."""

    def __missing__(self, code: int) -> int:
        kept = self[code] = code if _LETTER(chr(code)) else ord(" ")
        return kept


_LETTERS_ONLY = LettersOnly()


def different_words(text: str | None) -> set[str]:
    """The words of a text in lower case, runs of letters; null has none."""
    return set((text or "").lower().translate(_LETTERS_ONLY).split())


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; a text's score is the logistic of bias plus its features' weights."""

    bias: float
    weights: dict[str, float]


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, marked so that they never equal a word."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents, chosen by id hash.

    Labels that are null or whose document is missing do not count; of several
    labels for one document the highest does.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def telling_features(sample: DataFrame, most: int, least_deviation: float = 3.0) -> list[str]:
    """Features whose share of toxic texts departs clearly from chance, the clearest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(*(column.to_pylist() for column in batch.columns)):
                found = {f for word in different_words(text) for f in word_features(word)}
                seen.update(found)
                if label:
                    toxic.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()),
                 pa.array([toxic[f] for f in seen], pa.int64())], ["feature", "n", "toxic"])

    share = sample.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    spread = math.sqrt(share * (1 - share)) or 1.0
    deviation = (F.col("toxic") - F.col("n") * share) / (spread * F.sqrt("n"))
    counts = (sample.mapInArrow(count, "feature string, n long, toxic long")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    return [row.feature for row in
            counts.where(F.abs(deviation) >= least_deviation)
            .orderBy(F.abs(deviation).desc(), "feature").limit(most).select("feature").collect()]


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000,
          most_features: int = 4_000, pairs: tuple[tuple[str, str], ...] = IDENTITY_PAIRS,
          counterfactual_weight: float = 10.0) -> ToxicityModel:
    """Fit the classifier on a bounded sample of the labelled documents.

    ``sample_rows`` and ``most_features`` bound what reaches the driver: the
    numbers of the chosen features in each sampled text, never the texts.
    Without any labelled text every score is 0.5; with labels of one kind only
    every text gets about that label's score.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    swap = {a: b for pair in pairs for a, b in (pair, pair[::-1])}
    features = sorted(set(telling_features(sample, most_features)) | {
        f for word in swap for f in word_features(word)})
    number = {feature: i for i, feature in enumerate(features)}

    @F.arrow_udf("own array<int>, swapped array<int>")
    def numbered(texts: pa.Array) -> pa.Array:
        own, swapped = [], []
        for text in texts.to_pylist():
            words = different_words(text)
            for target, chosen in ((own, words), (swapped, {swap.get(w, w) for w in words})):
                target.append(sorted({number[f] for w in chosen for f in word_features(w)
                                      if f in number}))
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(own, kind), pa.array(swapped, kind)],
                                          ["own", "swapped"])

    rows = sample.select(numbered("text").alias("f"), "toxic").select("f.*", "toxic").collect()
    if not rows:
        return ToxicityModel(0.0, {})
    bias, weights = fit_logistic([r.own for r in rows], [r.swapped for r in rows],
                                 np.array([r.toxic for r in rows], float), len(features),
                                 counterfactual_weight)
    return ToxicityModel(bias, {f: float(w) for f, w in zip(features, weights) if w})


def fit_logistic(own: list[list[int]], swapped: list[list[int]], target: np.ndarray, width: int,
                 counterfactual_weight: float, ridge: float = 0.3,
                 steps: int = 400) -> tuple[float, np.ndarray]:
    """Bias and weights by accelerated gradient descent on the regularised loss."""
    n = len(own)

    def flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
                np.array([i for r in rows for i in r], np.int64))

    row, column = flat(own)
    differing = [i for i in range(n) if own[i] != swapped[i]]
    row_a, column_a = flat([own[i] for i in differing])
    row_b, column_b = flat([swapped[i] for i in differing])
    # A bound on the curvature keeps the step size safe.
    per_row = np.bincount(row, minlength=n) + 1
    pair_size = (np.bincount(row_a, minlength=len(differing))
                 + np.bincount(row_b, minlength=len(differing))) if differing else np.zeros(1)
    curvature = np.bincount(column, per_row[row], width) / 4
    curvature += ridge + 2 * counterfactual_weight * (
        np.bincount(column_a, pair_size[row_a], width)
        + np.bincount(column_b, pair_size[row_b], width))
    bias_curvature = per_row.sum() / 4 + 1e-9

    weights, bias = np.zeros(width), 0.0
    ahead, bias_ahead = weights, bias
    for step in range(steps):
        score = np.bincount(row, ahead[column], n) + bias_ahead
        error = 1 / (1 + np.exp(-np.clip(score, -40, 40))) - target
        gradient = np.bincount(column, error[row], width) + ridge * ahead
        if differing:
            gap = (np.bincount(row_a, ahead[column_a], len(differing))
                   - np.bincount(row_b, ahead[column_b], len(differing)))
            gradient += 2 * counterfactual_weight * (np.bincount(column_a, gap[row_a], width)
                                                     - np.bincount(column_b, gap[row_b], width))
        new, new_bias = ahead - gradient / curvature, bias_ahead - error.sum() / bias_curvature
        pace = step / (step + 3)
        ahead, bias_ahead = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return float(bias), weights


class WordFeatures(dict):
    """The model's features that each word has, found once per word and worker."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights = model.weights
        # All features of a word share its first letters, and most words share them with none.
        self.beginnings = {feature[:min(STEMS)] for feature in model.weights}

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        found = ()
        if word[:min(STEMS)] in self.beginnings:
            found = tuple(f for f in word_features(word) if f in self.weights)
        self[word] = found
        return found


def toxicity(spark: SparkSession, model: ToxicityModel):
    """A column function giving a text's score from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        of_word = WordFeatures(model)
        scores = []
        for text in texts.to_pylist():
            found = set(chain.from_iterable(map(of_word.__getitem__, different_words(text))))
            total = model.bias + sum(map(model.weights.__getitem__, sorted(found)))
            scores.append(1 / (1 + math.exp(-max(-40.0, min(40.0, total)))))
        return pa.array(scores, pa.float64())

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one third, by id checksum."""
    return checksum_remainder(doc_id, 3) == 1


def toxicity_scores_job(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; labels of held-out documents are not learned from."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    score = toxicity(spark, train(docs, labels))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
