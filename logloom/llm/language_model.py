"""Word bigram language model with Katz backoff, as Spark tables.

Counts are discounted by Good-Turing.  What the discounts free for a context is
shared among the words not seen after it, in proportion to their own
probability; the backoff weight makes each context's probabilities sum to one.

Words are kept as 64-bit hashes.  The end of a text is the hash of the empty
string, and also the context of the next text's first word.  A text's contexts
are therefore its tokens in another order.  Only the counts of bigrams have to be
looked up to score it.  Its score is the sum of

* for each known bigram, the logarithm of its discounted count;
* for each other bigram, the logarithms of its word's probability and of what its
  context leaves over for backing off;
* for each token, less the logarithm of its count as a context.

Bigrams are counted and looked up by a 64-bit key.  Every task packs the sorted keys
of many texts into a few arrays, one for each part of the model.  What comes back are
sums per text and the keys that are unknown.  With these, the terms of single words
are added in a second pass over the texts.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.tables import checksum_remainder, read_table, shuffle_files_removed
from logloom.session import job_folder

#: Counts above this are reliable and not discounted.
RELIABLE = 5
#: While training, every task knows at most this many of the most frequent words.
BROADCAST_WORDS = 200_000
#: While scoring, every task knows the words or the bigrams that make up at least one
#: part in so many of the training tokens, and so at most this many of them.
FREQUENT = 1_000_000
#: Training tokens for each part of the model that is counted or looked up at once.
PART_TOKENS = 500_000
#: Bytes of text that make up about one token, its white space included.
TOKEN_BYTES = 6
#: Tokens and texts whose keys a task handles at once; a longer text is a chunk of its own.
CHUNK_TOKENS, CHUNK_TEXTS = 1_000_000, 30_000
#: What a text's tokens add up to.
SUMS = ["n_tokens", "n_known", "base_score", "score"]


def token_hashes(text: Column) -> Column:
    """Hashes of the words, separated by ASCII white space with A-Z as a-z, and of the end."""
    text = F.coalesce(text, F.lit(""))
    # The general way is slow, and ``lower`` does the same where all is ASCII.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = F.array_remove(F.split(lowered, r"[\x20\x09-\x0D]+"), "")
    return F.transform(F.array_append(words, F.lit("")), lambda w: F.xxhash64(w))


def discounts(counts: dict[int, int]) -> list[float]:
    """Good-Turing factors for counts 0 to RELIABLE, given how many entries have each count.

    Where the counts of counts are too uneven for the formula, half a count is
    taken off instead.
    """
    n = [0, *(counts.get(r, 0) for r in range(1, RELIABLE + 2))]
    excess = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    factors = [0.0]
    for r in range(1, RELIABLE + 1):
        factor = 0.0
        if n[r] and excess < 1:
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - excess) / (1 - excess)
        factors.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return factors


def discounted(count: Column, factors: list[float]) -> Column:
    return count * F.coalesce(F.get(F.lit(factors), count.cast("int")), F.lit(1.0))


def counts_of_counts(table: DataFrame) -> dict[int, int]:
    rows = table.where(F.col("count") <= RELIABLE + 1).groupBy("count").agg(F.count("*").alias("n"))
    return {row["count"]: row.n for row in rows.collect()}


def written(table: DataFrame, path: str) -> DataFrame:
    """``table``, written to ``path`` and read from there.

    Dictionaries with room for a file's vocabulary keep repeated word hashes short.
    """
    table.write.option("parquet.dictionary.page.size", 8 << 20).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@dataclass(frozen=True)
class BackoffModel:
    """Tables of the model, and the totals of its training tokens.

    ``words``: word, count, log_p, log_backoff.  ``bigrams``: previous, word, count, gain.
    A gain is what a bigram scores beyond backing off.  Only ``pair_counts`` is stored (previous,
    word, count); gains follow from it and from ``factors``, the discounts of low counts.
    """

    words: DataFrame
    bigrams: DataFrame
    pair_counts: DataFrame
    factors: list[float]
    tokens: int
    vocabulary: int
    log_unknown: float


def least_frequent_count(unigrams: DataFrame, most: int) -> int:
    """A count, a power of two, that at most ``most`` words reach; 1 if there are no more words."""
    digits = F.length(F.bin("count")).alias("digits")
    words = 0
    for row in unigrams.groupBy(digits).agg(F.count("*").alias("words")).orderBy(F.desc("digits")).collect():
        words += row.words
        if words > most:
            return 2**row.digits
    return 1


def with_word_terms(pairs: DataFrame, terms: DataFrame, on: str, frequent: Column) -> DataFrame:
    """``pairs`` joined with what is known of each word in column ``on``.

    ``frequent`` picks the words that every task knows, ``BROADCAST_WORDS`` at most.  Pairs
    with one of them stay where they are, and only the others are shuffled.
    """
    known = terms.where(frequent).drop("uses").withColumn("known", F.lit(True))
    found = pairs.join(F.broadcast(known), on, "left")
    others = found.where("known IS NULL").select(pairs.columns).join(terms.where(~frequent).drop("uses"), on)
    return found.where("known").drop("known").unionByName(others)


def bigram_keys(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit keys of bigrams, spread evenly over all numbers."""
    previous, words = previous.view(np.uint64), words.view(np.uint64)
    return (previous << np.uint64(1) | previous >> np.uint64(63)) ^ words


def parts_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of the model for each key: equal ranges of keys, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def packed(numbers: np.ndarray) -> bytes:
    """Sorted numbers as differences, all first bytes first, so that high bytes compress well."""
    steps = np.diff(numbers.view(np.uint64), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def slices(part: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each part in a sorted array, and where it is."""
    used, starts = np.unique(part, return_index=True)
    for number, start, end in zip(used.tolist(), starts.tolist(), [*starts[1:].tolist(), len(part)]):
        yield number, slice(start, end)


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Texts that are handled at once, all their tokens, and the number of each token's text."""
    for batch in batches:
        sizes = batch["tokens"].map(len).to_numpy()
        for _, some in batch.groupby(np.cumsum(sizes + CHUNK_TOKENS // CHUNK_TEXTS) // CHUNK_TOKENS):
            sizes = some["tokens"].map(len).to_numpy()
            yield (some, np.concatenate(some["tokens"].to_list()),
                   np.repeat(np.arange(len(some), dtype=np.int16), sizes))


def summed_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, in their order, and the sum of its counts."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return order[starts], np.add.reduceat(counts[order], starts)


def count_pairs(texts: DataFrame, parts: int) -> DataFrame:
    """``previous``, ``word`` and ``count`` of all bigrams in ``texts`` (column ``tokens``)."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words, _ in chunks(batches):
            # Every text ends with the end token, which is also the first word's context.
            previous = np.roll(words, 1)
            keys = bigram_keys(previous, words)
            places, counts = summed_counts(keys, np.ones(len(keys), np.int64))
            part, words, previous = parts_of(keys[places], parts), words[places], previous[places]
            order = np.lexsort([words.view(np.uint64), part])
            words, previous, counts = words[order], previous[order], counts[order].astype(np.int32)
            yield pd.DataFrame([(number, packed(words[at]), previous[at].tobytes(), counts[at].tobytes())
                                for number, at in slices(part)], columns=["part", "words", "previous", "counts"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        words = np.concatenate([unpacked(data) for data in rows["words"]]).view(np.int64)
        previous = np.frombuffer(b"".join(rows["previous"]), np.int64)
        counts = np.frombuffer(b"".join(rows["counts"]), np.int32).astype(np.int64)
        places, counts = summed_counts(bigram_keys(previous, words), counts)
        order = np.argsort(words[places])  # files are smaller with equal words together
        return pd.DataFrame({"previous": previous[places][order], "word": words[places][order],
                             "count": counts[order]})

    return (texts.select("tokens").mapInPandas(pack, "part long, words binary, previous binary, counts binary")
            .groupBy("part").applyInPandas(count, "previous long, word long, count long"))


def train(texts: DataFrame, parts: int | None = None) -> BackoffModel:
    """Count all of ``texts`` (column ``tokens``) and write the model's tables.

    Bigrams are counted in ``parts`` parts, by default as many as suit the number of tokens.
    """
    parts = parts or 1 + (texts.agg(F.sum(F.size("tokens"))).first()[0] or 0) // PART_TOKENS
    folder = job_folder(texts.sparkSession, "language_model")
    with shuffle_files_removed(texts.sparkSession):
        return _train(texts, parts, folder)


def _train(texts: DataFrame, parts: int, folder: str) -> BackoffModel:
    pair_counts = written(count_pairs(texts, parts), f"{folder}/pairs")
    unigrams = written(pair_counts.groupBy("word").agg(F.sum("count").alias("count")), f"{folder}/counts")
    totals = unigrams.agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).first()
    tokens = totals.tokens or 0

    factors = discounts(counts_of_counts(unigrams))
    known = unigrams.agg(F.sum(discounted(F.col("count"), factors))).first()[0] or 0.0
    # One half count at least is kept for all unknown words together.
    whole = max(float(tokens), known + 0.5)
    words = unigrams.select("word", "count",
                            (discounted(F.col("count"), factors) / whole).alias("p"))

    factors = discounts(counts_of_counts(pair_counts))
    frequent = F.col("uses") >= least_frequent_count(unigrams, BROADCAST_WORDS)
    seen = with_word_terms(
        pair_counts, words.select("word", F.col("count").alias("uses"), F.col("p").alias("word_p")),
        "word", frequent).withColumn("kept", discounted(F.col("count"), factors))
    # Sums per context are made before the shuffle, as frequent words have many followers.
    followers = seen.groupBy(F.col("previous").alias("word")).agg(
        F.sum("kept").alias("kept"), F.sum("word_p").alias("word_p"))
    # Half a count more in every context leaves something to share out in each.
    context_count = F.col("count") + 0.5
    words = written(words.join(followers, "word", "left").select(
        "word", "count", F.log10("p").alias("log_p"),
        F.coalesce(F.log10((1 - F.col("kept") / context_count) / (1 - F.col("word_p"))), F.lit(0.0))
        .alias("log_backoff")), f"{folder}/words")
    own = words.select("word", F.col("count").alias("uses"), "log_p")
    context = words.select(F.col("word").alias("previous"), F.col("count").alias("uses"),
                           (F.log10(context_count) + F.col("log_backoff")).alias("log_context"))
    bigrams = with_word_terms(with_word_terms(pair_counts, own, "word", frequent), context, "previous", frequent)
    bigrams = bigrams.select("previous", "word", "count", (
        F.log10(discounted(F.col("count"), factors)) - F.col("log_p") - F.col("log_context")).alias("gain"))
    return BackoffModel(words, bigrams, pair_counts, factors, tokens, totals.words, math.log10((whole - known) / whole))


def found_in(held: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in the sorted array ``held``, and which of them it has."""
    if not len(held):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    places = np.minimum(np.searchsorted(held, keys), len(held) - 1)
    return places, held[places] == keys


def score_pairs(texts: DataFrame, model: BackoffModel, parts: int) -> DataFrame:
    """``row``, ``score`` of its known bigrams and ``unseen``, the keys of the others."""
    factors = np.array(model.factors)

    def log_counts(counts: np.ndarray) -> np.ndarray:
        return np.log10(counts * np.where(counts <= RELIABLE, factors[np.minimum(counts, RELIABLE)], 1.0))

    often = F.col("count") * FREQUENT >= model.tokens
    frequent = model.pair_counts.where(often).toPandas()
    keys = bigram_keys(frequent["previous"].to_numpy(np.int64), frequent["word"].to_numpy(np.int64))
    order = np.argsort(keys)
    known, known_logs = keys[order], log_counts(frequent["count"].to_numpy(np.int64)[order])

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows and frequent bigrams' sums of each chunk, and its other keys by part of the model."""
        for some, words, text in chunks(batches):
            rows, keys = some["row"].to_numpy(), bigram_keys(np.roll(words, 1), words)
            places, found = found_in(known, keys)
            sums = np.bincount(text[found], known_logs[places[found]], len(rows))
            keys, text = keys[~found], text[~found]
            order = np.argsort(keys)
            keys, text = keys[order], text[order]
            chunk = hashlib.sha256(rows.tobytes()).digest()
            asked = [(chunk, int(rows[0] % parts), rows, np.arange(len(rows), dtype=np.int16), sums, None)]
            asked += [(chunk, part, None, text[at], None, packed(keys[at]))
                      for part, at in slices(parts_of(keys, parts))]
            yield pd.DataFrame(asked, columns=["chunk", "part", "rows", "texts", "sums", "keys"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keys and counts of bigrams by part of the model."""
        held, size = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += len(batch)
            if size and (batch is None or size >= CHUNK_TOKENS):
                previous, words, counts = (np.concatenate([b[name].to_numpy() for b in held])
                                           for name in ("previous", "word", "count"))
                keys = bigram_keys(previous, words)
                order = np.argsort(keys)
                keys, counts, held, size = keys[order], counts[order], [], 0
                yield pd.DataFrame([(part, packed(keys[at]), counts[at].tobytes())
                                    for part, at in slices(parts_of(keys, parts))],
                                   columns=["part", "keys", "counts"])

    def answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Sums of one part's bigrams per text, for each chunk that asked, and the keys not found."""
        keys = np.concatenate([np.empty(0, np.uint64), *map(unpacked, held["keys"])])
        order = np.argsort(keys)
        keys, logs = keys[order], log_counts(np.frombuffer(b"".join(held["counts"]), np.int64)[order])
        answers = []
        for chunk, rows, texts, sums, asked_keys in asked[["chunk", "rows", "texts", "sums", "keys"]].values:
            unseen_texts = unseen = None
            if asked_keys is not None:
                wanted = unpacked(asked_keys)
                places, found = found_in(keys, wanted)
                unseen_texts, unseen = texts[~found], wanted[~found].view(np.int64)
                texts, text = np.unique(texts[found], return_inverse=True)
                sums = np.bincount(text, logs[places[found]], len(texts))
            answers.append((chunk, rows, texts, sums, unseen_texts, unseen))
        return pd.DataFrame(answers, columns=["chunk", "rows", "texts", "sums", "unseen_texts", "unseen"])

    def add_up(answers: pd.DataFrame) -> pd.DataFrame:
        """What all parts of the model say of one chunk's texts."""
        rows = next(rows for rows in answers["rows"] if rows is not None)
        texts, sums = (np.concatenate(answers[name].to_list()) for name in ("texts", "sums"))
        some = answers[answers["unseen"].notna()]
        owner = np.concatenate([np.empty(0, np.int16), *some["unseen_texts"]])
        unseen = np.concatenate([np.empty(0, np.int64), *some["unseen"]])[np.argsort(owner, kind="stable")]
        ends = np.cumsum(np.bincount(owner, minlength=len(rows)))
        return pd.DataFrame({"row": rows, "score": np.bincount(texts, sums, len(rows)),
                             "unseen": np.split(unseen, ends[:-1])})

    answered = "chunk binary, rows array<long>, texts array<short>, sums array<double>"
    asked = texts.select("row", "tokens").mapInPandas(ask, f"{answered}, part long, keys binary")
    held = model.pair_counts.where(~often).mapInPandas(pack, "part long, keys binary, counts binary")
    return (asked.groupBy("part").cogroup(held.groupBy("part"))
            .applyInPandas(answer, f"{answered}, unseen_texts array<short>, unseen array<long>")
            .groupBy("chunk").applyInPandas(add_up, "row long, score double, unseen array<long>"))


def word_terms(model: BackoffModel) -> DataFrame:
    """What each known word adds to the sums of a text, in its three roles.

    ``n_known``, ``base_score`` and ``token`` count for every token, ``word`` for the word and
    ``context`` for the context of an unseen bigram.
    """
    log_context = F.log10(F.col("count") + 0.5)
    return model.words.select(
        F.col("word").alias("key"), "count",
        F.log10((F.col("count") + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))).alias("base_score"),
        (-log_context).alias("token"), F.col("log_p").alias("word"),
        (log_context + F.col("log_backoff")).alias("context"))


def score_words(texts: DataFrame, model: BackoffModel, folder: str) -> DataFrame:
    """``row`` and sums of single words' terms for ``texts`` (row, tokens, unseen)."""
    terms = word_terms(model)
    often = F.col("count") * FREQUENT >= model.tokens
    frequent = terms.where(often).toPandas().sort_values("key", ignore_index=True)
    known = frequent["key"].to_numpy(np.int64)
    base, *roles = (frequent[name].to_numpy(float) for name in ("base_score", "token", "word", "context"))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums of frequent words per text, and its other words with their roles."""
        for some, words, text in chunks(batches):
            previous = np.roll(words, 1)
            unseen = np.concatenate([np.empty(0, np.int64), *some["unseen"].dropna()]).view(np.uint64)
            unseen = np.isin(bigram_keys(previous, words), unseen)
            sums, others = np.zeros((3, len(some))), []
            for role, (keys, owner) in enumerate([(words, text), (words[unseen], text[unseen]),
                                                  (previous[unseen], text[unseen])]):
                places, found = found_in(known, keys)
                places, by = places[found], owner[found]
                sums[2] += np.bincount(by, roles[role][places], len(some))
                if role == 0:
                    sums[:2] = np.bincount(by, minlength=len(some)), np.bincount(by, base[places], len(some))
                others.append((keys[~found], owner[~found], np.full(len(keys) - found.sum(), role, np.int16)))
            keys, owner, role = map(np.concatenate, zip(*others))
            order = np.argsort(owner, kind="stable")
            ends = np.cumsum(np.bincount(owner, minlength=len(some)))[:-1]
            yield pd.DataFrame({
                "row": some["row"].to_numpy(), "n_tokens": np.bincount(text, minlength=len(some)),
                "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2],
                "keys": np.split(keys[order], ends), "roles": np.split(role[order], ends)})

    known_sums = "row long, n_tokens long, n_known long, base_score double, score double"
    sums = written(texts.mapInPandas(add, f"{known_sums}, keys array<long>, roles array<short>"), folder)
    rare = sums.select("row", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("roles").alias("role"))))
    token, known = F.col("role") == 0, F.col("count").isNotNull()
    unknown_base = math.log10(0.5 / (model.tokens + 0.5 * (model.vocabulary + 1)))
    rare = rare.join(terms.where(~often), "key", "left").select(
        "row", F.lit(0).cast("long").alias("n_tokens"), (token & known).cast("long").alias("n_known"),
        F.when(token, F.coalesce("base_score", F.lit(unknown_base))).otherwise(0.0).alias("base_score"),
        F.when(token, F.coalesce("token", F.lit(0.0)))
        .when(F.col("role") == 1, F.coalesce("word", F.lit(model.log_unknown)))
        .otherwise(F.coalesce("context", F.lit(0.0))).alias("score"))
    return sums.select("row", *SUMS).union(rare)


def score_texts(texts: DataFrame, model: BackoffModel, parts: int | None = None,
                learned: Column | None = None) -> DataFrame:
    """``row``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for ``texts`` (row, tokens).

    ``row`` is a long; texts with the same one are summed up.  ``score`` is the
    base-10 logarithm of the text's probability; all unknown words count as one
    word.  ``base_score`` uses single words with half a count added to each.

    The model is looked up in ``parts`` parts, by default as many as suit texts
    of about the size of those it was trained on.

    ``learned`` is true for texts that the model was trained on.  It knows all their
    bigrams, so only the other texts are joined with the bigrams it does not know.
    """
    learned = F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))
    folder = job_folder(texts.sparkSession, "text_scores")
    with shuffle_files_removed(texts.sparkSession):
        pairs = written(score_pairs(texts, model, parts or 1 + model.tokens // PART_TOKENS), f"{folder}/pairs")
        unseen = pairs.where(F.size("unseen") > 0).groupBy("row").agg(
            F.flatten(F.collect_list("unseen")).alias("unseen"))
        known = texts.where(learned).select("row", "tokens", F.lit(None).cast("array<long>").alias("unseen"))
        others = texts.where(~learned).select("row", "tokens").join(unseen, "row", "left")
        words = score_words(known.union(others), model, f"{folder}/words")
    none = F.lit(0).cast("long")
    return words.union(pairs.select("row", none, none, F.lit(0.0), "score")).groupBy("row").agg(
        *(F.sum(name).alias(name) for name in SUMS))


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; one in five is held out from training.

    Documents with equal id and text get one row each with equal scores.  A
    64-bit hash stands for both.
    """
    held_out = checksum_remainder(F.col("doc_id"), 5) == 1
    documents = read_table(spark, tables_dir, "documents")
    docs = documents.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), held_out.alias("held_out"),
        token_hashes(F.col("text")).alias("tokens"))
    # Adding up lengths is much faster than splitting all texts once more to count their tokens.
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = train(docs.where(~F.col("held_out")), 1 + size // (TOKEN_BYTES * PART_TOKENS))
    scores = score_texts(docs, model, learned=~F.col("held_out"))
    copies = docs.groupBy("row", "doc_id", "held_out").agg(F.count("*").alias("copies"))
    each = F.col("copies")
    return (scores.join(copies, "row")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), each.cast("int"))))
            .select("doc_id", "held_out", (F.col("n_tokens") / each).cast("long").alias("n_tokens"),
                    (F.col("n_known") / each).cast("long").alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("base_score") / each).alias("base_score"),
                    (F.col("score") / each).alias("score")))
