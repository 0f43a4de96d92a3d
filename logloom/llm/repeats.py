"""Removal of long passages that occur more than once in a collection of texts.

A passage counts as repeated when a string of ``length`` bytes starts at two
places, in one text or in two.  Comparing all suffixes of a large collection
would take many times its size, so three steps narrow the work down:

1. Every start is assigned to an anchor, the smallest hash of the short strings
   inside its ``length`` bytes.  Equal strings have equal anchors.  Starts
   between two anchors form a run, and most runs are settled by counting: the
   anchor occurs once, or the whole run occurs twice.
2. Runs at the edges of passages share an anchor but differ somewhere.  Their
   bytes are sorted as suffixes, where equal strings stand side by side.  In
   that order the previous smaller position is the longest previous factor's
   earlier copy, and the next one a later copy.
3. Anchors with very many such runs, as in a notice that a third of all texts
   quote, are counted string by string instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.tables import read_table, shuffle_files_removed

#: Runs of one anchor that one task compares as suffixes.
RUNS_IN_ONE_TASK = 4_000
#: Bytes sorted as suffixes at a time.
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_HIGH_HALF = np.uint64(0xFFFFFFFF00000000)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, np.uint64)))


class RollingHash:
    """Hashes of any substring of ``data`` in constant time."""

    def __init__(self, data: bytes):
        size = 1 << max(16, len(data).bit_length())
        values = _BYTE_VALUES[np.frombuffer(data, np.uint8)] * _powers(_BASE, size)[:len(data)]
        self.sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
        self.inverse = _powers(pow(_BASE, -1, 2**64), size)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start]
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ mixed >> np.uint64(29)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima of blocks."""
    count = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max,
                                       values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def anchor_runs(data: bytes, length: int) -> dict[str, np.ndarray]:
    """Runs of starts with one anchor: anchor hash, hash of all bytes, first start, number."""
    if len(data) < length:
        return {name: np.empty(0, np.int64) for name in ("anchor", "content", "start", "starts")}
    hashes, short = RollingHash(data), length // 2
    places = np.arange(len(data) - short + 1)
    grams = hashes.between(places, places + short)
    # The position in the low half makes the leftmost of equal hashes the smallest.
    nearest = sliding_minimum(grams & _HIGH_HALF | places.astype(np.uint64), length - short + 1)
    start = np.flatnonzero(np.append(True, nearest[1:] != nearest[:-1]))
    end = np.append(start[1:], len(nearest))
    anchor = grams[(nearest[start] & ~_HIGH_HALF).astype(np.int64)]
    return {"anchor": anchor.view(np.int64), "start": start, "starts": end - start,
            "content": hashes.between(start, end + length - 1).view(np.int64)}


def _rows_per_text(columns: list[dict[str, np.ndarray]], kinds: dict[str, pa.DataType]) -> pa.Array:
    """An array of structs for each text."""
    some = next(iter(kinds))
    ends = np.cumsum([0] + [len(c[some]) for c in columns])
    values = [pa.array(np.concatenate([c[name] for c in columns] or [np.empty(0)]).astype(
        kind.to_pandas_dtype()), kind) for name, kind in kinds.items()]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.StructArray.from_arrays(values, list(kinds)))


def _runs(length: int):
    kinds = {"anchor": pa.int64(), "content": pa.int64(), "start": pa.int32(), "starts": pa.int32()}

    @F.arrow_udf("array<struct<anchor: long, content: long, start: int, starts: int>>")
    def runs(texts: pa.Array) -> pa.Array:
        return _rows_per_text([anchor_runs((t or "").encode(), length) for t in texts.to_pylist()],
                              kinds)

    return runs


def _run_bytes(length: int):
    @F.arrow_udf("array<binary>")
    def contents(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), runs.to_pylist()):
            data = text.encode()
            out.append([data[r["start"]:r["start"] + r["starts"] + length - 1] for r in found])
        return pa.array(out, pa.list_(pa.binary()))

    return contents


def _run_strings(length: int):
    @F.arrow_udf("array<long>")
    def strings(contents: pa.Array) -> pa.Array:
        out = []
        for data in contents.to_pylist():
            places = np.arange(len(data) - length + 1)
            out.append(RollingHash(data).between(places, places + length).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return strings


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of each position's suffix by its first ``length`` bytes; equal strings share one.

    Ranks of short prefixes are combined into those of prefixes twice as long.
    Positions less than ``length`` bytes before the end have no meaningful rank.
    """
    rank, known = data.astype(np.uint64), 1
    while known < length:
        step = min(known, length - known)
        pair = rank[:len(rank) - step] * (rank.max() + np.uint64(1)) + rank[step:]
        if known >= 4 or known + step == length:  # up to there the pairs themselves stay small
            pair = np.unique(pair, return_inverse=True)[1].astype(np.uint64)
        rank, known = pair, known + step
    return rank


def repeated_starts(contents: list[bytes], length: int, keep_first: bool) -> list[np.ndarray]:
    """For each content, whether the string at each start has another, or an earlier, copy.

    Contents must come in text order.  Suffixes with an equal prefix are
    neighbours in suffix order, sorted by position: the neighbour before is the
    earlier copy, the one after a later copy.
    """
    sizes = np.array([len(c) for c in contents])
    rank = prefix_ranks(np.frombuffer(b"".join(contents), np.uint8), length)
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    inside = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    order = np.argsort(rank[inside], kind="stable")
    same = np.diff(rank[inside][order]) == 0
    copied = np.zeros(len(inside), bool)
    copied[order[1:][same]] = True
    if not keep_first:
        copied[order[:-1][same]] = True
    return np.split(copied, np.cumsum(counts)[:-1])


def _compare_runs(length: int, keep_first: bool):
    def settle(rows: list[dict]) -> pa.RecordBatch:
        found = {"doc_id": [], "text_hash": [], "start": [], "starts": []}
        if rows:
            flags = repeated_starts([row["bytes"] for row in rows], length, keep_first)
            for row, copied in zip(rows, flags):
                edges = np.flatnonzero(np.diff(copied.astype(np.int8), prepend=0, append=0))
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                    for name, value in (("doc_id", row["doc_id"]), ("text_hash", row["text_hash"]),
                                        ("start", row["start"] + a), ("starts", b - a)):
                        found[name].append(value)
        return pa.RecordBatch.from_arrays(
            [pa.array(found["doc_id"], pa.int64()), pa.array(found["text_hash"], pa.int64()),
             pa.array(found["start"], pa.int32()), pa.array(found["starts"], pa.int32())],
            list(found))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if held >= BLOCK_BYTES and row["anchor"] != rows[-1]["anchor"]:
                    yield settle(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row["bytes"])
        yield settle(rows)

    return compare


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans``, an array of (start, starts), of texts with repeats.

    At each of ``starts`` places from byte ``start`` on begins a string of
    ``length`` bytes that occurs again, or, with ``keep_first``, occurred before:
    in a document with a smaller id or further ahead in the same text.  With
    ``keep_first``, rows with equal id and text count as one document.
    """
    # Texts are shuffled here and once more by callers; both need not be on disk together.
    with shuffle_files_removed(docs.sparkSession):
        return _repeated_spans(docs, length, keep_first)


def _repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    key = ["doc_id", "text_hash"]
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    runs = texts.select(*key, F.inline(_runs(length)("text")))
    place = F.struct(*key, "start")
    # Most anchors occur once and are left out first.  What remains is counted before each
    # shuffle and joined back, so a passage in a third of all texts is spread over tasks.
    # Written anchors leave the join a shuffle of its own, whose large partitions Spark can split.
    anchors = (runs.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1")
               .select("anchor").checkpoint())
    common = runs.join(anchors, "anchor").checkpoint()
    contents = common.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    variants = contents.groupBy("anchor").agg(F.count("*").alias("variants"))
    ranked = (common.join(contents.join(variants, "anchor"), ["anchor", "content"])
              .withColumn("later", ~place.eqNullSafe(F.col("first")))
              .withColumn("mixed", F.col("variants") > 1).drop("first").checkpoint())
    settled = ranked.where("later" if keep_first else "copies > 1")

    # One run of each content stands for its copies.
    lists = (ranked.where("mixed AND NOT later").groupBy(key)
             .agg(F.collect_list(F.struct("anchor", "start", "starts", "variants")).alias("runs")))
    edges = (texts.where("text IS NOT NULL").join(lists, texts_match(texts, lists))
             .select(texts["doc_id"], texts["text_hash"], "runs",
                     _run_bytes(length)("text", "runs").alias("bytes"))
             .select(*key, F.inline(F.arrays_zip("runs", "bytes")))
             .select(*key, "runs.*", "bytes").checkpoint())
    few = (edges.where(F.col("variants") <= RUNS_IN_ONE_TASK).repartition("anchor")
           .sortWithinPartitions("anchor", *key, "start").select(*key, "anchor", "start", "bytes")
           .mapInArrow(_compare_runs(length, keep_first),
                       "doc_id long, text_hash long, start int, starts int"))
    strings = (edges.where(F.col("variants") > RUNS_IN_ONE_TASK)
               .select(*key, "anchor", "start", F.posexplode(_run_strings(length)("bytes")))
               .select(*key, "anchor", (F.col("start") + F.col("pos")).alias("start"),
                       F.col("col").alias("string")))
    copied = strings.groupBy("anchor", "string").agg(F.min(place).alias("first"),
                                                     F.count("*").alias("copies")).where("copies > 1")
    many = strings.join(copied, ["anchor", "string"])
    if keep_first:
        many = many.where(place != F.col("first"))
    columns = [*key, "start", "starts"]
    return (settled.select(columns).union(few).union(many.select(*key, "start", F.lit(1)))
            .groupBy(key).agg(F.collect_list(F.struct("start", "starts")).alias("spans")))


def texts_match(left: DataFrame, right: DataFrame) -> Column:
    return ((left["text_hash"] == right["text_hash"])
            & left["doc_id"].eqNullSafe(right["doc_id"]))


def cut_out(data: bytes, spans: list[dict], length: int) -> tuple[bytes, int]:
    """The bytes that no repeated string covers, and the number of runs removed."""
    kept, position, removed = [], 0, 0
    for start, end in sorted((s["start"], s["start"] + s["starts"] + length - 1) for s in spans):
        if start > position or not removed:
            kept.append(data[position:start])
            removed += 1
        position = max(position, end)
    kept.append(data[position:])
    return b"".join(kept), removed


def _cut_rows(docs: DataFrame, length: int, keep_first: bool, as_text: bool = False) -> DataFrame:
    """Each of ``docs`` as ``row``, with ``cut``: its ``kept`` bytes and ``removed_spans``.

    With ``as_text``, ``kept`` is text, without the characters that a cut went through.
    """
    kind = pa.string() if as_text else pa.binary()

    @F.arrow_udf(f"kept {'string' if as_text else 'binary'}, removed_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [cut_out((t or "").encode(), s or [], length)
                   for t, s in zip(texts.to_pylist(), spans.to_pylist())]
        kept = [k.decode("utf-8", "ignore") if as_text else k for k, _ in results]
        return pa.StructArray.from_arrays([pa.array(kept, kind),
                                           pa.array([n for _, n in results], pa.int64())],
                                          ["kept", "removed_spans"])

    spans = repeated_spans(docs, length, keep_first)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long"),
                       F.xxhash64("text").alias("text_hash"))
    return (rows.join(spans, texts_match(rows, spans), "left")
            .select("row", cut("row.text", "spans").alias("cut")))


def without_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """``docs`` with ``kept``, the remaining bytes of each text, and ``removed_spans``.

    Null texts count as empty.  Texts shorter than ``length`` bytes stay whole.
    Columns named ``kept`` and ``removed_spans`` are replaced.
    """
    others = [c for c in docs.columns if c not in ("kept", "removed_spans")]
    return _cut_rows(docs, length, keep_first).select(*[f"row.{c}" for c in others], "cut.*")


def with_shorter_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``text`` cut where an earlier text, or the text itself, had a passage before.

    All other columns stay as they are, and so do texts without such a passage.
    """
    text = F.when(F.col("cut.removed_spans") > 0, F.col("cut.kept")).otherwise(F.col("row.text"))
    return _cut_rows(docs, length, True, as_text=True).select(
        *[text.alias(c) if c == "text" else F.col(f"row.{c}") for c in docs.columns])


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without any passage of 400 bytes that occurs twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return without_repeats(docs, keep_first=False).select(
        "doc_id", size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.col("removed_spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
