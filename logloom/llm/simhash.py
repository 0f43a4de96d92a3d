"""Near-duplicate documents by SimHash.

Fingerprints within a few bits of each other are found by equality joins: 64
bits are cut into so few segments that two linked fingerprints differ by at
most one bit in one of them, and every segment is indexed with each of its
bits left out in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.llm.tables import read_table

#: Shingles hashed at a time, so that a very long text needs no more memory.
_SHINGLES_AT_ONCE = 100_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number.

    Words are separated by ASCII white space, A-Z count as a-z.  Texts of fewer
    words are one shingle; null, empty and blank texts give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    total = np.zeros(64, np.int64)
    for i in range(0, len(ends), _SHINGLES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in
                            zip(starts[i:i + _SHINGLES_AT_ONCE], ends[i:i + _SHINGLES_AT_ONCE])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(total * 2 > len(ends)).tobytes()
    return int.from_bytes(packed, "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return of_texts(text)


def segment_variants(fingerprints: DataFrame, bits: int) -> DataFrame:
    """``key`` and ``fingerprint``: each segment whole, and with each bit left out.

    With ``bits // 2 + 1`` segments, ``bits`` differing bits leave at most one
    in some segment.
    """
    count = bits // 2 + 1
    bounds = [64 * i // count for i in range(count + 1)]
    position = F.explode(F.array(*[
        F.struct(F.lit(low).alias("low"), F.lit(high - low).alias("width"), F.lit(i).alias("out"))
        for low, high in zip(bounds, bounds[1:]) for i in range(high - low + 1)])).alias("cut")
    return fingerprints.select("fingerprint", position).select(
        "fingerprint",
        F.expr("""xxhash64(cut.low, cut.out,
                  shiftrightunsigned(shiftleft(fingerprint, 64 - cut.low - cut.width), 64 - cut.width)
                  & ~ if(cut.out = cut.width, 0L, shiftleft(1L, cut.out)))""").alias("key"))


def near_links(fingerprints: DataFrame, bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``bits`` bits.

    Values that share an index key meet in one task, sorted.  The links found
    among them are as few as keep connected what is within reach, never all pairs.
    """

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_keys, rest_values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([rest_keys, batch["key"].to_numpy()])
            values = np.concatenate([rest_values, batch["fingerprint"].to_numpy()])
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield _link_batch(keys[:last], values[:last], bits)
            rest_keys, rest_values = keys[last:], values[last:]
        yield _link_batch(rest_keys, rest_values, bits)

    variants = segment_variants(fingerprints.distinct(), bits)
    return (variants.repartition("key").sortWithinPartitions("key", "fingerprint")
            .select("key", "fingerprint").mapInArrow(connect, "a long, b long").distinct())


def differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count |a ^ b|


def _link_batch(keys: np.ndarray, values: np.ndarray, bits: int) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.empty(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    pairs = starts[sizes == 2]
    close = differing_bits(values[pairs], values[pairs + 1]) <= bits
    a, b = [values[pairs][close]], [values[pairs + 1][close]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        for center, found in spanning_links(values[start:start + size], bits):
            a.append(np.full(len(found), center))
            b.append(found)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a), pa.int64()),
                                       pa.array(np.concatenate(b), pa.int64())], ["a", "b"])


def spanning_links(values: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each value reached, with those it reaches first; found values are not compared again."""
    left = values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            center = reached.pop()
            near = differing_bits(left, center) <= bits
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield center, found


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that a document is linked with
    over any path.  Null ids never become a component's id unless all its ids
    are null.  Repeated rows give repeated rows.  Other columns are not read.
    """
    marked = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                         fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = connected_components(near_links(classes.select("fingerprint"), bits))
    rooted = (classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"),
                        "fingerprint")
            .select("doc_id", "text_hash", "fingerprint", "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the smallest ``doc_id``.

    Of rows with that same id, one with the smallest text hash stays.  A null id
    stays only where its whole group has none.
    """
    kept = (near_duplicates(docs, shingle, bits).groupBy("component_id", F.expr(
                "if(component_id IS NULL, fingerprint, 0)"))
            .agg(F.min_by(F.struct("doc_id", "text_hash"),
                          F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept"))
            .select("kept.*"))
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = (keyed["doc_id"].eqNullSafe(kept["doc_id"])) & (keyed["_text_hash"] == kept["text_hash"])
    one = Window.partitionBy("_text_hash", "doc_id").orderBy("doc_id")
    return (keyed.join(kept, same, "left_semi").withColumn("_copy", F.row_number().over(one))
            .where("_copy = 1").select(*[keyed[c] for c in docs.columns]))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
