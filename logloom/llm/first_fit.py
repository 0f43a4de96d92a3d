"""Packing documents into training sequences by first-fit decreasing.

Documents are dealt into random groups, and each group is packed by itself,
longest document first, into the first sequence that has room.  A tournament
tree over the room of all sequences finds it: every inner node holds the most
room below it, so the search goes left wherever that is enough.

Documents may be cut.  What exceeds a sequence fills sequences of its own, and
the last sequences that first-fit opened are poured into the gaps of the others.
The few tokens left over form sequences whose lengths are powers of two, which
need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.tables import read_table, tokenizer_file
from logloom.llm.tokens import library_encoder

#: Documents packed together in one task, each with less than a sequence of tokens.
GROUP_ROWS = 16_384

PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def first_fit_decreasing(lengths: np.ndarray, size: int) -> np.ndarray:
    """The sequence that each length goes to; none may exceed ``size``."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [size] * (2 * leaves)  # node n has the children 2n and 2n + 1
    sequence = np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[i] = node - leaves
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence


def pack_without_gaps(lengths: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Pieces of the given lengths: item, start in it, length, sequence and offset there.

    All sequences are full but the last ones, whose lengths are different powers of two.
    """
    sequence = first_fit_decreasing(lengths, size)
    full, rest = divmod(int(lengths.sum()), size)
    order = np.argsort(sequence, kind="stable")
    sorted_lengths, sorted_sequence = lengths[order], sequence[order]
    filled = np.bincount(sequence, lengths, minlength=full).astype(np.int64)
    place = np.cumsum(sorted_lengths) - sorted_lengths
    offset = place - (np.cumsum(filled) - filled)[sorted_sequence]
    stays = sorted_sequence < full

    # The others are laid end to end and cut where a gap is full.
    poured = order[~stays]
    powers = 1 << np.flatnonzero([rest >> bit & 1 for bit in range(rest.bit_length())])[::-1]
    gaps = np.concatenate([size - filled[:full], powers]).astype(np.int64)
    from_item = np.cumsum(lengths[poured]) - lengths[poured]
    from_gap = np.cumsum(gaps) - gaps
    cuts = np.union1d(from_item, from_gap[gaps > 0])
    item = np.searchsorted(from_item, cuts, side="right") - 1
    gap = np.searchsorted(from_gap, cuts, side="right") - 1
    before = np.append(filled[:full], np.zeros(len(powers), np.int64))
    return {"item": np.concatenate([order[stays], poured[item]]),
            "start": np.concatenate([np.zeros(stays.sum(), np.int64), cuts - from_item[item]]),
            "length": np.concatenate([sorted_lengths[stays],
                                      np.diff(np.append(cuts, gaps.sum()))]),
            "sequence": np.concatenate([sorted_sequence[stays], gap]),
            "offset": np.concatenate([offset[stays], before[gap] + cuts - from_gap[gap]])}


def first_fit_sequences(docs: DataFrame, rank_lines: bytes, size: int = 2048,
                        end_id: int = 1) -> DataFrame:
    """Pack the token ids of ``text``, each document closed by ``end_id``.

    Returns one row per piece: its place in the document (``start``, ``length``),
    the CRC-32 of its ids as little-endian 32-bit numbers, the document's number
    of tokens, and its place in a sequence (``sequence_id``, ``offset``).  Null
    and empty texts have one token.  Rows with equal or null ``doc_id`` are packed
    as separate documents.  Other columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_lines)

    @F.arrow_udf("doc_tokens long, checksums array<long>, tail binary")
    def encode(texts: pa.Array) -> pa.Array:
        cache, end, width = library_encoder(ranks.value), np.uint32(end_id).tobytes(), 4 * size
        counts, checksums, tails = [], [], []
        for text in texts.to_pylist():
            ids = cache.text_ids(text or "") + end
            cut = len(ids) - len(ids) % width
            counts.append(len(ids) // 4)
            checksums.append([zlib.crc32(ids[a:a + width]) for a in range(0, cut, width)])
            tails.append(ids[cut:])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(checksums, pa.list_(pa.int64())),
             pa.array(tails, pa.binary())], ["doc_tokens", "checksums", "tail"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        group = pa.Table.from_batches(rows)
        tokens = group["doc_tokens"].to_numpy()
        tails = group["tail"].to_pylist()
        ends = np.flatnonzero(tokens % size)
        pieces = pack_without_gaps(tokens[ends] % size, size)
        item, start, length = ends[pieces["item"]], pieces["start"], pieces["length"]
        checksums = [zlib.crc32(tails[i][4 * a:4 * (a + n)])
                     for i, a, n in zip(item.tolist(), start.tolist(), length.tolist())]
        whole = np.repeat(np.arange(len(tokens)), tokens // size)  # each a sequence of its own
        nth = np.arange(len(whole)) - np.searchsorted(whole, whole)
        numbers = pieces["sequence"].max(initial=-1) + 1 + np.arange(len(whole))
        zeros = np.zeros(len(whole), np.int64)
        row = np.concatenate([item, whole])
        yield from pa.table({
            "doc_id": group["doc_id"].take(pa.array(row)),
            "start": np.concatenate([tokens[item] // size * size + start, nth * size]),
            "length": np.concatenate([length, zeros + size]),
            "ids_crc32": np.concatenate([np.array(checksums, np.int64),
                                         group["checksums"].combine_chunks().flatten()]),
            "doc_tokens": tokens[row],
            "sequence_id": (group["group"][0].as_py() << 40) + np.concatenate(
                [pieces["sequence"], numbers]),
            "offset": np.concatenate([pieces["offset"], zeros]),
        }).to_batches(max_chunksize=100_000)

    groups = max(1, -(-docs.count() // GROUP_ROWS))
    encoded = docs.select(F.col("doc_id").cast("long"), encode("text").alias("encoded"))
    # Rows are dealt out in the order of their hashes, so groups are random but repeatable.
    return (encoded.select("doc_id", "encoded.*").repartition(groups)
            .withColumn("group", F.spark_partition_id().cast("long"))
            .mapInArrow(pack, PACKED))


def first_fit_sequences_job(spark: SparkSession, tables_dir: str,
                            tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens without padding."""
    return first_fit_sequences(read_table(spark, tables_dir, "documents"),
                               tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
