"""Packing documents into training sequences of a fixed number of tokens.

A document longer than a sequence is cut into full pieces after a shorter
first one.  The first pieces are packed largest first by the sum-of-squares
rule: of the open sequences that a piece fits, it goes where the squared
counts of open sequences per remaining gap sum up to the least.  The rule
needs only one counter per gap, so a group of pieces is packed in one pass.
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

#: Documents packed together in one task.  Each group may leave a few
#: sequences part-empty, so groups are large; a group's lengths take a few MB.
GROUP_ROWS = 65_536

PACKED = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; none may exceed ``size``.

    A new sequence is opened only when no open one has room.  Equal sums go to
    the smaller gap, equal lengths keep their order.
    """
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    count = np.zeros(size + 1, np.int64)  # open sequences by gap
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        before = count[length:]
        if before.any():
            change = 2 * (count[:size + 1 - length] - before) + 2
            change[0] = 1 - 2 * before[0]  # a full sequence is no longer open
            left = int(np.where(before > 0, change, np.iinfo(np.int64).max).argmin())
            gap = left + length
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, left, number = size, size - length, opened
            opened += 1
        sequence[i], offset[i] = number, size - gap
        if left:
            open_by_gap[left].append(number)
            count[left] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, rank_lines: bytes, size: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Pack the token ids of ``text``, each document closed by ``end_id``.

    Returns one row per piece: its place in the document (``piece``, ``start``,
    ``length``), the CRC-32 of its ids as little-endian 32-bit numbers, and its
    place in a sequence (``sequence_id``, ``offset``).  Null and empty texts are
    a piece of one id.  Rows with equal or null ``doc_id`` are packed as
    separate documents.  Other columns are not read.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(rank_lines)

    @F.arrow_udf("n_ids long, checksums array<long>")
    def pieces(texts: pa.Array) -> pa.Array:
        cache, end, width = library_encoder(ranks.value), np.uint32(end_id).tobytes(), 4 * size
        counts, checksums = [], []
        for text in texts.to_pylist():
            ids = cache.text_ids(text or "") + end
            first = len(ids) % width or width
            cuts = [0, *range(first, len(ids) + 1, width)]
            counts.append(len(ids) // 4)
            checksums.append([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(checksums, pa.list_(pa.int64()))],
            ["n_ids", "checksums"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not sum(batch.num_rows for batch in rows):
            return
        group = pa.Table.from_batches(rows)
        total = group["n_ids"].to_numpy()
        n_pieces = -(-total // size)
        first = total - (n_pieces - 1) * size
        sequence, offset = sum_of_squares(first, size)
        row = np.repeat(np.arange(len(total)), n_pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        later = piece > 0  # full pieces, each a sequence of its own
        number = sequence[row]
        number[later] = sequence.max() + 1 + np.arange(later.sum())
        base = group["group"][0].as_py() << 40
        yield from pa.table({
            "doc_id": group["doc_id"].take(pa.array(row)),
            "piece": piece.astype(np.int32),
            "start": np.where(later, first[row] + (piece - 1) * size, 0),
            "length": np.where(later, size, first[row]),
            "ids_crc32": group["checksums"].combine_chunks().flatten(),
            "sequence_id": base + number,
            "offset": np.where(later, 0, offset[row]),
        }).to_batches(max_chunksize=100_000)

    groups = max(1, -(-docs.count() // GROUP_ROWS))
    counted = docs.select(F.col("doc_id").cast("long"), pieces("text").alias("counted"))
    return (counted.select("doc_id", "counted.*").repartition(groups)
            .withColumn("group", F.spark_partition_id().cast("long"))
            .mapInArrow(pack, PACKED))


def packed_documents_job(spark: SparkSession, tables_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
