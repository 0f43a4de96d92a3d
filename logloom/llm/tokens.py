"""Token ids of whole texts, computed once per distinct word.

Merges of a byte-level BPE never cross a space that a visible character
follows.  Texts are therefore cut there, and each worker remembers the ids of
the words that it has met.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.byte_pairs import SPLIT_PATTERN, BytePairVocabulary, parse_ranks
from logloom.llm.tables import read_table, tokenizer_file

#: Words and pieces that a worker remembers; beyond it, its memory starts anew.
REMEMBERED = 600_000
#: The same where the library encodes: it is fast enough to keep memory for frequent words only.
REMEMBERED_FREQUENT = 100_000
#: Texts whose unknown words are sorted together.
TEXTS_AT_A_TIME = 2_000

_WORD_START = re.compile(r" (?=\S)")


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache(dict):
    """Packed little-endian 32-bit ids by word, filled by ``pack`` on a miss."""

    def __init__(self, pack: Callable[[str], bytes], most: int = REMEMBERED):
        super().__init__()
        self.pack, self.most = pack, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = self.pack(" " + word)
        return ids

    def text_ids(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        return self._join(_WORD_START.split(text))

    def _join(self, words: list[str]) -> bytes:
        first, *others = words
        return self.pack(first) + b"".join(map(self.__getitem__, others))

    def texts_ids(self, texts: list[str]) -> list[bytes]:
        """Packed ids of some texts, their unknown words encoded in sorted order.

        Neighbours then share their first bytes, whose encoding need not be repeated.
        """
        cut = list(map(_WORD_START.split, texts))
        for word in sorted(set().union(*cut).difference(self)):
            self[word]
        return list(map(self._join, cut))


@lru_cache(maxsize=1)
def prefix_encoder(rank_lines: bytes) -> tuple[BytePairVocabulary, WordCache]:
    """This worker's vocabulary and cache, encoding by byte prefixes."""
    vocabulary = BytePairVocabulary(parse_ranks(rank_lines))
    pieces: dict[str, bytes] = {}
    cut = regex.compile(SPLIT_PATTERN).findall

    def encode(text: str) -> bytes:
        ids = []
        for piece in cut(text):
            known = pieces.get(piece)
            if known is None:
                if len(pieces) >= REMEMBERED:
                    pieces.clear()
                known = pieces[piece] = packed(vocabulary.encode_piece(piece.encode()))
            ids.append(known)
        return b"".join(ids)

    return vocabulary, WordCache(encode)


@lru_cache(maxsize=1)
def library_encoder(rank_lines: bytes) -> WordCache:
    """This worker's cache, encoding by the tiktoken library."""
    encode = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_lines),
        special_tokens={}).encode_ordinary
    return WordCache(lambda text: packed(encode(text)), REMEMBERED_FREQUENT)


def encode_and_decode(spark: SparkSession, rank_lines: bytes) -> Callable[[Column], Column]:
    """A column function giving a text's token ids and the bytes they decode to.

    The result is ``struct<ids: array<int>, decoded: binary>``.  Null and empty
    texts have no ids and decode to no bytes.  Texts that look like special
    tokens are encoded as ordinary text.
    """
    ranks = spark.sparkContext.broadcast(rank_lines)

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip(texts: pa.Array) -> pa.Array:
        vocabulary, cache = prefix_encoder(ranks.value)
        encoded, texts = [], [text or "" for text in texts.to_pylist()]
        for start in range(0, len(texts), TEXTS_AT_A_TIME):
            encoded += cache.texts_ids(texts[start:start + TEXTS_AT_A_TIME])
        decoded = [vocabulary.decode(np.frombuffer(ids, "<u4").tolist()) for ids in encoded]
        ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                       pa.array(np.frombuffer(b"".join(encoded), "<i4")))
        return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.binary())],
                                          ["ids", "decoded"])

    return round_trip


def token_digests_job(spark: SparkSession, tables_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    encoded = encode_and_decode(
        spark, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", encoded(F.col("text")).alias("tokens"))
    return docs.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens.ids").cast("array<string>")).cast("binary"),
               256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
