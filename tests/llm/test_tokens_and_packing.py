import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.byte_pairs import SPLIT_PATTERN, BytePairVocabulary, PrefixEncoding, parse_ranks
from logloom.llm.packing import pack_documents, sum_of_squares
from logloom.llm.tables import tokenizer_file
from logloom.llm.tokens import WordCache, encode_and_decode


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary(parse_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks,
                             special_tokens={})


def test_remembered_words_stay_few():
    cache = WordCache(str.encode, 10)
    text = " ".join(map(str, range(100)))
    assert cache.text_ids(text) == text.encode() and len(cache) <= 10


def test_edits_and_appends_equal_encoding_anew(vocabulary):
    draw = random.Random(1)
    letters = "ab thein é".encode()
    for _ in range(100):
        data = bytes(draw.choices(letters, k=200))
        start = draw.randrange(200)
        stop = min(200, start + draw.randrange(5))
        new = bytes(draw.choices(letters, k=draw.randrange(6)))
        edited = PrefixEncoding(vocabulary, data)
        edited.replace(start, stop, new)
        edited.append(b" more")
        whole = PrefixEncoding(vocabulary, data[:start] + new + data[stop:] + b" more")
        assert edited.data == whole.data and edited.last == whole.last
        assert vocabulary.decode(whole.ids()) == whole.data


def test_ids_equal_the_library_and_decode_to_the_text(spark, odd_documents, vocabulary):
    encode = encode_and_decode(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    rows = odd_documents.select("text", encode("text").alias("t")).select("text", "t.*").collect()
    expected = library(vocabulary)
    assert len(rows) == 12
    for row in rows:
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def check_packing(pieces, size):
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        ends = sequence.offset + sequence.length
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= size


def best_fit_decreasing(lengths, size):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else size) - length)
    return len(gaps)


def test_packing_holds_every_token_once(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    draw = random.Random(2)
    texts = [None, "", "x"] + [" ".join(draw.choices(["the", "of", "rare", "é"], k=draw.randrange(150)))
                               for _ in range(60)]
    pieces = pack_documents(documents(texts), tokenizer_file("byte_bpe_50k.tiktoken"), 32).toPandas()
    check_packing(pieces, 32)
    for number, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = pieces[pieces.doc_id == number].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 32).all()
        for piece in own.itertuples():
            part = np.array(ids[piece.start:piece.start + piece.length], "<u4").tobytes()
            assert zlib.crc32(part) == piece.ids_crc32
    assert pieces.sequence_id.nunique() <= best_fit_decreasing(pieces.length, 32) + 1


def test_packing_of_odd_and_no_documents(odd_documents):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = pack_documents(odd_documents, ranks).toPandas()
    check_packing(pieces, 2048)
    assert (pieces.piece == 0).sum() == 12
    assert pack_documents(odd_documents.where(F.lit(False)), ranks).count() == 0


def test_packing_rule_fills_gaps_exactly():
    sequence, offset = sum_of_squares(np.array([3, 7, 5, 5, 10]), 10)
    assert len(set(sequence)) == 3 and sequence[0] == sequence[1] and offset[0] == 7


def test_few_strings_are_looked_up_for_each_byte():
    """Only as many bytes as the longest token with the same ending are tried."""
    class Counted(dict):
        looked_up = 0

        def get(self, *args):
            self.looked_up += 1
            return super().get(*args)

    ranks = Counted({bytes([i]): i for i in range(256)} | {b"a" * n: 254 + n for n in range(2, 33)})
    vocabulary, word = BytePairVocabulary(ranks), bytes(range(98, 122)) * 4
    ranks.looked_up = 0
    assert PrefixEncoding(vocabulary, word).ids() == list(word)
    assert ranks.looked_up < 8 * len(word)
