import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import first_fit
from logloom.llm.first_fit import first_fit_decreasing, first_fit_sequences, pack_without_gaps
from logloom.llm.tables import tokenizer_file
from logloom.llm.tokens import library_encoder
from tests.llm.conftest import ODD_TEXTS


def test_tree_finds_the_first_sequence_with_room():
    draw = np.random.default_rng(0)
    for _ in range(100):
        lengths = draw.integers(1, 101, draw.integers(0, 60))
        room, expected = [100] * len(lengths), {}
        for i in np.argsort(-lengths, kind="stable"):
            expected[int(i)] = next(n for n, left in enumerate(room) if left >= lengths[i])
            room[expected[int(i)]] -= lengths[i]
        assert first_fit_decreasing(lengths, 100).tolist() == [expected[i] for i in range(len(lengths))]


@pytest.mark.parametrize("size", [16, 100, 2048])
def test_pieces_cover_items_and_leave_no_gaps(size):
    draw = np.random.default_rng(size)
    for _ in range(100):
        lengths = draw.integers(1, size, draw.integers(0, 60))
        pieces = pack_without_gaps(lengths, size)
        items, sequences = defaultdict(list), defaultdict(list)
        for item, start, length, sequence, offset in zip(*[pieces[name].tolist() for name in (
                "item", "start", "length", "sequence", "offset")]):
            items[item].append((start, length))
            sequences[sequence].append((offset, length))
        assert [end(items[i]) for i in range(len(lengths))] == lengths.tolist()
        filled = sorted(end(pieces) for pieces in sequences.values())
        full, rest = divmod(int(lengths.sum()), size)
        assert filled == [1 << b for b in range(12) if rest >> b & 1] + [size] * full


def end(pieces):
    """Where pieces end that follow each other from 0 on without a gap."""
    place = 0
    for start, length in sorted(pieces):
        assert start == place and length > 0
        place += length
    return place


def test_odd_documents_keep_all_their_tokens(odd_documents, monkeypatch):
    monkeypatch.setattr(first_fit, "GROUP_ROWS", 5)
    lines = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = first_fit_sequences(odd_documents, lines, 64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        texts[piece.doc_id].append(piece)
    assert all(end(found) in (1, 2, 4, 8, 16, 32, 64) for found in sequences.values())
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = library_encoder(lines).text_ids(text or "") + np.uint32(1).tobytes()
        for piece in texts[doc_id]:
            assert piece.doc_tokens * 4 == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start:4 * (piece.start + piece.length)])
        copies = 2 if doc_id == 3 else 1
        assert sum(piece.length for piece in texts[doc_id]) * 4 == copies * len(ids)
    assert first_fit_sequences(odd_documents.where(F.lit(False)), lines).count() == 0
