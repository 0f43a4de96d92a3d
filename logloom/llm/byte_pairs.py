"""Byte-level BPE encoding by dynamic programming over byte prefixes.

For every prefix of a byte string exactly one token can end its encoding.
``PrefixEncoding`` stores that last token for each prefix.  Following the
stored tokens backwards gives the encoding of any prefix, appending bytes only
adds entries, and an edit recomputes entries only until they agree with the
old ones again.
"""

from __future__ import annotations

import base64
from array import array

#: How texts are cut before merging; merges never cross these cuts.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Remembered token pairs; beyond it the memory starts anew.
KNOWN_PAIRS = 2_000_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


class BytePairVocabulary:
    """Merge ranks of a byte-level BPE, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        #: Length of the longest token with each three last bytes.
        self.longest_ending: dict[bytes, int] = {}
        for token in sorted(ranks, key=len):
            if len(token) > 2:
                self.longest_ending[token[-3:]] = len(token)
        #: Answers of ``adjacent`` by ``left << 32 | right``.
        self.known_adjacent: dict[int, bool] = {}
        #: Tokens that merging their own bytes gives.
        self.reachable = {rank for token, rank in ranks.items() if self.merge(token) == [token]}
        #: The last piece encoded; pieces in sorted order share many prefixes with it.
        self.recent = PrefixEncoding(self)

    def merge(self, data: bytes) -> list[bytes]:
        """``data`` after merging, again and again, the neighbours of lowest rank.

        Only short strings pass through here: single tokens and pairs of them.
        """
        parts = [data[i:i + 1] for i in range(len(data))]
        rank_of, never = self.ranks.get, len(self.tokens)
        ranks = [rank_of(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == never:
                break
            i = ranks.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] + parts[i + 1], never)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + parts[i], never)
        return parts

    def adjacent(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two."""
        if len(self.known_adjacent) >= KNOWN_PAIRS:
            self.known_adjacent.clear()
        a, b = self.tokens[left], self.tokens[right]
        valid = self.known_adjacent[left << 32 | right] = self.merge(a + b) == [a, b]
        return valid

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        self.recent.become(piece)
        return self.recent.ids()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixEncoding:
    """The last token of every prefix of a growing, editable byte string."""

    def __init__(self, vocabulary: BytePairVocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = array("i", [-1])
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries of earlier prefixes stay as they are."""
        start = len(self.data)
        self.data += more
        self._extend(start)

    def become(self, data: bytes) -> None:
        """Hold other bytes; entries of the prefix that both have in common stay."""
        shared, most = 0, min(len(data), len(self.data))
        while shared < most and data[shared] == self.data[shared]:
            shared += 1
        self.data = data
        del self.last[shared + 1:]
        self._extend(shared)

    def _extend(self, start: int, stop: int | None = None) -> None:
        """Fill the entries of the prefixes longer than ``start`` bytes, up to ``stop``."""
        data, last, words = self.data, self.last, self.vocabulary
        rank_of, adjacent, longest = words.ranks.get, words.known_adjacent.get, words.longest_ending.get
        for end in range(start + 1, (len(data) if stop is None else stop) + 1):
            first = end - longest(data[end - 3:end], 2) if end > 2 else 0
            for begin in range(first if first > 0 else 0, end):
                token = rank_of(data[begin:end])
                if token is None:
                    continue
                if not begin:
                    valid = token in words.reachable
                else:
                    valid = adjacent(last[begin] << 32 | token)
                    if valid is None:
                        valid = words.adjacent(last[begin], token)
                if valid:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:stop]``.

        An entry depends on the bytes and entries of the longest token's length
        before it.  Once that many entries in a row equal the old ones, the rest
        of the old entries hold again and are taken over.
        """
        old, shift = self.last, start + len(new) - stop
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start + 1]
        agreed = 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end - 1, end)
            token = self.last[end]
            unedited = end > start + len(new)
            agreed = agreed + 1 if unedited and old[end - shift] == token else 0
            if agreed >= self.vocabulary.longest:
                self.last.extend(old[end - shift + 1:])
                break

    def ids(self, end: int | None = None) -> list[int]:
        """Token ids of the prefix of ``end`` bytes, by default of everything."""
        end = len(self.data) if end is None else end
        found = []
        while end:
            token = self.last[end]
            found.append(token)
            end -= len(self.vocabulary.tokens[token])
        return found[::-1]
