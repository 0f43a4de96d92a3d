"""Passages that repeat themselves back to back, word for word.

A run of period ``p`` is a stretch in which words ``p`` places apart are equal
and that no neighbouring word extends.  Any run holds two neighbouring points of
the grid 0, p, 2p, ... so comparing the words at grid points yields every run;
over all periods that takes n/1 + n/2 + n/3 + ... comparisons.  How far a match
goes on in both directions is answered by a grammar of the text.

The grammar comes from recompression: equal neighbours are merged into blocks,
then pairs of different neighbours into one symbol, in turns, until little is
left.  Equal passages are merged alike except at their edges, so a comparison
climbs to large symbols and descends again at the first difference.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are joined up to this many words and searched together.
WORDS_AT_A_TIME = 250_000
#: Matches of grid points that are extended at a time.
MATCHES_AT_A_TIME = 500_000

FOUND = ("n_words long, runs array<struct<start: long, length: long, period: long>>, "
         "collapsed binary")


@dataclass
class Level:
    """Symbols of one level and how they are merged into those of the next."""

    symbols: np.ndarray
    parent: np.ndarray  # of each symbol, its number in the next level
    first: np.ndarray  # of each symbol of the next level, its first part here; then the end


def _names(keys: np.ndarray, unused: int) -> np.ndarray:
    """Equal keys get equal new symbols, counted from ``unused``."""
    return unused + np.unique(keys, return_inverse=True)[1]


class Grammar:
    """A text of numbers, compressed in turns by blocks and by pairs.

    The first and the last number must occur nowhere else.
    """

    def __init__(self, text: np.ndarray, smallest: int = 8):
        self.levels: list[Level] = []
        symbols = text.astype(np.int64)
        while len(symbols) > smallest and len(self.levels) < 200:
            symbols = self._merge(symbols, symbols[1:] == symbols[:-1])
            # Half of the symbols may begin a pair, the others may end one.
            mixed = (symbols + len(self.levels)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            ends = (mixed >> np.uint64(40) & np.uint64(1)).astype(bool)
            symbols = self._merge(symbols, ~ends[:-1] & ends[1:])
        none = np.arange(len(symbols) + 1)
        self.levels.append(Level(symbols, none[:-1], none))

    def _merge(self, symbols: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """Merge each symbol that is ``joined`` to the one before it; equal parts, equal name."""
        begins = np.append(True, ~joined)
        first = np.append(np.flatnonzero(begins), len(symbols))
        self.levels.append(Level(symbols, np.cumsum(begins) - 1, first))
        merged, size = symbols[first[:-1]], np.diff(first)
        several = np.flatnonzero(size > 1)
        if len(several):
            last = symbols[first[several + 1] - 1]
            unused = int(symbols.max()) + 1
            # A block is told by its symbol and size, a pair by its two symbols.
            parts = np.where(last == merged[several], size[several] - 2, size.max() + last)
            merged[several] = _names(merged[several] * (int(parts.max()) + 1) + parts, unused)
        return merged

    def common(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many numbers agree from both places on, ahead (1) or backwards (-1).

        No place may be compared with itself.
        """
        at = [left.copy(), right.copy()]
        stopped = []
        going = np.arange(len(left))
        for level in self.levels[:-1]:
            going, ended = self._advance(level, at, going, step, climbing=True)
            stopped.append(ended)
            for side in at:
                side[going] = level.parent[side[going]]
        _, going = self._advance(self.levels[-1], at, going, step, climbing=False)
        for level, ended in zip(self.levels[-2::-1], stopped[::-1]):
            for side in at:
                side[going] = (level.first[side[going]] if step > 0
                               else level.first[side[going] + 1] - 1)
            self._advance(level, at, going, step, climbing=False)
            going = np.concatenate([going, ended])
        return np.abs(at[0] - left)

    @staticmethod
    def _advance(level: Level, at: list[np.ndarray], going: np.ndarray, step: int,
                 climbing: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pass equal symbols; when ``climbing``, only until both sides begin a merged symbol.

        Returns the comparisons that can climb and those that met a difference.
        """
        ready, ended = [], []
        while len(going):
            a, b = at[0][going], at[1][going]
            equal = level.symbols[a] == level.symbols[b]
            ended.append(going[~equal])
            going, a, b = going[equal], a[equal], b[equal]
            over_a, over_b = level.parent[a], level.parent[b]
            if climbing:
                both = (level.parent[a - step] != over_a) & (level.parent[b - step] != over_b)
                ready.append(going[both])
                going, a, b = going[~both], a[~both], b[~both]
                over_a, over_b = over_a[~both], over_b[~both]
            if step > 0:
                left = np.minimum(level.first[over_a + 1] - a, level.first[over_b + 1] - b)
            else:
                left = np.minimum(a - level.first[over_a], b - level.first[over_b]) + 1
            # The rest of a block is equal throughout; of a pair only the first part is known to be.
            block = level.symbols[level.first[over_a]] == level.symbols[level.first[over_a + 1] - 1]
            block &= level.symbols[level.first[over_b]] == level.symbols[level.first[over_b + 1] - 1]
            left = np.where(block, left, 1)
            at[0][going] += step * left
            at[1][going] += step * left
        none = np.empty(0, np.int64)
        return np.concatenate([none, *ready]), np.concatenate([none, *ended])


def _grid_matches(words: np.ndarray, longest: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which neighbouring grid points hold equal words."""
    places, periods, held = [], [], 0
    for period in range(1, longest // 2 + 1):
        # A run of ``least`` words or more also meets the coarser grid of a small period.
        step = max(period, least - period)
        place = np.flatnonzero(words[:-period:step] == words[period::step]) * step
        places.append(place)
        periods.append(np.full(len(place), period))
        held += len(place)
        if held >= MATCHES_AT_A_TIME:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period.

    ``words`` begins and ends with numbers that occur nowhere else; no run is
    longer than ``longest``.  A run has ``least`` words and two periods or more;
    its period is the smallest that it has.
    """
    found = np.empty((0, 3), np.int64)
    grammar = None
    for place, period in _grid_matches(words, longest, least):
        grammar = grammar or Grammar(words)
        ahead = grammar.common(place, place + period, 1)
        behind = grammar.common(place - 1, place + period - 1, -1)
        length = behind + ahead + period
        kept = length >= np.maximum(least, 2 * period)
        new = np.stack([place - behind, length, period], axis=1)[kept]
        found = np.concatenate([found, new])
        # A run is also met at multiples of its period, always with the same extent.
        found = found[np.lexsort(found.T[::-1])]
        found = found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _later_periods(runs: np.ndarray, size: int) -> np.ndarray:
    """Which words some run holds after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def _search_texts(texts: list[bytes | None], least: int) -> tuple[list[np.ndarray], list[int], list[bytes]]:
    """Runs, number of words and collapsed text for each text."""
    codes: dict[bytes, int] = defaultdict(count().__next__)
    coded = [np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
             for words in ((text or b"").split() for text in texts)]
    spelled = list(codes)
    sizes = [len(words) for words in coded]
    runs = [np.empty((0, 3), np.int64)] * len(texts)
    collapsed = [b""] * len(texts)
    group: list[int] = []
    held = 0
    by_size = sorted(range(len(texts)), key=sizes.__getitem__)
    for number, text in enumerate(by_size):
        group.append(text)
        held += sizes[text]
        if held < WORDS_AT_A_TIME and number + 1 < len(by_size):
            continue
        walls = len(spelled) + np.arange(len(group) + 1)  # no run passes a number used once
        pieces = [walls[:1]]
        for i, member in enumerate(group):
            pieces += [coded[member], walls[i + 1:i + 2]]
        words = np.concatenate(pieces)
        begins = np.cumsum([1] + [sizes[member] + 1 for member in group])
        found = find_runs(words, sizes[text], least)
        dropped = _later_periods(found, len(words))
        cuts = np.searchsorted(found[:, 0], begins)
        for i, member in enumerate(group):
            own = slice(begins[i], begins[i] + sizes[member])
            runs[member] = found[cuts[i]:cuts[i + 1]] - [begins[i], 0, 0]
            collapsed[member] = b" ".join(map(spelled.__getitem__, words[own][~dropped[own]].tolist()))
        group, held = [], 0
    return runs, sizes, collapsed


def periodic_runs(least: int = 12) -> Callable[[Column], Column]:
    """A column function finding the runs of ``least`` words or more in a text.

    The result is a struct of ``n_words``, ``runs`` (start word, length and
    period, by start, then period) and ``collapsed``: the text without any word
    that a run holds after its first period, other words joined by one space.
    Words are separated by ASCII white space and compared exactly.  Null, empty
    and blank texts have no words, no runs and an empty collapsed text.
    """

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        runs, sizes, collapsed = _search_texts(texts.to_pylist(), least)
        table = np.concatenate([np.empty((0, 3), np.int64), *runs])
        ends = np.cumsum([0] + [len(rows) for rows in runs])
        rows = pa.StructArray.from_arrays([pa.array(column) for column in table.T.copy()],
                                          ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
             pa.array(collapsed, pa.binary())], ["n_words", "runs", "collapsed"])

    def column(text: Column) -> Column:
        found = search(text.cast("binary"))
        return found.withField("collapsed", found["collapsed"].cast("string"))

    return column
