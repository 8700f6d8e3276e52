"""Finds stretches of a text in which the same words come round again and again.

A run is a stretch that repeats with some period at least twice and that no
neighbouring word extends. Runs are caught online: words are appended in order,
every completed block of 1, 2, 4, ... words becomes a catcher, and each appended
word completes one suffix per block size, which is compared with the catchers
two and three blocks before it. A match is a new square if enough words around
it repeat too; squares with the same ends merge into one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.words import codes_of, mix, spaced_words

#: Words appended at a time, and words of short texts that are searched together.
WORDS_AT_ONCE = 1 << 16

_PRIME = np.uint64((1 << 31) - 1)
_BASES = np.array([[1_190_494_759], [645_338_021]], np.uint64)


class Stretches:
    """Compares stretches of an appended sequence of codes in constant time, by two polynomial hashes."""

    def __init__(self):
        self.powers = np.ones((2, 1), np.uint64)
        self.sums = np.zeros((2, 1), np.uint64)

    def append(self, codes: np.ndarray) -> None:
        start, end = self.sums.shape[1] - 1, self.sums.shape[1] - 1 + len(codes)
        while self.powers.shape[1] <= end:
            step = self.powers[:, -1:] * _BASES % _PRIME
            self.powers = np.concatenate([self.powers, self.powers * step % _PRIME], axis=1)
        values = codes % _PRIME * self.powers[:, start:end] % _PRIME
        self.sums = np.concatenate([self.sums, self.sums[:, -1:] + np.cumsum(values, axis=1, dtype=np.uint64)], axis=1)

    def same(self, left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``left`` equal those from ``right``, which lies behind ``left``."""
        one = (self.sums[:, left + size] - self.sums[:, left]) % _PRIME
        other = (self.sums[:, right + size] - self.sums[:, right]) % _PRIME
        return (one * self.powers[:, right - left] % _PRIME == other).all(axis=0)

    def reach(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
        """How many words, at most ``limit``, are equal from both places on, or before both places."""
        found = np.zeros(len(left), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            more = np.flatnonzero(found + step <= limit)
            size = found[more] + step
            shift = size if back else 0
            found[more] += step * self.same(left[more] - shift, right[more] - shift, size)
        return found


class _Level:
    """The catchers of one block size, and the latest suffixes of that size."""

    def __init__(self, size: int):
        self.size = size
        self.first = 0  # place of the first suffix kept
        self.suffixes = np.empty(0, np.uint64)
        self.catchers = np.empty(0, np.uint64)
        self.distances = (1, 2, 3) if size == 1 else (2, 3)


class RunCatcher:
    """Collects the runs of a sequence of word codes that is appended part by part.

    ``longest`` bounds the length of a run, and so the block sizes needed. The
    work is in proportion to the words times the logarithm of ``longest``, also
    for texts that repeat one word.
    """

    def __init__(self, least: int, longest: int):
        self.least = least
        self.levels = [_Level(1)]
        while self.levels[-1].size * 8 <= longest:
            self.levels.append(_Level(self.levels[-1].size * 2))
        self.words = Stretches()
        self.count = 0
        self.open = np.empty((3, 0), np.int64)  # start, period and end of the squares that reach the latest word
        self.closed: list[np.ndarray] = []
        self.widest = (0, 1, 0)  # start, period and end of the longest square so far

    def append(self, codes: np.ndarray) -> None:
        """Add words: advance the squares that reach the latest word, and start those that the catchers find."""
        self.words.append(codes)
        self.count += len(codes)
        before, self.open = self.open, self.open[:, :0]
        self._advance(*before)
        fresh = codes
        for level in self.levels:
            known = level.first + len(level.suffixes)
            level.suffixes = np.concatenate([level.suffixes, fresh])
            self._advance(*self._caught(level, known, fresh))
            # Two suffixes in a row make one of twice the size; those still without a second are kept.
            pairs = max(0, len(level.suffixes) - level.size)
            fresh = mix(level.suffixes[:pairs], level.suffixes[level.size : level.size + pairs])
            level.first, level.suffixes = level.first + pairs, level.suffixes[pairs:]
        self.open = np.unique(self.open, axis=1)

    def _caught(self, level: _Level, known: int, fresh: np.ndarray) -> np.ndarray:
        """New squares of the suffixes ``fresh``, the first of which starts at word ``known``."""
        size = level.size
        level.catchers = np.concatenate([level.catchers, fresh[-known % size :: size]])
        places, squares = known + np.arange(len(fresh)), [self.open[:, :0]]
        for distance in level.distances if len(fresh) else ():
            block = places // size - distance
            hit = (level.catchers[np.maximum(block, 0)] == fresh) & (block >= 0)
            # The next block of a stretch that already matches tells nothing new.
            new = hit.copy()
            new[size:] &= ~hit[:-size]
            at = np.flatnonzero(new)
            left, right = block[at] * size, places[at]
            # Nor do multiples of the period inside the longest square.
            start, period, end = self.widest
            told = (left >= start) & (right + size <= end) & ((right - left) % period == 0)
            left, right = left[~told], right[~told]
            # Fewer than ``size`` words before a first match can belong to it, so a run needs these many from it on.
            period = right - left
            needed = np.maximum(period, self.least - period) - size + 1
            near = right + needed <= self.count
            near[near] = ~self.words.same(left[near], right[near], needed[near])
            left, right = left[~near], right[~near]
            start = left - self.words.reach(left, right, left, back=True)
            squares.append(np.stack([start, right - left, right + size]))
        return np.concatenate(squares, axis=1)

    def _advance(self, start: np.ndarray, period: np.ndarray, end: np.ndarray) -> None:
        """Follow squares to the latest word; close those that end before it."""
        end = end + self.words.reach(end - period, end, self.count - end, back=False)
        squares = np.stack([start, period, end])
        self._close(squares[:, end < self.count])
        self.open = np.concatenate([self.open, squares[:, end == self.count]], axis=1)
        whole = squares[:, end - start >= 2 * period]
        if whole.shape[1]:
            longest = whole[:, np.argmax((whole[2] - whole[0]) - whole[1] / self.count)]
            if longest[2] - longest[0] > self.widest[2] - self.widest[0]:
                self.widest = tuple(longest.tolist())

    def _close(self, squares: np.ndarray) -> None:
        start, period, end = squares
        kept = end - start >= np.maximum(self.least, 2 * period)
        self.closed.append(np.stack([start, end, period])[:, kept])

    def runs(self) -> np.ndarray:
        """Start, length and period of every run so far, by start and then period."""
        self._close(self.open)
        self.open = self.open[:, :0]
        start, end, period = np.unique(np.concatenate(self.closed, axis=1), axis=1)  # sorted by all three
        # A stretch with the period q also has the periods 2q, 3q, ...: the least counts.
        least = np.ones(len(start), bool)
        least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        found = np.stack([start, end - start, period])[:, least]
        return found[:, np.lexsort((found[2], found[0]))]


def runs_of(texts: list[list[bytes]], least: int) -> Iterator[np.ndarray]:
    """The runs of each text, given as its words. All are appended to one catcher, parted by words of their own."""
    ends = np.cumsum([len(words) + 1 for words in texts])
    # No word holds a space, so the words between texts equal no others.
    parted = [np.append(codes_of(words), np.uint64(xxhash.xxh64_intdigest(b" %d" % i))) for i, words in enumerate(texts)]
    codes = np.concatenate([np.empty(0, np.uint64), *parted])
    catcher = RunCatcher(least, max(map(len, texts), default=0))
    for at in range(0, len(codes), WORDS_AT_ONCE):
        catcher.append(codes[at : at + WORDS_AT_ONCE])
    runs = catcher.runs()
    first = 0
    for start, end in zip(ends - [len(words) + 1 for words in texts], ends, strict=True):
        last = first + int(np.searchsorted(runs[0, first:], end))
        yield runs[:, first:last] - [[start], [0], [0]]
        first = last


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run holds after its first period."""
    if not runs.shape[1]:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[0] + runs[2], 1)
    np.add.at(edges, runs[0] + runs[1], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    return b" ".join([words[i] for i in kept.tolist()])


def _groups(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups that hold few words or one long text."""
    group, held = [], 0
    for text in texts:
        words = spaced_words(text)
        if group and held + len(words) > WORDS_AT_ONCE:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield group


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 12) -> DataFrame:
    """Find every run of at least ``least_words`` words in each text, and cut each down to its first period.

    Words are what ASCII white space parts, compared exactly. A run's period is
    the smallest one, it holds that period at least twice, and no neighbouring
    word extends it.

    Returns for each row the id, ``n_words``, ``runs`` (an array of ``start`` in
    words from 0, ``length`` and ``period``, by start and then period) and
    ``collapsed``: the words left, joined by one space. A null or empty text has
    no words; repeated rows are treated one by one; an empty table gives none.
    """

    @F.pandas_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _groups(texts):
            for words, runs in zip(group, runs_of(group, least_words), strict=True):
                listed = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.T.tolist()]
                rows.append((len(words), listed, _without_repeats(words, runs).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col), found(F.col(text_col).cast("string")).alias("found")).select(id_col, "found.*")
