"""Periodic runs: stretches of words that repeat one block over and over.

Runs are found by internal pattern matching.  A run of exponent four or more
holds a block of words whose start and length are the same power of two, and
which occurs again one period before or after.  So each such block asks for its
nearest occurrences in the windows beside it: its occurrences are one stretch
of the suffix array, and a wavelet tree over the suffix array finds the next
text position in that stretch.  Inside a run the occurrences of a block form an
arithmetic progression, so the distance to the nearest one is the candidate
period.  The ranks by which the suffix array is built compare any two
equally long stretches at once and extend every candidate to its whole run.

The texts of a batch are searched together.  Each has its own word numbers, so
nothing matches across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 6
LEAST_EXPONENT = 4
# Whole texts are searched together once they hold this many words.
BATCH_WORDS = 1 << 17


class SuffixRanks:
    """The suffix array of numbered words, built by doubling, with the ranks of every step.

    ``ranks[k][i]`` is the place in the suffix array of the first suffix that
    starts with the same 2**k words as suffix i; equal ranks mean equal words.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        order = np.argsort(words, kind="stable")
        ranks = self._placed(words[order], order, np.zeros(n, np.int64))
        self.ranks = [ranks]
        open_places = self._shared(ranks, np.arange(n))
        length = 1
        while len(open_places):
            follower = np.zeros(len(open_places), np.int64)
            inside = open_places + length < n
            follower[inside] = ranks[open_places[inside] + length] + 1
            keys = ranks[open_places] * (n + 1) + follower
            order = np.argsort(keys)
            starts = open_places[order]
            ranks = self._placed(keys[order], starts, ranks, ranks[starts])
            self.ranks.append(ranks)
            open_places = self._shared(ranks, starts)
            length *= 2
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[ranks] = np.arange(n)

    @staticmethod
    def _placed(keys: np.ndarray, starts: np.ndarray, ranks: np.ndarray, groups: np.ndarray | None = None) -> np.ndarray:
        """Ranks after sorting the suffixes ``starts`` by ``keys`` inside their groups of equal rank so far."""
        places = np.arange(len(keys))
        first = np.r_[True, keys[1:] != keys[:-1]]
        rank = np.maximum.accumulate(np.where(first, places, 0))
        if groups is not None:
            group_first = np.maximum.accumulate(np.where(np.r_[True, groups[1:] != groups[:-1]], places, 0))
            rank += groups - group_first
        placed = ranks.copy()
        placed[starts] = rank
        return placed

    @staticmethod
    def _shared(ranks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Those of ``starts`` whose rank another suffix has too."""
        return starts[np.bincount(ranks[starts], minlength=len(ranks))[ranks[starts]] > 1]

    def common(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from each pair of places on, forwards (step 1) or backwards from the word before (step -1)."""
        n = len(self.suffixes)
        agreed = np.zeros(len(left), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            length = 1 << k
            while True:  # a step is taken at most twice, except for the longest
                a, b = left + step * agreed, right + step * agreed
                if step < 0:
                    a, b = a - length, b - length
                inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) + length <= n)
                equal = np.zeros(len(left), bool)
                equal[inside] = self.ranks[k][a[inside]] == self.ranks[k][b[inside]]
                if not equal.any():
                    break
                agreed[equal] += length
        return agreed


class WaveletTree:
    """Answers which value comes next above or below a bound inside any stretch of an array of distinct values."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values) - 1).bit_length())
        self.zeros: list[np.ndarray] = []  # per bit, zeros before each place
        for bit in range(self.bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append(np.r_[0, np.cumsum(~ones)])
            values = np.r_[values[~ones], values[ones]]

    def smaller(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each stretch [low, high) are below its bound."""
        count = np.zeros(len(low), np.int64)
        for level, zeros in enumerate(self.zeros):
            one = (bound >> (self.bits - 1 - level) & 1).astype(bool)
            low_zeros, high_zeros = zeros[low], zeros[high]
            count += np.where(one, high_zeros - low_zeros, 0)
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value at a place, from 0, in the ascending order of each stretch [low, high)."""
        value = np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = place >= high_zeros - low_zeros
            place = np.where(one, place - (high_zeros - low_zeros), place)
            value = value * 2 + one
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return value


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of at least :data:`LEAST_EXPONENT` periods and :data:`SHORTEST_RUN` words, as rows of start, length and period.

    Rows are ordered by start, then period.
    """
    found = [np.zeros((0, 3), np.int64)]
    if len(words) >= SHORTEST_RUN:
        index = SuffixRanks(words)
        blocks = []
        for k in range(1, len(index.ranks)):
            starts = np.arange(0, len(words) - (1 << k) + 1, 1 << k)
            ranks = index.ranks[k]
            low = ranks[starts]
            size = np.bincount(ranks, minlength=len(words))[low]
            again = size > 1
            blocks.append(np.stack([starts[again], low[again], low[again] + size[again], np.full(again.sum(), 1 << k)]))
        start, low, high, length = np.concatenate(blocks, axis=1) if blocks else np.zeros((4, 0), np.int64)
        if len(start):
            tree = WaveletTree(index.suffixes)
            place = tree.smaller(low, high, start)
            for beside, step in ((place > 0, -1), (place + 1 < high - low, 1)):
                origin = start[beside]
                period = np.abs(tree.ranked(low[beside], high[beside], place[beside] + step) - origin)
                near = period <= length[beside]
                origin, period = origin[near], period[near]
                left = np.minimum(origin, origin + step * period)
                before, after = index.common(left, left + period, -1), index.common(left, left + period, 1)
                found.append(np.stack([left - before, before + after + period, period], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(SHORTEST_RUN, LEAST_EXPONENT * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text, and its words without the later periods of any run."""
    numbers, total = [], 0
    for words in texts:
        known = dict.fromkeys(words)
        known = dict(zip(known, range(total, total + len(known))))
        numbers.append(np.array(list(map(known.__getitem__, words)), np.int64))
        total += len(known)
    ends = np.cumsum([len(words) for words in texts])
    runs = find_runs(np.concatenate(numbers))
    bounds = np.searchsorted(runs[:, 0], ends)
    first = 0
    for words, end, last in zip(texts, ends, bounds):
        own = runs[first:last] - [end - len(words), 0, 0]
        first = last
        if len(own):
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, own[:, 0] + own[:, 2], 1)
            np.add.at(dropped, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
        yield [tuple(run) for run in own.tolist()], b" ".join(words)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every whole text, and the text with each run cut to its first period.

    Words end at ASCII white space and are numbered from 0; a null text has
    none.  ``runs`` holds ``(start, length, period)`` by start, then period: a
    run is a stretch whose words recur at the distance of its smallest period,
    as long as possible, with at least four periods and six words.
    ``collapsed`` holds the words left, joined by one space.  One row per input
    row; repeated ids stay, columns other than the id are left out.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def batch_of(ids: pa.Array, results: list[tuple[list[tuple[int, int, int]], bytes]]) -> pa.RecordBatch:
        runs = pa.array([[dict(zip(("start", "length", "period"), one)) for one in own] for own, _ in results], pa.list_(run))
        texts = pa.array([text for _, text in results], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([ids, runs, texts], names=["id", "runs", "collapsed"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[list[bytes]] = []
            gathered = 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append((text.as_py() or b"").split())
                gathered += len(texts[-1])
                if gathered >= BATCH_WORDS or row == batch.num_rows:
                    yield batch_of(batch.column(0)[row - len(texts) : row], list(_searched(texts)))
                    texts, gathered = [], 0

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(id_column, F.col(text_column).cast("binary")).mapInArrow(
        compute, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return found.withColumnRenamed("id", id_column)
