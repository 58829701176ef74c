"""Quality rules on repetition: how much of a text lies inside word sequences and lines that it repeats.

Every text is read once.  Its words become numbers, and a rolling hash over
them gives the hash of each window of the shortest length, from which each
longer length follows by one more step.  Windows with equal hashes mark the
words below them, so overlapping repeats count every character once.  A text
without a repeated short window has no repeated long one and is done early.
The verdict counts later copies only: what a reader has already seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest share of a text's word characters in later copies of windows, per window length in words, and
# in later copies of lines; the values published for the MassiveText corpus.
WINDOW_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 8
FEWEST_WORDS = 20
REPEATED_PERCENT = 30

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CONTINUATION = bytes(range(0x80, 0xC0))


def _characters(data: bytes) -> int:
    """Code points in UTF-8 bytes."""
    return len(data.translate(None, _CONTINUATION))


class _Vocabulary(dict):
    """Numbers for the words of a batch, and how many characters each has."""

    def __init__(self) -> None:
        super().__init__()
        self.lengths: list[int] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.lengths)
        self.lengths.append(_characters(word))
        return number


def _scattered(numbers: np.ndarray) -> np.ndarray:
    """Word numbers spread over 64 bits, one to one."""
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * _FACTOR
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _below(starts: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which words lie in a window that starts at one of the marked places."""
    edges = np.zeros(words + 1, np.int64)
    edges[: len(starts)] += starts
    edges[size:] -= starts
    return np.cumsum(edges[:-1]) > 0


def repeated_windows(values: np.ndarray, sizes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each window length, ascending: words in windows that occur twice or more, and words in their later copies."""
    hashes, reach, repeats = values, 1, len(values) > 1
    for size in sizes:
        while repeats and reach < size:
            hashes = hashes[:-1] * _FACTOR + values[reach:]
            reach += 1
            repeats = len(hashes) > 1
        if repeats:
            ordered = np.sort(hashes)
            repeats = bool((ordered[1:] == ordered[:-1]).any())  # without a repeated window of this length there is no longer one
        if repeats:
            order = np.argsort(hashes, kind="stable")
            equal = hashes[order[1:]] == hashes[order[:-1]]
            later, every = np.zeros((2, len(hashes)), bool)
            later[order[1:][equal]] = True
            every[order[:-1][equal]] = True
            yield _below(every | later, size, len(values)), _below(later, size, len(values))
        else:
            yield np.zeros(len(values), bool), np.zeros(len(values), bool)


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the word characters in them."""
    seen: set[bytes] = set()
    count = characters = 0
    for line in text.split(b"\n"):
        if line in seen:
            count += 1
            characters += _characters(b"".join(line.split()))
        elif line and not line.isspace():
            seen.add(line)
    return count, characters


def measure_repetition(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Length and repetition of every whole text.

    Words end at ASCII white space; a null text has none.  Returns the id with
    ``n_words``, ``word_chars``, ``n_symbols`` (characters common in markup),
    ``n_dup_lines``, ``dup_line_chars``, ``n_repeat_words`` (words in repeated
    windows of eight, the first one too) and ``dup_window_chars``, which maps each
    window length of :data:`WINDOW_LIMITS` to the characters in later copies.  One row
    per input row; repeated ids stay, other columns are left out.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words"]
    sizes = sorted(WINDOW_LIMITS.keys() | {BASE_WINDOW})

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Vocabulary()
            texts = [text.as_py() or b"" for text in batch.column(1)]
            numbered = [np.array([words[word] for word in text.split()], np.int64) for text in texts]
            characters = np.array(words.lengths, np.int64)
            rows, shares = [], []
            for text, numbers in zip(texts, numbered):
                lengths = characters[numbers]
                covered = dict(zip(sizes, repeated_windows(_scattered(numbers), sizes)))
                n_symbols = len(text) - len(text.translate(None, SYMBOLS))
                rows.append((len(numbers), int(lengths.sum()), n_symbols, *repeated_lines(text), int(covered[BASE_WINDOW][0].sum())))
                shares.append([(size, int(lengths[covered[size][1]].sum())) for size in WINDOW_LIMITS])
            columns = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * len(names))]
            windows = pa.array(shares, pa.map_(pa.int32(), pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, windows], names=["id", *names, "dup_window_chars"])

    kind = docs.schema[id_column].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in names)
    measured = docs.select(id_column, F.col(text_column).cast("binary")).mapInArrow(compute, f"id {kind}, {columns}, dup_window_chars map<int, long>")
    return measured.withColumnRenamed("id", id_column)


def fails_basics() -> Column:
    """Whether a measured text is too short or mostly repeats windows of eight words."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def repeats_too_much() -> Column:
    """Whether repeated windows of any length, or repeated lines, hold more of a measured text than allowed."""
    over = F.col("dup_line_chars") > LINE_LIMIT * F.col("word_chars")
    for size, limit in WINDOW_LIMITS.items():
        over |= F.col("dup_window_chars")[size] > limit * F.col("word_chars")
    return over
