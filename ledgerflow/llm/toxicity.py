"""Toxicity scores from a weighted lexicon.

Texts are lower-cased and folded, so that look-alike letters, digits put in
place of letters, accents and invisible characters do not hide a word.  One Aho-Corasick pass finds the lexicon's
entries at word starts: whole words and stems.  Exception phrases cancel the
entries inside them.  The weights found are summed and normalised by the
text's length in words.

The lexicon can be written by hand or learned from labelled documents: an
entry's weight is the log ratio of its smoothed document frequencies in toxic
and in clean text, and words that extend a toxic stem but occur in clean text
become exceptions.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written

# Letters of other scripts, and digits and signs, that stand in for a Latin letter.
HOMOGLYPHS = {
    "а": "a", "е": "e", "і": "i", "ј": "j", "о": "o", "р": "p", "с": "c", "ѕ": "s", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ɡ": "g",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
# "1" can stand for i or l, so both letters fold to i.
_LETTERS = HOMOGLYPHS | DIGITS | {"l": "i"}
# Accents and other marks, and characters that are not shown, such as soft hyphens.
_UNSEEN = {"Mn", "Me", "Cf"}
_WORD = re.compile(r"[^\W_]+")

# Labelled documents to learn from, at most, of each label.
SAMPLED_TOXIC = 3_000
SAMPLED_CLEAN = 9_000
STEM_LENGTHS = range(4, 9)
LEAST_DOCUMENTS = 5
LEAST_WEIGHT = 2.5


class _Folding(dict):
    """What each character folds to, worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        parts = unicodedata.normalize("NFKD", chr(code)).lower()
        self[code] = "".join(_LETTERS.get(part, part) for part in parts if unicodedata.category(part) not in _UNSEEN)
        return self[code]


_FOLDED = _Folding()


def fold(text: str) -> str:
    """Lower case without accents and invisible characters, with look-alikes and digit substitutions read as Latin letters."""
    return text.lower().translate(_FOLDED)


@dataclass(frozen=True)
class Lexicon:
    """Folded entries and their weights.

    ``words`` match whole words or phrases, ``stems`` the start of a word, and
    ``exceptions`` are phrases in which nothing counts.  A text scores 0.5 when
    its weight per ``threshold`` is 1.
    """

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    threshold: float = 1.0


class LexiconMatcher:
    def __init__(self, lexicon: Lexicon):
        self.threshold = lexicon.threshold
        self.automaton = ahocorasick.Automaton()
        entries: dict[str, list[float]] = {}
        for kind, found in enumerate((lexicon.words, lexicon.stems, dict.fromkeys(lexicon.exceptions, 1.0))):
            for entry, weight in found.items():
                entries.setdefault(fold(entry), [0.0, 0.0, 0.0])[kind] = weight
        for entry, weights in entries.items():
            if entry:
                self.automaton.add_word(entry, (len(entry), *weights))
        self.automaton.make_automaton()
        self.empty = not len(self.automaton)

    def weight(self, text: str) -> float:
        """Summed weight of the entries in a text; of entries that overlap, the heaviest at a start counts."""
        if self.empty:
            return 0.0
        folded = fold(text)
        found: dict[int, tuple[float, int]] = {}
        excepted: list[tuple[int, int]] = []
        for last, (length, word, stem, exception) in self.automaton.iter(folded):
            start, end = last - length + 1, last + 1
            if start and folded[start - 1].isalnum():
                continue
            whole = end == len(folded) or not folded[end].isalnum()
            if exception and whole:
                excepted.append((start, end))
            weight = max(stem, word if whole else 0.0)
            if weight > found.get(start, (0.0, 0))[0]:
                found[start] = weight, end
        excepted.sort(reverse=True)
        total, reach = 0.0, 0  # how far the exceptions begun so far go
        for start in sorted(found):
            while excepted and excepted[-1][0] <= start:
                reach = max(reach, excepted.pop()[1])
            weight, end = found[start]
            total += weight if end > reach else 0.0
        return total

    def density(self, text: str | None) -> float:
        """Weight normalised by length: divided by the square root of the number of words."""
        weight = self.weight(text) if text else 0.0
        return weight / math.sqrt(len(text.split()) or 1) if weight else 0.0

    def score(self, text: str | None) -> float:
        density = self.density(text)
        return density / (density + self.threshold)


@lru_cache(maxsize=2)
def _matcher(words: tuple, stems: tuple, exceptions: frozenset[str], threshold: float) -> LexiconMatcher:
    return LexiconMatcher(Lexicon(dict(words), dict(stems), exceptions, threshold))


def _features(text: str) -> set[str]:
    """Words, marked by a final full stop, and word starts of a folded text."""
    words = set(_WORD.findall(fold(text)))
    found = {word[:length] for word in words for length in STEM_LENGTHS if len(word) >= length}
    return found | {f"{word}." for word in words if len(word) >= 3}


def _document_frequencies(sample: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic: Counter[str] = Counter()
            clean: Counter[str] = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if label else clean).update(_features(text or ""))
            entries = [*(toxic | clean)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), pa.array([toxic[x] for x in entries], pa.int64()), pa.array([clean[x] for x in entries], pa.int64())],
                names=["entry", "toxic", "clean"],
            )

    counted = sample.select("text", "toxic").mapInArrow(count, "entry string, toxic long, clean long")
    return counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Lexicon:
    """A lexicon learned from labelled documents for which ``learn_from``, a condition on the id, holds.

    A bounded sample of each label, drawn by a hash of the id, is used.  Labels
    that are null or without a document are skipped.  Without a toxic and a
    clean document the lexicon is empty, and every text scores 0.
    """
    known = labels.select(id_column, F.col(label_column).cast("int").alias("toxic")).where(learn_from & F.col(id_column).isNotNull())
    drawn = [known.where(F.col("toxic") == label).dropDuplicates([id_column]).orderBy(F.xxhash64(id_column)).limit(most) for label, most in ((1, SAMPLED_TOXIC), (0, SAMPLED_CLEAN))]
    sample = docs.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), id_column).select("text", "toxic")
    totals = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic_documents, clean_documents = totals.get(1, 0), totals.get(0, 0)
    if not toxic_documents or not clean_documents:
        return Lexicon()
    weight = F.log((F.col("toxic") + 0.5) / (toxic_documents + 1)) - F.log((F.col("clean") + 0.5) / (clean_documents + 1))
    frequencies = written(_document_frequencies(sample), "word-frequencies").withColumn("weight", weight)
    rows = frequencies.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("weight") >= LEAST_WEIGHT)).collect()
    stems = {row["entry"]: row for row in rows if not row["entry"].endswith(".")}
    words = {row["entry"][:-1]: row["weight"] for row in rows if row["entry"].endswith(".")}
    # Of stems that start one another one stays: the shortest, or a longer one found in as many toxic documents.
    kept: dict[str, float] = {}
    for stem in sorted(stems, key=len):
        shorter = next((stem[:length] for length in range(STEM_LENGTHS.start, len(stem)) if stem[:length] in kept), None)
        if shorter is None or stems[shorter]["toxic"] == stems[stem]["toxic"]:
            kept.pop(shorter, None)
            kept[stem] = stems[stem]["weight"]
    words = {word: weight for word, weight in words.items() if not any(word[:length] in kept for length in STEM_LENGTHS)}
    lexicon = Lexicon(words, kept, _exceptions(frequencies, kept))
    return replace(lexicon, threshold=_threshold(sample, lexicon))


def _exceptions(frequencies: DataFrame, stems: dict[str, float]) -> frozenset[str]:
    """Words that start with a toxic stem but are at least as common in clean documents of the bounded sample."""
    extends = F.lit(False)
    for length in STEM_LENGTHS:
        extends |= F.substring("entry", 1, length).isin([stem for stem in stems if len(stem) == length])
    clean = frequencies.where(F.endswith("entry", F.lit(".")) & (F.col("clean") >= LEAST_DOCUMENTS) & (F.col("weight") <= 0))
    return frozenset(row["entry"][:-1] for row in clean.where(extends).select("entry").collect())


def _threshold(sample: DataFrame, lexicon: Lexicon) -> float:
    """The density that best parts toxic from clean documents of the bounded sample, both counting alike."""
    matcher = LexiconMatcher(lexicon)

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([matcher.density(text) for text in batch.column(0).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], names=["density", "toxic"])

    rows = sorted((row["density"], row["toxic"]) for row in sample.mapInArrow(densities, "density double, toxic int").collect())
    toxic = sum(label for _, label in rows)
    clean = len(rows) - toxic
    best, threshold, below = -1.0, 1.0, [0, 0]
    for (density, label), (following, _) in zip(rows, [*rows[1:], (math.inf, 0)]):
        below[label] += 1
        right = below[0] / clean + 1 - below[1] / toxic
        if following > density and right > best:
            best, threshold = right, (density + following) / 2 if following < math.inf else density + 1
    return max(threshold, 1e-6)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: the id, ``score`` from 0 to 1, and ``predicted``, 1 from a score of 0.5.

    Null and empty texts score 0.  Repeated rows are scored each.
    """
    settings = (tuple(sorted(lexicon.words.items())), tuple(sorted(lexicon.stems.items())), lexicon.exceptions, lexicon.threshold)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(*settings)
        for batch in batches:
            scores = [matcher.score(text.as_py()) for text in batch.column(1)]
            predicted = pa.array([int(score >= 0.5) for score in scores], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), predicted], names=[id_column, "score", "predicted"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {kind}, score double, predicted int")


def without_toxic(docs: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """The documents whose whole text scores below 0.5, with all columns."""
    settings = (tuple(sorted(lexicon.words.items())), tuple(sorted(lexicon.stems.items())), lexicon.exceptions, lexicon.threshold)
    at = docs.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(*settings)
        for batch in batches:
            yield batch.filter(pa.array([matcher.score(text.as_py()) < 0.5 for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
