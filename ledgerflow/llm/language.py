"""Language identification by cross-parsing.

A text's words are parsed into the longest phrases that occur in a language's
labelled text; the fewer phrases are needed, the lower the cross entropy.  The
labelled text of each language is held as a suffix automaton, so parsing takes
one lookup a character, and the counts of words met before are remembered.
Phrases end with their word; only if that leaves the best two languages with
equal counts is the text parsed again with phrases over several words.
Phrase counts are normalised by the entropy of a phrase, log2 of the language's
labelled length, and the language with the smallest count wins.  Digits and
punctuation play no part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The labelled text to learn from is bounded: documents per language, characters
# of a document, and characters over all languages.
SAMPLED_DOCUMENTS = 200
SAMPLED_LENGTH = 20_000
SAMPLED_CHARACTERS = 320_000
NO_LANGUAGE = "und"
_WORDS = re.compile(r"[^\W\d_]+").findall
# Words remembered per Python worker; a full memory starts again.
REMEMBERED = 300_000
_BITS = 40  # of one language's phrase count, when those of all languages are packed into one integer


def suffix_automaton(text: str) -> dict:
    """The start state of the automaton of all substrings; a state maps a character to the next state."""
    start: dict = {}
    states, lengths, links = [start], [0], [-1]
    last = 0
    for character in text:
        current = len(states)
        states.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and character not in states[at]:
            states[at][character] = current
            at = links[at]
        if at >= 0:
            following = states[at][character]
            if lengths[at] + 1 == lengths[following]:
                links[current] = following
            else:
                copy = len(states)
                states.append(dict(states[following]))
                lengths.append(lengths[at] + 1)
                links.append(links[following])
                while at >= 0 and states[at].get(character) == following:
                    states[at][character] = copy
                    at = links[at]
                links[following] = links[current] = copy
        last = current
    for state in states:
        for character, number in state.items():
            state[character] = states[number]
    return start


def phrase_count(text: str, start: dict) -> int:
    """Number of phrases when each is the longest match; an unseen character ends a phrase."""
    phrases, state = 0, start
    for character in text:
        following = state.get(character)
        if following is None:
            phrases += 1
            following = start.get(character, start)
        state = following
    return phrases + 1


def labelled_sample(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> dict[str, str]:
    """Bounded labelled text per language, chosen by a hash of the id among rows where ``learn_from`` holds.

    Longer documents are drawn only where a language has too few others, and give their first characters.
    """
    labelled = docs.where(learn_from & F.col(label_column).isNotNull() & (F.length(text_column) > 0))
    order = Window.partitionBy("label").orderBy("long", F.xxhash64("id"), "id")
    # No texts are ranked, only ids, cut to the sample in every task before they meet; the texts of those drawn follow.
    drawn = (
        labelled.select(F.col(label_column).alias("label"), F.col(id_column).alias("id"), (F.length(text_column) > SAMPLED_LENGTH).alias("long"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= SAMPLED_DOCUMENTS)
    )
    sampled = (
        labelled.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.substring(text_column, 1, SAMPLED_LENGTH).alias("text"))
        .join(F.broadcast(drawn), ["id", "label"])
        .orderBy("label", "rank", "text")
    )
    texts: dict[str, list[str]] = {}
    for row in sampled.collect():
        texts.setdefault(row["label"], []).append(" ".join(_WORDS(row["text"].lower())))
    share = SAMPLED_CHARACTERS // max(1, len(texts))
    sample = {}
    for label, parts in texts.items():
        kept, size = [], 0
        for part in parts:
            if not kept or size + len(part) <= share:
                kept.append(part)
                size += len(part)
        sample[label] = " ".join(kept)
    return sample


class CrossParser(dict):
    """Maps a word to its phrase counts in all languages, packed into one integer so that they add up at once."""

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        super().__init__()
        self.labels = [label for label, _ in sample]
        self.starts = [suffix_automaton(text) for _, text in sample]
        self.phrase_bits = [math.log2(len(text) + 2) for _, text in sample]

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        counts = sum(phrase_count(f" {word} ", start) << _BITS * i for i, start in enumerate(self.starts))
        self[word] = counts
        return counts

    def identify(self, text: str | None) -> tuple[str, float]:
        """The best language, and the second best's share of the phrases of both: 1 if there is no second."""
        words = _WORDS(text.lower()) if text else []
        if not self.labels or not any(map(str.isalpha, text or "")):  # a fraction or Roman numeral sign is no letter
            return NO_LANGUAGE, 0.0
        counts = sum(map(self.__getitem__, words))
        phrases = [counts >> _BITS * i & (1 << _BITS) - 1 for i in range(len(self.labels))]
        found = sorted((phrases[i] * bits, self.labels[i], i) for i, bits in enumerate(self.phrase_bits))
        least = phrases[found[0][2]]
        if len(words) > 1 and found[1:] and phrases[found[1][2]] == least:
            whole = f" {' '.join(words)} "
            found = sorted((phrase_count(whole, self.starts[i]) * self.phrase_bits[i], self.labels[i], i) for i, count in enumerate(phrases) if count == least)
        return found[0][1], found[1][0] / (found[0][0] + found[1][0]) if found[1:] else 1.0


@lru_cache(maxsize=1)
def _parser(sample: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(sample)


def identify_language(docs: DataFrame, sample: dict[str, str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text: the id, ``lang_pred`` and ``score``.

    ``sample`` is labelled text per language, as :func:`labelled_sample` draws
    it.  A null text or one without a letter is ``und`` with score 0, and so is
    every text if no label was learned.  Equal counts go to the label that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(sample.items())))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(shared.value)
        for batch in batches:
            found = [parser.identify(text.as_py()) for text in batch.column(1)]
            labels, scores = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), labels, scores], names=[id_column, "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(predict, f"`{id_column}` {kind}, lang_pred string, score double")
