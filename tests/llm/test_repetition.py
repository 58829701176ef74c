"""Repetition measures against counting every window of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.llm import repetition

from tests.conftest import spark


def covered(words: list[str], size: int, later_only: bool) -> set[int]:
    windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    total, seen, places = Counter(windows), set(), set()
    for start, window in enumerate(windows):
        if total[window] > 1 and (window in seen or not later_only):
            places.update(range(start, start + size))
        seen.add(window)
    return places


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    again = [line for i, line in enumerate(lines) if line in lines[:i]]
    windows = {size: sum(len(words[i]) for i in covered(words, size, True)) for size in repetition.WINDOW_LIMITS}
    in_lines = sum(len(re.sub(r"[\x20\x09-\x0D]", "", line)) for line in again)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again), in_lines, len(covered(words, 8, False)), windows


def test_measures_equal_counting_every_window(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "a", "é½ 漢字\x85b\n\né½ 漢字\x85b\n #*$ <p>", "one two three\n" * 400, "x " * 30_000]
    for _ in range(120):
        words = draw.choices(["ab", "ç", "漢字", "d#", "e"], k=draw.randrange(60))
        texts.append("".join(word + draw.choice([" ", "\n", "  "]) for word in words * draw.choice([1, 1, 2])))
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = {row["doc_id"]: tuple(row)[1:] for row in repetition.measure_repetition(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        if len(text or "") < 10_000:
            assert found[doc_id] == measured(text)
    assert found[6] == (30_000, 30_000, 0, 0, 0, 30_000, {size: 29_999 for size in repetition.WINDOW_LIMITS})
    assert repetition.measure_repetition(docs.limit(0)).isEmpty()


def test_rules_keep_plain_texts_and_drop_repeating_ones(spark):
    plain = " ".join(f"word{i}" for i in range(100))
    texts = [plain, plain + " " + " ".join(f"word{i}" for i in range(15)), "too short", plain + " " + plain, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rules = repetition.measure_repetition(docs).select("doc_id", repetition.fails_basics().alias("basic"), repetition.repeats_too_much().alias("repeats"))
    assert [tuple(row)[1:] for row in rules.orderBy("doc_id").collect()] == [(False, False), (False, True), (True, False), (True, True), (True, False)]
