"""Periodic runs against comparing every word with the one a period later."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerflow.llm import periods

from tests.conftest import spark


def runs_of(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                stretch = words[start:end]
                smaller = any(stretch[shorter:] == stretch[:-shorter] for shorter in range(1, period))
                if len(stretch) >= max(6, 4 * period) and not smaller:
                    found.append((start, end - start, period))
                start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_comparing_all_words(letters):
    draw = random.Random(letters)
    for _ in range(300):
        words = [draw.randrange(letters) for _ in range(draw.randrange(80))]
        if len(words) > 10:  # made periodic from some word on, so that long periods occur
            start, period = draw.randrange(len(words)), draw.randrange(1, 12)
            words[start:] = [words[start + i % period] if start + i % period < len(words) else 0 for i in range(len(words) - start)]
        assert [tuple(run) for run in periods.find_runs(np.array(words, np.int64)).tolist()] == runs_of(words)


@pytest.mark.parametrize("together", [1, 50, periods.BATCH_WORDS])
def test_texts_are_collapsed_to_first_periods(spark, monkeypatch, together):
    monkeypatch.setattr(periods, "BATCH_WORDS", together)
    texts = [None, "", " \n", "a b a b a b a b", "a b a b a b a b", "x é\té é é é é y", "a b a b a b", "p q " * 20_000 + "end", "a b c " * 5 + "a a a a a a"]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)] + [(None, "one", 0)], "doc_id long, text string, runs int")
    found = {row["doc_id"]: ([tuple(run) for run in row["runs"]], row["collapsed"]) for row in periods.periodic_runs(docs).collect()}
    assert found == {
        None: ([], "one"), 0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 8, 2)], "a b"), 4: ([(0, 8, 2)], "a b"), 5: ([(1, 6, 1)], "x é y"),
        6: ([], "a b a b a b"), 7: ([(0, 40_000, 2)], "p q end"), 8: ([(0, 16, 3), (15, 6, 1)], "a b c"),
    }
    assert periods.periodic_runs(docs.limit(0)).isEmpty()
