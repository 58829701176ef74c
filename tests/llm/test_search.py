"""Ranked lexical search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerflow.llm import search

from tests.conftest import spark

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in TERM.findall(text or ""))


def ranked(docs: list[tuple], items: list[tuple], enough: int) -> set[tuple]:
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, all_terms = sum(1 for _, own in held if own), sum(own.total() for _, own in held)
    frequency = Counter(term for _, own in held for term in own)
    found = set()
    for item_id, text in set(items):
        scores = []
        for doc_id, own in held:
            m = 25 + 75 * own.total() * n_docs // all_terms if own else 0
            weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1))) for term in own}
            score = sum(times * weights[term] * (10**9 * own[term] // (1000 * own[term] + 8 * m)) for term, times in terms(text).items() if term in own)
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:enough], 1)}
    return found


def test_ranking_equals_scoring_all_documents(spark, monkeypatch):
    monkeypatch.setattr(search, "LEAF_DOCUMENTS", 2)
    monkeypatch.setattr(search, "TREE_DOCUMENTS", 40)
    draw = random.Random(5)
    vocabulary = ["Ärger", "the", "The", "a1", "½", "x_y", "naïve", "zeta"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([0, 1, 3, 12, 60]))) for _ in range(150)]
    texts += ["w1 w2 w3"] * 30 + [None, "", " .,;", "w5 " * 20_000]
    docs = list(enumerate(texts)) + [(None, "w1 w2 w3")]
    items = [(f"i{i}", " ".join(draw.choices(vocabulary, k=6))) for i in range(25)]
    items += [("copies", "w1, W2!"), ("copies", "w1, W2!"), ("nothing", "unheard-of"), ("null", None), (None, "w3"), ("empty", "")]
    tables = spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, score string").repartition(3), spark.createDataFrame(items, "item_id string, text string")
    assert {tuple(row) for row in search.rank_documents(*tables, enough=4).collect()} == ranked(docs, items, 4)


def test_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 20)
    docs, items = [(i, f"word{i % 3} and {i}") for i in range(9)], [(i, f"word{i} and and") for i in range(6)]
    tables = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    assert {tuple(row) for row in search.rank_documents(*tables).collect()} == ranked(docs, items, 10)


def test_empty_tables_give_no_ranking(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert search.rank_documents(docs.limit(0), items).isEmpty()
    assert search.rank_documents(docs, items.limit(0)).isEmpty()
