"""Ranked lexical search: the best documents for each of a set of texts, by exact search in sparse ball trees.

A document is a sparse vector with the weight of each of its terms, a searched
text a vector of term repeats, and the score their inner product, in whole
numbers throughout.  Documents are searched in trees: each node is a ball, with
the mean of the documents below it as centre and the largest distance from it
as radius.  No inner product below a node can exceed that with the centre plus
the radius times the length of the searched vector.  A ball also counts the
terms that the searched text lacks, so the same bound is taken along each
dimension alone, and the smaller of the two holds.  Nodes are visited in order
of it, and the search ends at the first one that cannot reach the best scores
found so far.  Bounds are rounded up by more than their floating-point error, so
no document is missed; scores at the leaves are exact.

Searched texts are taken in blocks that fit in memory, and every block is held
against all documents.  Only terms of the block matter to its scores, so only
they become dimensions.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written

# Searched texts are taken in blocks of about this many bytes.
BLOCK_BYTES = 1 << 17
# A tree is built once so many documents or vector entries are gathered; its leaves hold up to 16 documents.
TREE_DOCUMENTS = 4096
TREE_ENTRIES = 2_000_000
LEAF_DOCUMENTS = 16
# Each task's best documents meet in so many groups before the last ranking.
MERGE_GROUPS = 32

_TERM_BYTES = bytes(byte if chr(byte).isalnum() or byte >= 0x80 else 0x20 for byte in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of digits, letters and all characters beyond ASCII, with only A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split() if text else []


class BallTree:
    """A balanced tree of balls over sparse vectors, given as row starts, dimensions and non-negative whole values.

    Every row holds an entry.  Node 1 is the root, nodes 2i and 2i + 1 lie below node i.
    """

    def __init__(self, starts: np.ndarray, dimensions: np.ndarray, values: np.ndarray, n_dimensions: int):
        rows = len(starts) - 1
        self.depth = max(0, math.ceil(math.log2(rows / LEAF_DOCUMENTS)))
        self.slack = (n_dimensions + 8) * 2 * np.finfo(float).eps
        self.order, edges = self._split(starts, dimensions, values, n_dimensions)
        lengths = np.diff(starts)[self.order]
        self.starts = np.r_[0, np.cumsum(lengths)]
        entries = np.repeat(starts[self.order] - self.starts[:-1], lengths) + np.arange(len(values))
        self.dimensions, self.values = dimensions[entries], values[entries]
        self.leaves = edges
        self.centres, self.radii = self._balls(n_dimensions)
        self.peaks = self._peaks(n_dimensions)

    def _split(self, starts: np.ndarray, dimensions: np.ndarray, values: np.ndarray, n_dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """An order of the rows that keeps similar ones together, and where each leaf begins in it."""
        directions = np.random.default_rng(0).standard_normal((6, n_dimensions))
        shadows = np.stack([np.add.reduceat(values * direction[dimensions], starts[:-1]) for direction in directions], axis=1)
        order, edges = np.arange(len(starts) - 1), np.array([0, len(starts) - 1])
        for _ in range(self.depth):
            middles = (edges[:-1] + edges[1:]) // 2
            for low, middle, high in zip(edges[:-1], middles, edges[1:]):
                below = shadows[order[low:high]]
                order[low:high] = order[low:high][np.argpartition(below[:, below.var(axis=0).argmax()], middle - low)]
            edges = np.sort(np.r_[edges, middles])
        return order, edges

    def _balls(self, n_dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Centres, one column per node, and radii that are never too small."""
        nodes, leaves = 2 << self.depth, 1 << self.depth
        centres, radii = np.zeros((nodes, n_dimensions)), np.zeros(nodes)
        rows = len(self.order)
        leaf_of_row = np.repeat(np.arange(leaves), np.diff(self.leaves))
        row_of_entry = np.repeat(np.arange(rows), np.diff(self.starts))
        values = self.values.astype(float)
        places = leaf_of_row[row_of_entry] * n_dimensions + self.dimensions
        sums = np.bincount(places, values, leaves * n_dimensions).reshape(leaves, n_dimensions)
        squares = np.add.reduceat(values * values, self.starts[:-1])
        for level in range(self.depth, -1, -1):
            first = 1 << level
            node_of_row = first + (leaf_of_row >> self.depth - level)
            centres[first : 2 * first] = sums / np.bincount(node_of_row - first, minlength=first)[:, None]
            products = np.add.reduceat(values * centres[node_of_row[row_of_entry], self.dimensions], self.starts[:-1])
            total = squares + np.square(centres[first : 2 * first]).sum(axis=1)[node_of_row - first]
            distances = np.sqrt(np.maximum(total - 2 * products, 0) + self.slack * total)
            np.maximum.at(radii, node_of_row, distances)
            sums = sums[0::2] + sums[1::2] if level else sums
        return np.ascontiguousarray(centres.T), radii

    def _peaks(self, n_dimensions: int) -> np.ndarray:
        """The largest value of each dimension below each node, one column per node."""
        leaves = 1 << self.depth
        leaf_of_entry = np.repeat(np.repeat(np.arange(leaves), np.diff(self.leaves)), np.diff(self.starts))
        peaks = np.zeros((2 * leaves, n_dimensions))
        np.maximum.at(peaks.reshape(-1), (leaves + leaf_of_entry) * n_dimensions + self.dimensions, self.values)
        for node in range(leaves - 1, 0, -1):
            np.maximum(peaks[2 * node], peaks[2 * node + 1], out=peaks[node])
        return np.ascontiguousarray(peaks.T)

    def search(self, wanted: np.ndarray, repeats: np.ndarray, weights: np.ndarray, enough: int, best: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of every leaf that may hold one of the ``enough`` best scores, the most promising leaf first.

        ``weights`` holds ``repeats`` at the dimensions ``wanted`` and 0 elsewhere.
        ``best`` is the ascending heap of the best scores so far and is kept up here.
        """
        by_ball = repeats @ self.centres[wanted] + math.sqrt(float(repeats @ repeats)) * self.radii
        bounds = (np.minimum(by_ball, repeats @ self.peaks[wanted]) * (1 + self.slack)).tolist()
        waiting = [(-bounds[1], 1)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            least = best[0] if len(best) == enough else 1
            if -bound < least:
                return
            if node < 1 << self.depth:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(waiting, (max(bound, -bounds[child]), child))
                continue
            low, high = self.leaves[node - (1 << self.depth)], self.leaves[node - (1 << self.depth) + 1]
            start, end = self.starts[low], self.starts[high]
            scores = np.add.reduceat(self.values[start:end] * weights[self.dimensions[start:end]], self.starts[low:high] - start)
            good = np.flatnonzero(scores >= least)
            if len(good):
                for score in np.sort(scores[good])[-enough:].tolist():
                    if len(best) < enough:
                        heapq.heappush(best, score)
                    elif score > best[0]:
                        heapq.heapreplace(best, score)
                yield self.order[low + good], scores[good]


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id as ``doc_id``, its number of terms ``n_terms``, and how often it holds each term of a vocabulary."""
    lists = pa.list_(pa.int32())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py())
                lengths.append(len(found))
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                terms.append(np.fromiter(held.keys(), np.int32, len(held)))
                counts.append(np.fromiter(held.values(), np.int32, len(held)))
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, lists), pa.array(counts, lists)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "counts"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(id_column, F.col(text_column).cast("binary"))
    return texts.mapInArrow(count, f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in portions for one tree each."""
    gathered: list[pa.RecordBatch] = []
    rows = entries = 0
    for batch in batches:
        for start in range(0, batch.num_rows, LEAF_DOCUMENTS):
            piece = batch.slice(start, LEAF_DOCUMENTS)
            gathered.append(piece)
            rows, entries = rows + piece.num_rows, entries + len(piece.column(2).flatten())
            if rows >= TREE_DOCUMENTS or entries >= TREE_ENTRIES:
                yield pa.Table.from_batches(gathered).combine_chunks()
                gathered, rows, entries = [], 0, 0
    if gathered:
        yield pa.Table.from_batches(gathered).combine_chunks()


def _tree_of(part: pa.Table, weights: np.ndarray, documents: int, all_terms: int) -> BallTree:
    """The tree over the weighted terms of some documents."""
    terms, counts = part.column(2).combine_chunks(), part.column(3).combine_chunks().flatten().to_numpy().astype(np.int64)
    lengths, dimensions = terms.value_lengths().to_numpy(), terms.flatten().to_numpy().astype(np.int64)
    damping = 25 + 75 * part.column(1).to_numpy() * documents // all_terms
    values = weights[dimensions] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, lengths)))
    return BallTree(np.r_[0, np.cumsum(lengths, dtype=np.int64)], dimensions, values, len(weights))


def _best_of_tasks(counted: DataFrame, item_ids: pa.Array, item_type: str, texts: list[Counter[int]], n_terms: int, enough: int) -> DataFrame:
    """The ``enough`` best documents of each task for every item of a block, as ``item_id``, ``doc_id`` and ``score``."""
    documents, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    weights = np.zeros(n_terms, np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    vectors = [(np.fromiter(text.keys(), np.int64), np.fromiter(text.values(), np.int64)) for text in texts]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[int]] = [[] for _ in vectors]
        found: list[list[tuple]] = [[] for _ in vectors]
        dense = np.zeros(n_terms, np.int64)
        kind = pa.null()
        for part in _parts(batches):
            ids, kind = part.column(0).to_pylist(), part.schema.field(0).type
            tree = _tree_of(part, weights, documents, all_terms)
            for (wanted, repeats), scores_so_far, own in zip(vectors, best, found):
                dense[wanted] = repeats
                for rows, scores in tree.search(wanted, repeats, dense, enough, scores_so_far):
                    own.extend((-score, ids[row] is not None, ids[row]) for row, score in zip(rows.tolist(), scores.tolist()))
                    if len(own) > 8 * enough:
                        own[:] = heapq.nsmallest(enough, own)
                dense[wanted] = 0
        ranked = [(item, *one) for item, own in enumerate(found) for one in heapq.nsmallest(enough, own)]
        if ranked:
            places, scores, _, ids = zip(*ranked)
            columns = [item_ids.take(pa.array(places)), pa.array(ids, kind), pa.array([-score for score in scores], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    doc_type = counted.schema["doc_id"].dataType.simpleString()
    return counted.where(F.size("terms") > 0).mapInArrow(search, f"item_id {item_type}, doc_id {doc_type}, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, enough: int = 10, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """The ``enough`` documents that score highest for each item, as ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term found in ``df`` of the N documents that have a term weighs
    floor(1000 ln((2N + 2) / (2 df + 1))).  A document that holds it ``tf`` times
    scores that weight times 10**9 tf div (1000 tf + 8 m) for every repeat of the
    term in the item, where m is 25 and 75 times the document's length over the
    average length.  Equal scores go by ascending id, a null id first; documents
    that share no weighted term are left out, as are null and empty texts.
    Repeated document rows are ranked each.  Equal items count once; different
    texts under one item id share one ranking.
    """
    asked = items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).cast("binary").alias("text")).distinct()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    item_type = asked.schema["item_id"].dataType.simpleString()

    def search(block: int) -> DataFrame:
        held = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        vocabulary: dict[bytes, int] = {}
        texts = [Counter(vocabulary.setdefault(term, len(vocabulary)) for term in terms_of(text)) for text in held.column(1).to_pylist()]
        counted = written(term_counts(docs, vocabulary, id_column, text_column), "term-counts")
        return _best_of_tasks(counted, held.column(0).combine_chunks(), item_type, texts, len(vocabulary), enough)

    found = reduce(DataFrame.union, map(search, range(blocks))).withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS)))
    for together in (["item_id", "group"], ["item_id"]):
        best_first = Window.partitionBy(*together).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= enough)
    return found.select("item_id", "rank", "doc_id", "score")
