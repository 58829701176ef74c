"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles.  Two fingerprints at most ``max_bits`` apart are equal in at
least two of ``max_bits`` + 2 blocks of bits, so fingerprints are dealt out by every
pair of blocks and searched only among those that share the pair.  A large group
is dealt out again by blocks of the bits still open in it, so that many near
copies of one text are spread over many tasks.

Within such a group, fingerprints are sorted by Gray rank, where neighbours
differ in few bits, and built into a tree: a node holds the bits that all
fingerprints below it share.  A search adds up the differing bits on its way
down and leaves a whole subtree once there are too many.  Fingerprints found
are taken out of the tree, so a group yields the links that hold its clusters
together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.tables import written

BITS = 64
SEED = 42
_CHUNK = 1 << 16
# Fingerprints searched together, at most; for 2 differing bits a group dealt out twice has 16 open bits and cannot be larger.
LARGEST_GROUP = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text; 0 if it has no word.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles
    count each; a text with fewer words than a shingle has one, the whole
    sequence.  A bit is set if it is set in over half of the hashes.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in shingles]), np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK):
        counts += np.unpackbits(hashes[start : start + _CHUNK], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the SimHash of every whole text, as a signed 64-bit ``simhash``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[id_column, "simhash"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(compute, f"`{id_column}` {kind}, simhash long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """A tree over distinct fingerprints; each node holds the bits shared below it and not already held above."""

    def __init__(self, codes: np.ndarray):
        self.codes = [int(code) for code in codes[np.argsort(gray_rank(codes))]]
        self.root = self._node(0, len(self.codes), (1 << BITS) - 1)

    def _node(self, start: int, end: int, open_bits: int) -> list:
        """[mask, shared bits, codes left below, children or the code]"""
        first = self.codes[start]
        differing = 0
        for i in range(start + 1, end):
            differing |= self.codes[i] ^ first
        shared = open_bits & ~differing
        if end - start == 1:
            return [shared, first & shared, 1, first]
        top = 1 << differing.bit_length() - 1
        low, high = start + 1, end - 1  # in Gray order, the codes that differ from the first in their top bit follow together
        while low < high:
            middle = (low + high) // 2
            if (self.codes[middle] ^ first) & top:
                high = middle
            else:
                low = middle + 1
        open_bits &= differing
        return [shared, first & shared, end - start, (self._node(start, low, open_bits), self._node(low, end, open_bits))]

    def take(self, code: int, max_bits: int) -> list[int]:
        """Remove and return the codes at most ``max_bits`` from ``code``."""
        found: list[int] = []
        self._take(self.root, code, max_bits, found)
        return found

    def _take(self, node: list, code: int, budget: int, found: list[int]) -> int:
        mask, shared, left, below = node
        if not left:
            return 0
        budget -= ((code ^ shared) & mask).bit_count()
        if budget < 0:
            return 0
        if isinstance(below, tuple):
            taken = self._take(below[0], code, budget, found) + self._take(below[1], code, budget, found)
        else:
            found.append(below)
            taken = 1
        node[2] -= taken
        return taken


def spanning_links(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between distinct codes at most ``max_bits`` apart that connect all that are connected.

    There are fewer links than codes: each code is reached once.
    """
    if len(codes) == 2:
        a, b = map(int, codes)
        return [(a, b)] if (a ^ b).bit_count() <= max_bits else []
    index = GrayIndex(codes)
    links: list[tuple[int, int]] = []
    for start in index.codes:
        reached = index.take(start, 0)  # nothing if an earlier cluster holds it
        while reached:
            code = reached.pop()
            near = index.take(code, max_bits)
            links += [(code, other) for other in near]
            reached += near
    return links


def _masks(open_bits: int, blocks: int) -> list[int]:
    """Masks for every pair of ``blocks`` equal parts of the open bits."""
    places = [1 << i for i in range(BITS) if open_bits >> i & 1]
    edges = [len(places) * i // blocks for i in range(blocks + 1)]
    return [sum(a) + sum(b) for a, b in combinations([places[i:j] for i, j in zip(edges, edges[1:])], 2)]


def _shares(masks: dict[int, int]) -> Column:
    """The bits of ``simhash`` under each mask, as an array of ``pair`` (the key of the mask) and ``shared``."""
    signed = {pair: int(np.uint64(mask).view(np.int64)) for pair, mask in masks.items()}
    return F.array(*[F.struct(F.lit(pair).alias("pair"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("shared")) for pair, mask in signed.items()])


def _dealt(codes: DataFrame, max_bits: int, largest_group: int) -> DataFrame:
    """``pair``, ``shared`` and ``simhash``: any two codes at most ``max_bits`` apart share a group."""
    blocks = max_bits + 2
    masks = dict(enumerate(_masks((1 << BITS) - 1, blocks)))
    dealt = codes.select("simhash", F.explode(_shares(masks)).alias("share")).select("share.*", "simhash")
    large = written(dealt.groupBy("pair", "shared").count().where(F.col("count") > largest_group).select("pair", "shared"), "large-groups")
    finer = F.lit(None)
    for pair, mask in masks.items():
        within = {(pair + 1) * len(masks) + i: mask | more for i, more in enumerate(_masks(~mask, blocks))}
        finer = F.when(F.col("pair") == pair, _shares(within)).otherwise(finer)
    again = dealt.join(large, ["pair", "shared"], "left_semi").select("simhash", F.explode(finer).alias("share")).select("share.*", "simhash")
    return dealt.join(large, ["pair", "shared"], "left_anti").unionByName(again)


def fingerprint_links(codes: DataFrame, max_bits: int, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct, non-null ``simhash`` values at most ``max_bits`` apart.

    Groups of more than ``largest_group`` are dealt out a second time.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]).astype(np.int64)
            rows = np.concatenate([held, rows])
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]) if len(rows) else np.array([0])
            yield from groups(rows, starts)
            held = rows[starts[-1] :]  # the last group may go on in the next batch
        if len(held) > 1:
            yield from groups(held, np.array([0, len(held)]))

    def groups(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for i in np.flatnonzero(np.diff(starts) > 1):
            links += spanning_links(rows[starts[i] : starts[i + 1], 2].view(np.uint64), max_bits)
        if links:
            ends = np.array(links, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    grouped = _dealt(codes, max_bits, largest_group).repartition("pair", "shared").sortWithinPartitions("pair", "shared")
    return grouped.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: its id, ``simhash``, and ``component_id``,
    the smallest id in its group (its own if it is alone).  Null and empty
    texts have fingerprint zero and are linked like any other.  Repeated rows
    are returned each; a null id never names a group that has another id.
    """
    marked = written(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    links = fingerprint_links(marked.select("simhash").distinct(), max_bits)
    labels = connected_components(links)
    grouped = marked.join(labels, marked["simhash"] == labels["node"], "left").select(id_column, "simhash", F.coalesce("component", "simhash").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min(id_column).alias("component_id"))
    return grouped.join(smallest, "group").select(id_column, "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with all columns.

    Rows that share both id and text are the same document; one of them stays.
    Rows that share only the id, or have none, are documents of their own; a
    row without an id stays only if no other in its group has one.
    """
    id_, text = F.col(id_column), F.col(text_column)
    keyed = docs.withColumn("document_key", F.struct(id_.isNull().alias("unnamed"), id_.alias("id"), F.md5(text.cast("binary")).alias("text")))
    kept = near_duplicates(keyed, shingle_words, max_bits, "document_key", text_column).where(F.col("document_key") == F.col("component_id"))
    return keyed.join(kept.select("document_key").distinct(), "document_key", "left_semi").dropDuplicates(["document_key"]).drop("document_key")
