"""Removal of passages that repeat, by sorting suffixes.

A byte goes if a string of ``length`` bytes that covers it starts earlier in
the corpus too: in a document with a smaller id, or earlier in the same one.

Sorting the suffix of every byte would move the corpus many times over, so it
is done in two steps.

1. Every window of ``length`` bytes is named by the smallest hash of the short
   grams inside it.  Neighbouring windows named by the same gram form a segment,
   about one for 30 bytes.  Segments are sorted by name, content and position.  Equal
   segments repeat as a whole, all but the first, and a segment whose name no
   other has cannot repeat at all.
2. What is left are first occurrences of different segments with one name.
   Each of their suffixes, cut at ``length`` bytes, is sorted by its leading
   bytes, the hash of the whole and its position.  A suffix equal to the one
   before it repeats.

Both sorts are range-partitioned by sampled splitters that include the
position, so that a passage found in a third of all documents is spread over
many tasks; what stands on either side of a partition's edge is compared at the
end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import free_finished_shuffles, written

LENGTH = 100
# Longer grams make more segments, but fewer of them share a name by chance and are sorted byte by byte.
GRAM = 40
# Bytes by which suffixes are put in order before their hashes; more of them only make the sorted rows larger.
LEADING = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class RollingHash:
    """Hashes of any stretch of a byte string, from running sums of powers modulo 2**64."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, content: np.ndarray):
        size = len(content)
        if len(self._powers) <= size:
            length = max(2 * size, 1 << 16)
            for name, base in (("_powers", int(_ODD)), ("_inverses", pow(int(_ODD), -1, 2**64))):
                steps = np.full(length, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[content] * self._powers[:size], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self._inverses[starts])

    def of_all(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:count]) * self._inverses[:count])


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _ODD
    return hashes ^ (hashes >> np.uint64(29))


def segments(content: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names, content hashes, first window starts and window counts of a text's segments."""
    if len(content) < length:
        none = np.empty(0, np.uint64)
        return none, none, none.astype(np.int64), none.astype(np.int64)
    rolling = RollingHash(content)
    grams = smallest = rolling.of_all(gram)
    covered, wanted = 1, length - gram + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    # A segment also ends where its smallest gram leaves the window, so that no window repeats inside a segment.
    left = grams[: len(smallest)] == smallest
    starts = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | left[:-1]])
    ends = np.r_[starts[1:], len(smallest)]
    return smallest[starts], rolling.of(starts, ends + length - 1), starts, ends - starts


def _table(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column.view(np.int64) if column.dtype == np.uint64 else column) for column in columns], names=names)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def _all_segments(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = [segments(_bytes(text.as_py()), length, gram) for text in part.column(1)]
                keys = np.repeat(part.column(0).to_numpy(), [len(x[0]) for x in found])
                name, content, start, count = (np.concatenate(column) for column in zip(*found))
                yield _table([name, content, keys, start, count], ["name", "content", "key", "start", "windows"])

    return docs.select("key", "text").mapInArrow(cut, "name long, content long, key long, start long, windows long")


def _sorted_segments(found: DataFrame) -> DataFrame:
    """Segments that repeat (``repeats``) or may overlap a different one of the same name."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            name, content, key, start, windows = _columns(batch)
            same_name = np.r_[before is not None and before[0] == name[0], name[1:] == name[:-1]]
            equal = same_name & np.r_[before is not None and before[1] == content[0], content[1:] == content[:-1]]
            runs = np.flatnonzero(~equal)
            # A run is alone with its name if neither side has it; an unseen side counts as having it.
            after = np.r_[same_name[runs[1:]], True] if len(runs) else np.empty(0, bool)
            shared = np.zeros(len(name), bool)
            shared[runs] = same_name[runs] | after
            if before is None:
                shared[0] = True
            chosen = np.flatnonzero(equal | shared)
            before = name[-1], content[-1]
            yield _table([key[chosen], start[chosen], windows[chosen], equal[chosen]], ["key", "start", "windows", "repeats"])

    order = ["name", "content", "key", "start"]
    return found.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "key long, start long, windows long, repeats boolean")


def _suffixes(docs: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """The suffixes of the candidate segments: leading bytes, hash of ``length`` bytes, and position."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, starts, windows in zip(*(batch.column(i) for i in range(4))):
                content = _bytes(text.as_py())
                rolling = RollingHash(content)
                firsts, counts = starts.values.to_numpy(), windows.values.to_numpy()
                at = np.repeat(firsts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
                leading = np.zeros(len(at), np.uint64)
                for i in range(LEADING):
                    leading = leading << np.uint64(8) | content[at + i]
                yield _table([leading, rolling.of(at, at + length), np.full(len(at), key.as_py()), at], ["leading", "content", "key", "start"])

    lists = candidates.groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    joined = docs.join(lists, "key").select("key", "text", F.col("found.start").alias("starts"), F.col("found.windows").alias("windows"))
    return joined.mapInArrow(expand, "leading long, content long, key long, start long")


def _sorted_suffixes(suffixes: DataFrame) -> DataFrame:
    """Suffixes equal to the one before, and the first and last suffix of every partition (``edge``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["leading", "content", "key", "start", "edge", "partition"]
        partition, before = TaskContext.get().partitionId(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = _columns(batch)
            leading, content = columns[:2]
            equal = np.r_[False, (leading[1:] == leading[:-1]) & (content[1:] == content[:-1])]
            if before is None:
                yield _table([*(column[:1] for column in columns), np.array([1]), np.array([partition])], names)
            else:
                equal[0] = (before[0][0], before[1][0]) == (leading[0], content[0])
            chosen = np.flatnonzero(equal)
            yield _table([*(column[chosen] for column in columns), np.zeros(len(chosen), np.int64), np.full(len(chosen), partition)], names)
            before = [column[-1:] for column in columns]
        if before is not None:
            yield _table([*before, np.array([2]), np.array([partition])], names)

    order = ["leading", "content", "key", "start"]
    return suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare, "leading long, content long, key long, start long, edge long, partition long"
    )


def _written_from_kept(rows: DataFrame, compare: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``compare(rows)``, written once.

    A range partitioning reads its input twice, first for the splitters and
    then to deal the rows out.  The rows are kept on the executors' disks
    meanwhile, so that no text is hashed a second time.
    """
    kept = rows.persist(StorageLevel.DISK_ONLY)
    try:
        return written(compare(kept), name)
    finally:
        kept.unpersist()
        free_finished_shuffles(rows.sparkSession)


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Stretches of repeated bytes: ``key``, ``start`` and ``end``, not merged; ``docs`` has a unique long ``key`` and a ``text``."""
    found = _written_from_kept(_all_segments(docs, length, gram), _sorted_segments, "shared-segments")
    whole = found.where("repeats").select("key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    compared = _written_from_kept(_suffixes(docs, found.where("not repeats"), length), _sorted_suffixes, "suffixes")
    # Two rows of every partition meet here.
    edges = compared.where("edge > 0").orderBy("partition", "edge").collect()
    across = [(b["key"], b["start"]) for a, b in zip(edges, edges[1:]) if a["edge"] == 2 and b["edge"] == 1 and a[:2] == b[:2]]
    single = compared.where("edge = 0").select("key", "start").union(docs.sparkSession.createDataFrame(across, "key long, start long"))
    return whole.union(single.select("key", "start", (F.col("start") + length).alias("end")))


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` as ``row``, ``text`` and a unique ``key`` in the order of ids; rows that share an id are ordered by text."""
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    unique = docs.groupBy(id_column).count().where(F.col(id_column).isNull() | (F.col("count") > 1)).isEmpty()
    if unique and docs.schema[id_column].dataType.typeName() in ("long", "integer"):
        return rows.withColumn("key", F.col("id").cast("long"))
    return written(rows.orderBy("id", "text").withColumn("key", F.monotonically_increasing_id()), "keyed")


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Returns the other columns of ``docs`` as the struct ``row``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal runs removed) and ``kept``, the
    remaining bytes joined.  Strings are judged on the input and never cross
    documents.  A null text is empty; texts shorter than ``length`` stay whole.
    Rows may share an id or have none: they are then ordered by text, nulls first.
    """
    keyed = _keyed(docs, id_column, text_column)
    spans = repeated_spans(keyed.select("key", "text"), length, gram)
    lists = spans.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                results = [_without(text.as_py(), starts, ends) for text, starts, ends in zip(*(part.column(i) for i in (1, 2, 3)))]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*results), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["row", "n_bytes", "n_removed", "n_spans", "kept"])

    rest = keyed.withColumn("row", F.struct(*[F.col(f"row.`{name}`").alias(name) for name in docs.columns if name != text_column]))
    joined = rest.join(lists, "key", "left").select("row", "text", "starts", "ends")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(cut, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(text: str | None, starts: pa.ListScalar, ends: pa.ListScalar) -> tuple[int, int, int, bytes]:
    content = _bytes(text)
    if not starts.is_valid:
        return len(content), 0, 0, content.tobytes()
    depth = np.zeros(len(content) + 1, np.int64)
    np.add.at(depth, starts.values.to_numpy(), 1)
    np.add.at(depth, ends.values.to_numpy(), -1)
    gone = np.cumsum(depth)[:-1] > 0
    return len(content), int(gone.sum()), int(gone[0]) + int((gone[1:] > gone[:-1]).sum()), content[~gone].tobytes()


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, id_column: str = "doc_id", text_column: str = "text", size_column: str = "n_chars") -> DataFrame:
    """``docs`` with its columns, the repeated bytes removed from the text and ``size_column``, if there is one, renewed.

    Bytes left of a character that was cut through are removed too.  A document
    of which nothing is left goes; a null or empty text stays, as an empty one.
    """
    removed = remove_repeats(docs, length, gram, id_column, text_column).where("n_removed < n_bytes or n_bytes = 0")
    kept = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(F.regexp_replace(F.make_valid_utf8(kept), "\ufffd", ""))
    columns = [text.alias(name) if name == text_column else F.length(text).cast(docs.schema[name].dataType).alias(name) if name == size_column else F.col(f"row.`{name}`") for name in docs.columns]
    return removed.select(*columns)
