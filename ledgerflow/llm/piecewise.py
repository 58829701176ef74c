"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over a few bytes decides where a text is cut: wherever it hits
a value given by the block size.  Each piece becomes one character of the
fingerprint, so an edit changes only the characters near it.  The block size
grows with the text, and is halved while that gives too few pieces, as in a text
that repeats itself.  A fingerprint holds the signatures of two sizes, one the
double of the other, so that texts of different lengths can be compared.
Likeness is one minus the edit distance of signatures with the same block size,
relative to their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.repeats import RollingHash

WINDOW = 7
SMALLEST_BLOCK = 2
PIECES = 64
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at the double size``; a null or empty text has empty signatures."""
    content = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    block = SMALLEST_BLOCK
    while block * PIECES < len(content):
        block *= 2
    if not len(content):
        return f"{block}::"
    rolling = RollingHash(content)
    triggers = rolling.of_all(WINDOW) if len(content) >= WINDOW else np.empty(0, np.uint64)

    def signature(size: int) -> str:
        ends = np.flatnonzero(triggers % np.uint64(size) == 0) + WINDOW
        bounds = np.unique(np.r_[0, ends, len(content)])
        pieces = rolling.of(bounds[:-1], bounds[1:])
        return ALPHABET[pieces >> np.uint64(58)].tobytes().decode()

    first, second = signature(block), signature(2 * block)
    while len(first) < PIECES // 2 and block > SMALLEST_BLOCK:
        block //= 2
        first, second = signature(block), first
    return f"{block}:{first}:{second}"


def edit_distance(a: str, b: str) -> int:
    """Least number of insertions, deletions and substitutions, by bit-parallel columns.

    A common start and end are left out first: the signature of a text that
    repeats itself can be almost as long as the text.
    """
    start = len(commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(commonprefix([a[::-1], b[::-1]]))
    b, a = sorted((a[: len(a) - end], b[: len(b) - end]), key=len)
    if not b or set(a).isdisjoint(b):
        return len(a)
    places: dict[str, int] = {}
    for i, character in enumerate(a):
        places[character] = places.get(character, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for character in b:
        equal = places.get(character, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return distance


def likeness(first: str, second: str) -> float:
    """From 0 to 1; equal fingerprints give 1, and those without a block size in common 0."""
    if first == second:
        return 1.0
    a_size, *a = first.split(":")
    b_size, *b = second.split(":")
    a_by_size = dict(zip((int(a_size), 2 * int(a_size)), a))
    b_by_size = dict(zip((int(b_size), 2 * int(b_size)), b))
    found = [1 - edit_distance(a_by_size[size], b_by_size[size]) / max(len(a_by_size[size]), len(b_by_size[size]), 1) for size in a_by_size.keys() & b_by_size.keys()]
    return max(found, default=0.0)


def with_following(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document and the next by ascending id: ``id``, ``text``, ``next_text``; after the last comes the first.

    Documents are dealt out by ranges of ids.  The first of every range is also
    sent to the range before it, so each range can be read in order by itself.
    Rows that share an id follow each other by text; a null id comes first.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    ranges = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = sorted({bound for bound in rows.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []})
    part = F.lit(0)
    for_bounds = F.array(*[F.lit(bound) for bound in bounds]) if bounds else None
    if for_bounds is not None:
        part = F.when(F.col("id").isNull(), 0).otherwise(F.size(F.filter(for_bounds, lambda bound: bound < F.col("id"))))
    placed = rows.withColumn("part", part)
    # One row a range: its first id, and the range that needs that document as its last.
    firsts = [(row["part"], row["first"]) for row in placed.groupBy("part").agg(F.min(F.struct(F.col("id").isNotNull(), "id"))["id"].alias("first")).orderBy("part").collect()]
    if not firsts:
        return rows.select("id", "text", F.col("text").alias("next_text"))
    heads = docs.sparkSession.createDataFrame(
        [(first, part, before) for (part, first), (before, _) in zip(firsts, [firsts[-1], *firsts[:-1]])], f"first {docs.schema[id_column].dataType.simpleString()}, head_part int, before int"
    )
    head_rows = rows.join(F.broadcast(heads), F.col("id").eqNullSafe(F.col("first"))).groupBy("before").agg(F.min("text").alias("text"))
    sent = placed.select("part", F.lit(0).alias("after"), "id", "text").union(head_rows.select("before", F.lit(1), F.lit(None), "text"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            after, ids, texts = batch.column(1).to_pylist(), batch.column(2), batch.column(3)
            found = []
            for i, is_after in enumerate(after):
                if waiting is not None:
                    found.append((*waiting, texts[i].as_py()))
                waiting = None if is_after else (ids[i].as_py(), texts[i].as_py())
                if found and (len(found) == 256 or i + 1 == len(after)):
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), (ids.type, pa.string(), pa.string()))], names=["id", "text", "next_text"])
                    found = []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), (ids.type, pa.string(), pa.string()))], names=["id", "text", "next_text"])

    ordered = sent.repartition(ranges, "part").sortWithinPartitions("part", "after", "id", "text")
    return ordered.mapInArrow(pair, f"id {docs.schema[id_column].dataType.simpleString()}, text string, next_text string")


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by as many leading characters of the following one, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_following(pairs: DataFrame) -> DataFrame:
    """Fingerprint each text, its half-replaced edit and the next text, and compare them.

    Returns ``id``, ``n_chars``, ``edited`` (the edited text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        known: tuple[str, str] = ("", fingerprint(""))  # the next text is most often the one that follows
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = []
                part = batch.slice(first, 256)
                for key, text, following in zip(*(column.to_pylist() for column in part.columns)):
                    own = known[1] if known[0] == text else fingerprint(text)
                    known = following, fingerprint(following)
                    edited = half_replaced(text, following)
                    changed = fingerprint(edited)
                    rows.append((key, len(text), edited, own, changed, likeness(own, changed), likeness(own, known[1])))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind or part.column(0).type) for column, kind in zip(zip(*rows), kinds)], names=names)

    kind = pairs.schema["id"].dataType.simpleString()
    return pairs.mapInArrow(compare, f"id {kind}, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
