"""Benchmark decontamination: test items found inside documents, by size-partitioned MinHash containment.

Items and documents are sets of word shingles.  An item is contained if at
least ``containment`` of its shingles occur in a document.  Then at most a
known number are missing, so one more than that of the item's smallest shingle
hashes must include one that occurs.  Items are partitioned by size, and this
number, the length of their MinHash signature, is set by the largest item of
the partition.  The signatures are looked up among the shingles of the
documents, however long these are, and each pair found is verified by the
exact share of shingles.  No contained item is missed.  An item with fewer
words than a shingle is looked for as a whole, so one of a single common word
is found in every document that has the word.

Everything is expressed in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Items are broadcast in blocks of about this many shingles of 8 bytes, or of one larger item.
BLOCK_SHINGLES = 1_000_000


def _shingles(texts: DataFrame, shingle_words: int, shorter: Iterable[int] = ()) -> DataFrame:
    """Adds ``shingles``, the hashes of the text's word shingles; a shorter text is one shingle.  Without a word they are null.

    Shingles of the ``shorter`` numbers of words are added.  ``n_words`` is the number of words.
    Words are runs of letters and digits, in lower case.  No condition is put
    on the shingles here: Spark would move it below this projection, where it
    would split the text again for every word.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")

    def of_length(length: int) -> Column:
        last = F.greatest(F.size("words") - length, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda start: F.xxhash64(*[F.get("words", start + i) for i in range(length)]))

    shingles = F.when(F.size("words") > 0, of_length(shingle_words))
    for length in shorter:
        shingles = F.concat(shingles, F.when(F.size("words") > length, F.array_distinct(of_length(length))).otherwise(F.array().cast("array<bigint>")))
    return texts.withColumn("words", words).withColumn("shingles", shingles).withColumn("n_words", F.size("words")).drop("words")


def item_signatures(items: DataFrame, containment: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct items with a number ``item``, their ``item_shingles``, MinHash ``signature``, smallest ``item_id``, number of ``equal_items`` and ``n_words``."""
    shingled = _shingles(items.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text")), shingle_words)
    distinct = shingled.groupBy(F.array_sort(F.array_distinct("shingles")).alias("item_shingles")).agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("equal_items"), F.min("n_words").alias("n_words")
    )
    # Partitions end at sizes 4, 8, 16, ...; the signature fits the largest size.
    largest = F.greatest(F.lit(4), F.pow(F.lit(2), F.ceil(F.log2(F.size("item_shingles")))))
    length = (largest - F.ceil(largest * F.lit(containment) - 1e-9) + 1).cast("int")
    signed = distinct.withColumn("signature", F.slice("item_shingles", F.lit(1), length)).withColumn("item", F.monotonically_increasing_id())
    return written(signed, "signatures").where("item_shingles is not null")


def contained_items(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and a test item contained in it.

    Returns ``doc_id``, ``item_id``, ``containment`` (the share of the item's
    distinct shingles that occur in the document) and ``equal_items``: items
    with the same shingles are one, named by their smallest id.  Null, empty
    and wordless texts match nothing.  Repeated document rows give one pair.
    """
    signatures = item_signatures(items, containment, shingle_words, item_id_column, item_text_column)
    shingles, shorter = signatures.agg(F.sum(F.size("item_shingles")), F.collect_set(F.when(F.col("n_words") < shingle_words, F.col("n_words")))).first()
    blocks = 1 + (shingles or 0) // BLOCK_SHINGLES
    shingled = _shingles(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), shingle_words, sorted(shorter)).drop("text")
    searched = shingled.select("doc_id", "shingles", F.explode_outer("shingles").alias("hash"))

    def search(block: int) -> DataFrame:
        part = signatures.where(F.pmod(F.xxhash64("item_shingles"), F.lit(blocks)) == block)
        wanted = part.select("item", "signature", F.posexplode("signature").alias("at", "hash")).select("item", "hash", F.get("signature", F.col("at") - 1).alias("before"))
        # Of signature hashes that follow each other and all occur, the first one stands for the others.
        first = F.col("before").isNull() | ~F.array_contains("shingles", F.col("before"))
        candidates = searched.join(F.broadcast(wanted), "hash").where(first)
        share = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
        verified = candidates.join(F.broadcast(part.select("item", "item_id", "equal_items", "item_shingles")), "item")
        return verified.select("doc_id", "item_id", share.alias("containment"), "equal_items").where(F.col("containment") >= containment)

    return reduce(DataFrame.union, map(search, range(blocks))).distinct()


def decontaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The documents that contain no test item, with all columns; rows with a null id are kept."""
    found = contained_items(docs, items, id_column=id_column, **settings).select(F.col("doc_id").alias("contaminated")).distinct()
    return docs.join(found, docs[id_column] == found["contaminated"], "left_anti")
