"""Corpus jobs: each reads its tables from a folder, applies one operator to all rows and returns digests of the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontamination, language, piecewise, repeats, repetition, search, sharding, simhash, templates, toxicity, warc
from ledgerflow.session import fresh_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """The fold of a document, from a checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % parts


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item contained in it."""
    return decontamination.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, _table(spark, tables_dir, "labels"), _fold(5) != 0)
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piecewise fingerprints of every document and its half-replaced edit, and their likeness."""
    compared = piecewise.compare_with_following(piecewise.with_following(_table(spark, tables_dir, "documents")))
    edited = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return compared.select(F.col("id").alias("doc_id"), "n_chars", edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return templates.extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.token_digests(bpe.decode_ids(bpe.encode_texts(_table(spark, tables_dir, "documents"), path), path))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back, one row per capture with its whole transaction but for the payload."""
    folder = fresh_folder(spark, "archives")
    pages = _table(spark, tables_dir, "pages")
    warc.write_archives(pages.select(F.col("page_id").alias("capture_id"), F.col("url").alias("uri"), F.lit("2025-01-01T00:00:00Z").alias("date"), F.col("html").alias("payload")), folder)
    records = warc.read_records(spark, folder)
    noted = F.regexp_extract(F.col("payload").cast("string"), r"payload-bytes: (\d+)", 1)
    facts = records.select(
        "record_type", "record_id", "concurrent_to", "refers_to", "target_uri", "date", "payload_digest", "http_header",
        F.when(F.col("record_type") == "metadata", noted.cast("long")).alias("noted_bytes"),
        F.when(F.col("record_type") == "response", F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).alias("sha1"),
    )
    captures = warc.assemble_transactions(facts)
    return captures.select(
        F.expr("try_cast(regexp_extract(capture.record_id, '^urn:capture:(-?[0-9]+)$', 1) AS bigint)").alias("page_id"),
        F.coalesce("capture.payload_bytes", "metadata.noted_bytes").alias("payload_bytes"),
        F.coalesce("capture.sha1", F.regexp_replace("capture.payload_digest", "^sha1:", "")).alias("payload_digest"),
        F.col("capture.record_type").alias("record_type"),
        F.expr("try_cast(regexp_extract(capture.refers_to, '^urn:capture:(-?[0-9]+)$', 1) AS bigint)").alias("refers_to"),
        F.col("capture.target_uri").alias("url"),
        F.struct("request", "capture", "metadata").alias("transaction"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once 100-byte strings seen earlier are removed."""
    removed = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return removed.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and group of every document, for 3-word shingles and 2 differing bits."""
    grouped = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed in one of 24 shards with equal row counts and the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, tables_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.interleaved_shards(rows, shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    predicted = language.identify_language(docs, language.labelled_sample(docs, _fold(3) != 1))
    return predicted.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and repetition of every document, and whether the quality rules keep it."""
    measured = repetition.measure_repetition(_table(spark, tables_dir, "documents")).withColumn("base_failed", repetition.fails_basics())
    kept = ~F.col("base_failed") & ~repetition.repeats_too_much()
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "dup_line_chars", "dup_window_chars")
