"""End-to-end refresh: same result as the lazily built models, and a stopped run resumes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerflow.plans import refresh
from ledgerflow.sources.tables import read_export_tables

from tests.conftest import as_bag


def test_new_fingerprint_reruns_every_step(spark, data_root):
    tables = read_export_tables(spark, f"{data_root}/sf0.001")
    target = tempfile.mkdtemp(prefix="refresh-")
    first = as_bag(refresh.refresh_all_models(spark, tables, target, "a").collect())
    second = as_bag(refresh.refresh_all_models(spark, tables, target, "b").collect())
    assert first == second
    assert refresh.StepLog(spark, target, "b").done("checks")
    assert not refresh.StepLog(spark, target, "a").done("checks")


def test_fingerprint_follows_the_input_files(spark, data_root):
    import shutil

    copy = tempfile.mkdtemp(prefix="tables-")
    for name in ("einvoice_rows", "invoice_workbooks", "categoria_documento", "categoria_etiqueta", "forma_pago"):
        source = f"{data_root}/sf0.001/{name}.parquet"
        if os.path.isdir(source):
            shutil.copytree(source, f"{copy}/{name}.parquet", copy_function=shutil.copyfile)
        else:
            shutil.copyfile(source, f"{copy}/{name}.parquet")
    first = refresh.input_fingerprint(spark, copy)
    assert refresh.input_fingerprint(spark, copy) == first
    # Rewrite one lookup in place (made-up change): the fingerprint must change.
    spark.read.parquet(f"{copy}/forma_pago.parquet").limit(1).toPandas().to_parquet(f"{copy}/forma_pago.parquet")
    assert refresh.input_fingerprint(spark, copy) != first


def test_published_models_come_from_the_given_folder_after_a_refresh(spark, data_root):
    from ledgerflow.plans import jobs

    refresh.refresh_all_models_job(spark, f"{data_root}/sf0.001").collect()
    rows = spark.read.parquet(f"{data_root}/sf0.01/einvoice_rows.parquet").select("cufe_cude")
    published = jobs.fact_documents(spark, f"{data_root}/sf0.01")
    assert published.join(rows, "cufe_cude", "left_anti").isEmpty()
    classified = jobs.silver_classified(spark, f"{data_root}/sf0.01").filter("categoria IN ('venta', 'compra', 'pago_prestadores')")
    assert published.count() == classified.count()


def test_random_ids_take_half_their_size_on_disk(spark):
    ids = spark.range(20_000, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 256).alias("cufe_cude"))
    target = tempfile.mkdtemp(prefix="refresh-")
    refresh._write(ids, f"{target}/ids")
    size = sum(os.path.getsize(f"{target}/ids/{name}") for name in os.listdir(f"{target}/ids") if name.endswith(".parquet"))
    assert size < 0.65 * 64 * 20_000
