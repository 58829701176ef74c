"""Landing folder and published table: month replacement, idempotence, pseudonyms, reconciliation."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.operators import storage
from ledgerflow.operators.contract import accepted_workbooks
from ledgerflow.sources.tables import read_export_tables

from tests.conftest import as_bag


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_export_tables(spark, f"{data_root}/sf0.001")


def _sequential_folder(spark, tables, folder):
    """Brute force: load accepted workbooks one by one, each replacing the months it holds."""
    order = accepted_workbooks(tables.rows, tables.workbooks).orderBy("exported_at", "workbook_id").collect()
    lines = storage.month_partition_columns(tables.rows)
    for wb in order:
        batch = lines.filter(F.col("workbook_id") == wb["workbook_id"]).select(
            *preset.EXPORT_COLUMNS,
            F.lit(wb["file_name"]).alias(preset.SOURCE_FILE),
            F.lit(wb["exported_at"].strftime("%Y-%m-%dT%H:%M:%S+00:00")).alias(preset.LOAD_TIME),
            "anio", "mes",
        )
        if batch.limit(1).count():
            storage.write_month_partitions(batch, folder)
    return storage.read_month_partitions(spark, folder)


def test_one_pass_equals_sequential_loads(spark, tables):
    one_pass = storage.ingest_exports(tables.rows, tables.workbooks, tempfile.mkdtemp(prefix="landing-"))
    sequential = _sequential_folder(spark, tables, tempfile.mkdtemp(prefix="landing-seq-"))
    assert as_bag(one_pass.collect()) == as_bag(sequential.collect())
    assert {r["mes"] for r in one_pass.select("mes").distinct().collect()} <= {f"{m:02d}" for m in range(1, 13)}


def test_rerun_gives_same_folder(spark, tables):
    folder = tempfile.mkdtemp(prefix="landing-")
    first = as_bag(storage.ingest_exports(tables.rows, tables.workbooks, folder).collect())
    second = as_bag(storage.ingest_exports(tables.rows, tables.workbooks, folder).collect())
    assert first == second


def test_month_replacement_leaves_other_months(spark, tables):
    folder = tempfile.mkdtemp(prefix="landing-")
    storage.ingest_exports(tables.rows, tables.workbooks, folder)
    before = storage.read_month_partitions(spark, folder)
    months = sorted({(r["anio"], r["mes"]) for r in before.select("anio", "mes").distinct().collect()})
    kept, replaced = months[0], months[1]
    # Reload one month with a single made-up line; the other months must not change.
    one = before.filter((F.col("anio") == replaced[0]) & (F.col("mes") == replaced[1])).limit(1)
    storage.write_month_partitions(one, folder)
    after = storage.read_month_partitions(spark, folder)
    pick = lambda df, m: as_bag(df.filter((F.col("anio") == m[0]) & (F.col("mes") == m[1])).collect())
    assert pick(after, kept) == pick(before, kept)
    assert len(pick(after, replaced)) == 1


def test_publish_pseudonymises_and_reconciles(spark, tables):
    folder = tempfile.mkdtemp(prefix="landing-")
    storage.ingest_exports(tables.rows, tables.workbooks, folder)
    location = tempfile.mkdtemp(prefix="bronze-")
    published = storage.publish_bronze(spark, folder, "bronze_test_publish", location)
    again = storage.publish_bronze(spark, folder, "bronze_test_publish", location)
    assert as_bag(published.collect()) == as_bag(again.collect())
    raw = storage.read_month_partitions(spark, folder)
    assert published.count() == raw.count()
    persons = F.col("tipo_de_documento").isin(list(preset.PERSON_DOCUMENT_TYPES))
    clear_ids = {r[0] for r in raw.filter(persons).select("nit_receptor").collect()} - {None}
    published_ids = {r[0] for r in published.filter(persons).select("nit_receptor").collect()}
    assert clear_ids and not (clear_ids & published_ids)
    assert all(len(v) == 16 for v in published_ids)
    check = storage.reconcile(raw, published).first()
    assert check["passed"] and check["filas_local"] == check["filas_tabla"]


def test_publish_fails_on_empty_folder(spark):
    with pytest.raises(storage.EmptyFolderError):
        storage.publish_bronze(spark, tempfile.mkdtemp(prefix="empty-"), "bronze_test_empty", tempfile.mkdtemp())


def test_reconcile_tolerance(spark):
    base = spark.createDataFrame([(100.00,), (5.0,)], "total double")
    near = spark.createDataFrame([(100.01,), (5.0,)], "total double")
    far = spark.createDataFrame([(100.02,), (5.0,)], "total double")
    assert storage.reconcile(base, near).first()["passed"]
    assert not storage.reconcile(base, far).first()["passed"]
    assert not storage.reconcile(base, base.limit(1)).first()["passed"]


def test_rejections_name_their_reasons(spark, data_root, caplog):
    odd = read_export_tables(spark, f"{data_root}/odd")
    rejected = {r["workbook_id"]: r for r in storage.rejected_workbooks(odd.rows, odd.workbooks).collect()}
    assert len(rejected) == odd.workbooks.count()
    assert any(r["missing"] or r["extra"] for r in rejected.values())
    assert all(r["fechas_invalidas"] > 0 or r["missing"] or r["extra"] for r in rejected.values())
    with caplog.at_level("WARNING", logger="ledgerflow.operators.storage"):
        written = storage.report_rejections(odd.rows, odd.workbooks)
    assert f"{len(rejected)} workbooks not loaded" in caplog.text
    assert {r["workbook_id"]: r for r in written.collect()} == rejected


def test_every_rejected_workbook_is_named(spark, tables):
    # Made up for the test: 25 workbooks that lack all but one column and add another.
    bad = tables.workbooks.limit(1).drop("workbook_id", "header").crossJoin(spark.range(25).withColumnRenamed("id", "workbook_id"))
    bad = bad.withColumn("header", F.array(F.lit("Folio"), F.lit("Otra"))).select(tables.workbooks.columns)
    found = storage.report_rejections(tables.rows.limit(0), bad).collect()
    assert sorted(r["workbook_id"] for r in found) == list(range(25))
    assert all(r["extra"] == ["Otra"] and len(r["missing"]) == 31 for r in found)


def test_publish_replaces_only_incoming_months(spark, tables):
    folder = tempfile.mkdtemp(prefix="landing-")
    storage.ingest_exports(tables.rows, tables.workbooks, folder)
    location = tempfile.mkdtemp(prefix="bronze-")
    before = storage.publish_bronze(spark, folder, "bronze_test_months", location)
    counts = {r["periodo"]: r["count"] for r in before.groupBy("periodo").count().collect()}
    month = sorted(counts)[0]
    one_month = tempfile.mkdtemp(prefix="landing-one-")
    raw = storage.read_month_partitions(spark, folder)
    single = raw.filter((F.col("anio") == f"{month.year:04d}") & (F.col("mes") == f"{month.month:02d}")).limit(1)
    storage.write_month_partitions(single, one_month)
    # The whole table no longer equals the one-month folder, so reconciliation must fail after the load.
    with pytest.raises(storage.ReconciliationError):
        storage.publish_bronze(spark, one_month, "bronze_test_months", location)
    after = {r["periodo"]: r["count"] for r in spark.table("bronze_test_months").groupBy("periodo").count().collect()}
    assert after[month] == 1
    assert {m: c for m, c in after.items() if m != month} == {m: c for m, c in counts.items() if m != month}
