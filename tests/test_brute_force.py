"""Jobs without a DuckDB statement, checked against direct computations on the same data."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.plans import jobs
from ledgerflow.plans.models import InvoiceModels
from ledgerflow.sources.tables import read_export_tables, read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_payroll_employees_approx_is_close(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    exact = {r["periodo"]: (r["documentos"], r["empleados"]) for r in jobs.fact_payroll_monthly(spark, tables_dir).collect()}
    approx = {r["periodo"]: (r["documentos"], r["empleados_aprox"]) for r in jobs.payroll_employees_approx(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    close = 0
    for month, (documents, employees) in exact.items():
        assert approx[month][0] == documents
        if employees == 0:
            assert approx[month][1] == 0
        close += abs(approx[month][1] - employees) <= 0.05 * employees
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_iqr_fence_approx_ranks(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    rows = read_table(spark, tables_dir, "einvoice_rows")
    totals = sorted(
        r["total"] for r in rows.filter(F.col("tipo_de_documento") == preset.INVOICE_TYPE).select("total").collect()
        if r["total"] is not None
    )
    n = len(totals)
    fence = jobs.iqr_fence_approx(spark, tables_dir).first()
    for p, value in ((0.25, fence["q1"]), (0.75, fence["q3"])):
        ranks = [i + 1 for i, v in enumerate(totals) if v == value]
        assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n
    assert fence["umbral"] == pytest.approx(fence["q3"] + 3 * (fence["q3"] - fence["q1"]))


def test_month_replacement_losses_counts(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    got = {r["periodo"]: r for r in jobs.month_replacement_losses(spark, tables_dir).collect()}
    bronze = InvoiceModels(read_export_tables(spark, tables_dir)).bronze
    loaded = Counter(r["periodo"] for r in bronze.select("periodo").collect())
    assert {m: r["filas_cargadas"] for m, r in got.items()} == dict(loaded)
    folder = jobs.ingest_exports(spark, tables_dir)
    final = Counter((r["anio"], r["mes"]) for r in folder.select("anio", "mes").collect())
    for month, row in got.items():
        kept = final.get((f"{month.year:04d}", f"{month.month:02d}"), 0)
        assert row["filas_finales"] == kept
        assert row["perdidas"] == row["filas_cargadas"] - kept
    assert sum(r["perdidas"] for r in got.values()) > 0
