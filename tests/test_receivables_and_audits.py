"""Receivables and audits on small inputs worked out by hand; all parties and amounts are made up for the test."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ledgerflow.operators import receivables
from ledgerflow.operators.bronze import BRONZE_SCHEMA
from ledgerflow.plans.models import InvoiceModels
from ledgerflow.sources.tables import ExportTables, read_table
from tests.test_ledger import  LEDGER, _bronze_row

D = datetime.date


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return ExportTables(None, None, *[read_table(spark, f"{data_root}/sf0.001", name) for name in ("categoria_documento", "categoria_etiqueta", "forma_pago")])


@pytest.fixture(scope="module")
def models(spark, tables):
    return InvoiceModels(tables, bronze=spark.createDataFrame([_bronze_row(*r) for r in LEDGER], BRONZE_SCHEMA))


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        (1, "A2", D(2026, 5, 1), 6000000.0, D(2026, 5, 10), 5000000.0),
        (2, "A2", D(2026, 6, 30), 5900000.0, D(2026, 7, 2), 5900000.0),  # after the latest issue month
        (3, "A1", D(2026, 5, 1), 10.0, D(2026, 5, 1), 10.0),  # not sold on credit
        (4, None, D(2026, 5, 1), 20.0, D(2026, 5, 1), 20.0),
    ]
    return spark.createDataFrame(rows, "installment_id long, cufe_cude string, due_on date, amount_due double, paid_on date, amount_paid double")


def test_balance_by_customer(models, payments):
    rows = receivables.receivables_by_customer(models.classified, models.facts, payments).orderBy("nit", "periodo").collect()
    got = {(r["nit"], r["periodo"].month): tuple(map(int, r[2:])) for r in rows}
    assert len(rows) == len(got)
    assert got == {
        ("101", 4): (11900000, -119000, 0, 11781000), ("101", 5): (0, 0, 5000000, 6781000), ("101", 6): (0, 0, 0, 6781000),
        ("103", 3): (0, -59500, 0, -59500), ("103", 4): (0, 0, 0, -59500), ("103", 5): (0, 0, 0, -59500), ("103", 6): (0, 0, 0, -59500),
    }


def test_unmatched_payments(models, payments):
    assert sorted(r["installment_id"] for r in receivables.unmatched_payments(models.facts, payments).collect()) == [3, 4]


def test_ageing(models, payments):
    row, = receivables.receivables_ageing(models.classified, models.facts, payments).collect()
    assert (row["nit"], row["nombre"], row["dias_pago"]) == ("101", "ALFA SAS", 30.0)
    assert [int(row[c]) for c in ("por_vencer", "vencido_30", "vencido_60", "vencido_90", "vencido_mas")] == [5900000, 0, 1000000, 0, 0]
