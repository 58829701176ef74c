"""Credit notes, balances and retention against plain loops over the same documents; hand-worked parties are made up."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import credit
from ledgerflow.operators.receivables import receivables_by_customer
from ledgerflow.plans import jobs
from ledgerflow.plans.models import InvoiceModels
from ledgerflow.sources.tables import read_export_tables, read_table

INVOICE, NOTE = "Factura electrónica", "Nota de crédito electrónica"
D = datetime.date
DOCUMENTS = "cufe_cude string, nit_tercero string, fecha_emision date, tipo_de_documento string, forma_de_pago string, total_neto decimal(38,9), categoria string"
PAYMENTS = "cufe_cude string, paid_on date, amount_paid double"


def amount(value) -> Decimal:
    return Decimal(str(value or 0)).quantize(Decimal("0.000000001"))


def split(documents: list, payments: list, last_day: D) -> tuple[dict, dict]:
    """Open credit invoices and credit notes per customer, as [id, amount] in order of issue."""
    invoices, notes = defaultdict(list), defaultdict(list)
    for row in sorted({row["cufe_cude"]: row for row in documents if row["cufe_cude"]}.values(), key=lambda row: (row["fecha_emision"], row["cufe_cude"])):
        if row["tipo_de_documento"] == NOTE and row["categoria"] == "venta":
            notes[row["nit_tercero"]].append([row["cufe_cude"], abs(amount(row["total_neto"]))])
        elif row["tipo_de_documento"] == INVOICE and row["forma_de_pago"] == "2" and row["categoria"] == "venta":
            paid = sum(amount(p["amount_paid"]) for p in payments if p["cufe_cude"] == row["cufe_cude"] and p["paid_on"] and p["paid_on"] <= last_day)
            invoices[row["nit_tercero"]].append([row["cufe_cude"], amount(row["total_neto"]) - paid])
    return invoices, notes


def allocated(documents: list, payments: list, last_day: D) -> set[tuple]:
    invoices, notes = split(documents, payments, last_day)
    found = set()
    for customer, own in notes.items():
        for note, left in own:
            for invoice in invoices[customer]:
                part = min(left, invoice[1])
                if part > 0:
                    found.add((customer, note, invoice[0], part))
                    invoice[1] -= part
                    left -= part
            if left > 0:
                found.add((customer, note, None, left))
    return found


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "made up"])
def sold(spark, data_root, request):
    if request.param != "made up":
        folder = f"{data_root}/{request.param}"
        models = InvoiceModels(read_export_tables(spark, folder), workspace=jobs.fresh_folder(spark, "credit-test"))
        return models.classified, models.facts.cache(), read_table(spark, folder, "payment_status").cache()
    rows = [
        ("i1", "a", D(2026, 1, 1), INVOICE, "2", 100), ("i2", "a", D(2026, 1, 1), INVOICE, "2", 50), ("i3", "a", D(2026, 2, 1), INVOICE, "2", 30),
        ("i4", "a", D(2026, 2, 2), INVOICE, "1", 999), ("n1", "a", D(2026, 1, 5), NOTE, "1", -100), ("n2", "a", D(2026, 1, 6), NOTE, "2", -20), ("n3", "a", D(2026, 3, 1), NOTE, None, -90),
        ("i5", None, D(2026, 1, 1), INVOICE, "2", 10), ("n4", None, D(2026, 1, 1), NOTE, "1", -4), ("n5", "b", D(2026, 1, 1), NOTE, "1", -7), ("n6", "b", D(2026, 1, 1), NOTE, "1", None),
        (None, "a", D(2026, 1, 1), NOTE, "1", -1000), ("i6", "", D(2026, 1, 1), INVOICE, "2", 5), ("i6", "", D(2026, 1, 1), INVOICE, "2", 5), ("n7", "", D(2026, 1, 1), NOTE, "2", -5),
    ]
    facts = spark.createDataFrame([(*row[:5], None if row[5] is None else Decimal(row[5]), "venta") for row in rows], DOCUMENTS)
    payments = spark.createDataFrame([("i1", D(2026, 1, 3), 40.0), ("i2", D(2026, 3, 30), 70.0), ("i3", D(2026, 4, 1), 30.0), (None, D(2026, 1, 1), 1.0), ("i1", None, 5.0)], PAYMENTS)
    return facts, facts, payments


def last_day_of(classified) -> D:
    return classified.select(F.last_day(F.max("fecha_emision"))).first()[0]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_notes_settle_the_oldest_invoices(spark, sold, partitions):
    classified, facts, payments = sold
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # more blocks than one, so that customers are cut
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(row) for row in credit.credit_note_allocation(classified, facts, payments).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == len(set(found))
    assert set(found) == allocated(facts.collect(), payments.collect(), last_day_of(classified))


def test_largest_balance_and_its_first_day(sold):
    classified, facts, payments = sold
    last_day = last_day_of(classified)
    changes: dict = defaultdict(lambda: defaultdict(Decimal))
    customers = {}
    for row in facts.collect():
        if row["categoria"] == "venta" and (row["tipo_de_documento"] == NOTE or row["tipo_de_documento"] == INVOICE and row["forma_de_pago"] == "2"):
            changes[row["nit_tercero"]][row["fecha_emision"]] += amount(row["total_neto"])
            if row["tipo_de_documento"] == INVOICE:
                customers[row["cufe_cude"]] = row["nit_tercero"]
    for row in payments.collect():
        if row["cufe_cude"] in customers and row["cufe_cude"] and row["paid_on"] and row["amount_paid"] is not None and row["paid_on"] <= last_day:
            changes[customers[row["cufe_cude"]]][row["paid_on"]] -= amount(row["amount_paid"])
    expected = set()
    for customer, days in changes.items():
        balance, largest, reached = Decimal(0), Decimal(0), None
        for day in sorted(days):
            balance += days[day]
            if balance > largest:
                largest, reached = balance, day
        expected.add((customer, largest, reached, balance))
    assert {tuple(row) for row in credit.customer_credit_exposure(classified, facts, payments).collect()} == expected


def test_current_balance_is_that_of_the_monthly_report(spark, data_root):
    folder = f"{data_root}/sf0.001"
    models = InvoiceModels(read_export_tables(spark, folder))
    arguments = models.classified, models.facts, read_table(spark, folder, "payment_status")
    last = receivables_by_customer(*arguments).groupBy("nit").agg(F.max_by("saldo", "periodo").alias("saldo"))
    now = credit.customer_credit_exposure(*arguments).select("nit", F.col("saldo_actual").alias("saldo"))
    assert sorted(map(str, last.collect())) == sorted(map(str, now.collect()))
