"""A hand-worked ledger of 14 bronze lines with results worked out by reading the rules.

The parties, names and amounts are made up for the test.  It covers the size
band boundaries, credit notes, a customer with only credit notes, name ties,
payroll, an event that sets the reference month and an unmapped type.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import checks
from ledgerflow.operators.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA
from ledgerflow.operators.checks import check_relationships, run_checks
from ledgerflow.plans.models import InvoiceModels
from ledgerflow.sources.tables import ExportTables, read_table

COMPANY = ("900", "EMPRESA")
OLD_LOAD = "2026-05-01T00:00:00+00:00"
LOAD = "2026-07-01T00:00:00+00:00"
INVOICE = "Factura electrónica"
CREDIT = "Nota de crédito electrónica"

# id, direction, type, issue date, party id, party name, total, VAT, payment code, load time
LEDGER = [
    ("A1", "Emitido", INVOICE, "20-12-2025", "101", "ALFA SAS", 119000, 19000, "1", OLD_LOAD),
    ("A1", "Emitido", INVOICE, "15-01-2026", "101", "ALFA SAS", 595000, 95000, "1", LOAD),
    ("A2", "Emitido", INVOICE, "10-04-2026", "101", "ALFA S.A.S.", 11900000, 1900000, "2", LOAD),
    ("A3", "Emitido", CREDIT, "12-04-2026", "101", "ALFA SAS", 119000, 19000, "2", LOAD),
    ("B1", "Emitido", INVOICE, "31-03-2026", "102", "BETA", 499999, 0, None, LOAD),
    ("B2", "Recibido", INVOICE, "02-04-2026", "102", "BETA LTDA", 238000, 38000, "9", LOAD),
    ("C1", "Emitido", CREDIT, "05-03-2026", "103", "GAMMA", 59500, 9500, "1", LOAD),
    ("D1", "Emitido", INVOICE, "01-04-2026", "104", "DELTA", 10000001, 0, "1", LOAD),
    ("P1", "Emitido", "Documento soporte con no obligados", "20-01-2026", "h1", "hn1", 300000, 0, "1", LOAD),
    ("N1", "Emitido", "Nomina Individual", "28-02-2026", "h2", "hn2", 1000000, 0, None, LOAD),
    ("N2", "Emitido", "Nomina Individual", "28-02-2026", "h2", "hn2", 500000, 0, None, LOAD),
    ("N3", "Emitido", "Nomina Individual", "30-04-2026", "h3", "hn3", 2000000, 0, None, LOAD),
    ("E1", "Recibido", "Application response", "03-06-2026", "102", "BETA", 0, 0, None, LOAD),
    ("X1", "Emitido", "Nota de débito electrónica", "06-04-2026", "101", "ALFA SAS", 1000, 0, "1", LOAD),
]


def _bronze_row(doc, grupo, tipo, fecha, nit, nombre, total, iva, pago, load):
    issued = grupo == "Emitido"
    row = dict.fromkeys(BRONZE_COLUMNS)
    day, month, year = (int(x) for x in fecha.split("-"))
    row.update(
        tipo_de_documento=tipo, cufe_cude=doc, folio=doc, prefijo="FE", forma_de_pago=pago, fecha_emision=fecha,
        nit_emisor=COMPANY[0] if issued else nit, nombre_emisor=COMPANY[1] if issued else nombre,
        nit_receptor=nit if issued else COMPANY[0], nombre_receptor=nombre if issued else COMPANY[1],
        total=float(total), iva=float(iva), estado="Aprobado", grupo=grupo,
        _archivo_origen="ledger.xlsx", _fecha_carga=load, periodo=datetime.date(year, month, 1),
    )
    return tuple(row[c] for c in BRONZE_COLUMNS)


@pytest.fixture(scope="module")
def models(spark, data_root):
    lookups = f"{data_root}/sf0.001"
    tables = ExportTables(
        rows=None, workbooks=None,
        categories=read_table(spark, lookups, "categoria_documento"),
        labels=read_table(spark, lookups, "categoria_etiqueta"),
        payment_terms=read_table(spark, lookups, "forma_pago"),
    )
    bronze = spark.createDataFrame([_bronze_row(*r) for r in LEDGER], BRONZE_SCHEMA)
    return InvoiceModels(tables, bronze=bronze)


def test_row_counts(models):
    assert models.silver.count() == 13
    assert models.facts.count() == 8
    assert models.calendar.count() == 365


def test_latest_version_wins(models):
    a1 = models.silver.filter("cufe_cude = 'A1'").first()
    assert a1["fecha_emision"] == datetime.date(2026, 1, 15)
    assert a1["total"] == Decimal("595000")


def test_counterparties(models):
    got = {r["nit"]: r for r in models.counterparties.collect()}
    assert set(got) == {"101", "102", "103", "104", "h1"}
    alfa, beta, gamma, delta = got["101"], got["102"], got["103"], got["104"]
    assert (alfa["nombre"], alfa["variantes_nombre"], alfa["estado_cliente"]) == ("ALFA SAS", 2, "Activo")
    assert (alfa["primer_mes_compra"], alfa["ultimo_mes_compra"]) == (datetime.date(2026, 1, 1), datetime.date(2026, 4, 1))
    assert (alfa["meses_con_compras"], alfa["meses_sin_comprar"]) == (2, 2)
    assert (beta["nombre"], beta["variantes_nombre"], beta["es_cliente"], beta["es_proveedor"]) == ("BETA", 2, True, True)
    assert (beta["meses_sin_comprar"], beta["estado_cliente"]) == (3, "Inactivo")
    assert gamma["primer_mes_compra"] is None and gamma["estado_cliente"] is None
    assert (delta["meses_sin_comprar"], delta["estado_cliente"]) == (2, "Activo")
    assert got["h1"]["es_prestador"] and not got["h1"]["es_cliente"]


def test_monthly_balance(models):
    rows = {r["periodo"].month: r for r in models.balance.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    expected = {
        1: (500000, 0, 300000, 0, 300000, 200000),
        2: (0, 0, 0, 1500000, 1500000, -1500000),
        3: (449999, 0, 0, 0, 0, 449999),
        4: (19900001, 200000, 0, 2000000, 2200000, 17700001),
    }
    for month, values in expected.items():
        r = rows[month]
        got = (r["ingresos_ventas"], r["compras"], r["prestadores"], r["nomina"], r["gastos_totales"], r["resultado"])
        assert got == tuple(Decimal(v) for v in values)
    assert rows[1]["nombre_mes"] == "enero" and rows[1]["anio_mes"] == "2026-01"


def test_payroll(models):
    got = {r["periodo"].month: (r["documentos"], r["empleados"]) for r in models.payroll.collect()}
    assert got == {2: (2, 1), 4: (1, 1)}


def test_report_labels(models):
    report = {r["cufe_cude"]: r for r in models.report.collect()}
    bands = {k: r["rango_factura"] for k, r in report.items()}
    assert bands["B1"].startswith("1.") and bands["A1"].startswith("2.") and bands["A2"].startswith("2.")
    assert bands["D1"].startswith("3.")
    assert {k for k, b in bands.items() if b == "No aplica"} == {"A3", "B2", "C1", "P1"}
    kinds = {k: r["tipo_cliente_mes"] for k, r in report.items()}
    assert {k for k, v in kinds.items() if v == "Nuevo"} == {"A1", "B1", "D1"}
    assert {k for k, v in kinds.items() if v == "Recurrente"} == {"A2", "A3", "C1"}
    assert {k for k, v in kinds.items() if v == "No aplica"} == {"B2", "P1"}
    assert {k for k, r in report.items() if r["forma_pago"] == "Sin dato"} == {"B1", "B2"}


def test_exactly_two_assertions_fail(models):
    failing = run_checks(models.by_model_name()).filter(F.col("failures") > 0).collect()
    assert sorted((r["check"], r["model"], r["column_name"]) for r in failing) == [
        ("not_null", "rpt_documentos", "estado_cliente"),
        ("not_null", "slv_documentos_clasificados", "categoria"),
    ]


def test_row_rules_scan_each_model_once(spark, tmp_path):
    checked = {}
    for model in {rule[0] for rule in (*checks.NOT_NULL_RULES, *checks.ACCEPTED_VALUES_RULES)}:
        columns = checks.columns_of(model)
        location = str(tmp_path / model)
        spark.createDataFrame([("x",) * len(columns)], columns).write.parquet(location)
        checked[model] = spark.read.parquet(location)
    for found, rules in ((checks.check_not_null(checked), checks.NOT_NULL_RULES), (checks.check_accepted_values(checked), checks.ACCEPTED_VALUES_RULES)):
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan parquet") == len({rule[0] for rule in rules})
        assert found.count() == len(rules)


def test_orphans_are_counted_by_row(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("c",)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "p string")
    models = {"child": child, "parent": parent}
    assert check_relationships(models, [("child", "k", "parent", "p")]).first()["failures"] == 3
    assert check_relationships(models, [("parent", "p", "parent", "p")]).first()["failures"] == 0


def test_hexadecimal_ids_are_compared_by_their_bytes(spark):
    ids = ["ab" * 48, "ab" * 48, "AB" * 48, "xyz", "xyz", "", "", "0", "00", None, None]
    documents = spark.createDataFrame([(id_,) for id_ in ids], "cufe_cude string")
    assert checks.check_unique({"doc": documents}, [("doc", "cufe_cude")]).first()["failures"] == 3
    packed = documents.limit(1).select(*checks._packed(documents, "cufe_cude")).first()
    assert (bytes(packed[0]), packed[1]) == (b"\xab" * 48, None)
