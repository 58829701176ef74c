"""Header contract and header folding on made-up workbook headers."""

from __future__ import annotations

import datetime

from ledgerflow import preset
from ledgerflow.operators.contract import check_contract, normalize_columns, workbook_load_audit
from ledgerflow.preset import WORKBOOK_SCHEMA, EXPORT_ROW_SCHEMA

WHEN = datetime.datetime(2026, 1, 1, 12, 0, 0)
DAY = datetime.date(2026, 1, 1)


def _workbook(wid, header):
    return (wid, f"f{wid}.xlsx", WHEN, DAY, DAY, "Hoja1", list(header))


def test_missing_and_extra_columns(spark):
    good = list(preset.EXPORT_HEADERS)
    shuffled = list(reversed(good))
    broken = [h for h in good if h != "Grupo"] + ["GRUPO", "Observaciones", "Observaciones"]
    spaced = [h if h != "Total" else "Total " for h in good]
    df = spark.createDataFrame(
        [_workbook(1, good), _workbook(2, shuffled), _workbook(3, broken), _workbook(4, spaced)], WORKBOOK_SCHEMA
    )
    got = {r["workbook_id"]: r for r in check_contract(df).collect()}
    assert got[1]["accepted"] and got[2]["accepted"]
    assert got[1]["missing"] == [] and got[1]["extra"] == []
    assert got[3]["missing"] == ["Grupo"] and got[3]["extra"] == ["GRUPO", "Observaciones"]
    assert not got[3]["accepted"]
    assert got[4]["missing"] == ["Total"] and got[4]["extra"] == ["Total "]


def test_normalized_names_and_collisions(spark):
    good = list(preset.EXPORT_HEADERS)
    twice = good + ["Fecha Emision"]
    df = spark.createDataFrame([_workbook(1, good), _workbook(2, twice)], WORKBOOK_SCHEMA)
    got = {r["header_name"]: r for r in normalize_columns(df).collect()}
    assert got["Fecha Emisión"]["normalized"] == "fecha_emision"
    assert got["CUFE/CUDE"]["normalized"] == "cufe_cude"
    assert got["Fecha Emision"]["collides"] and got["Fecha Emisión"]["collides"]
    assert got["Fecha Emisión"]["workbooks"] == 2 and got["Total"]["workbooks"] == 2
    assert not got["Total"]["collides"]
    assert [got[h]["normalized"] for h in good] == list(preset.EXPORT_COLUMNS)


def test_audit_counts_bad_dates_and_empty_workbooks(spark):
    good = list(preset.EXPORT_HEADERS)
    books = spark.createDataFrame([_workbook(1, good), _workbook(2, good), _workbook(3, good)], WORKBOOK_SCHEMA)
    row = dict.fromkeys(EXPORT_ROW_SCHEMA.fieldNames())
    lines = [dict(row, workbook_id=1, fecha_emision="2-1-2026", tipo_de_documento="x", folio="1"),
             dict(row, workbook_id=1, fecha_emision="2-1-2026", tipo_de_documento="x", folio="1"),
             dict(row, workbook_id=2, fecha_emision="31-02-2026", tipo_de_documento="x", folio="2")]
    rows = spark.createDataFrame([tuple(r[c] for c in EXPORT_ROW_SCHEMA.fieldNames()) for r in lines], EXPORT_ROW_SCHEMA)
    got = {r["workbook_id"]: r for r in workbook_load_audit(rows, books).collect()}
    assert (got[1]["filas"], got[1]["fechas_invalidas"], got[1]["aceptado"]) == (2, 0, True)
    assert (got[2]["filas"], got[2]["fechas_invalidas"], got[2]["aceptado"]) == (1, 1, False)
    assert (got[3]["filas"], got[3]["aceptado"]) == (0, True)
