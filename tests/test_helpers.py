"""Small helpers: column renaming, batch union, CSV seeds (rows made up for the test)."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerflow import preset
from ledgerflow.operators.contract import normalize_column_names
from ledgerflow.operators.storage import union_batches
from ledgerflow.sources.seeds import load_seed_csv


def test_rename_to_snake_case(spark):
    df = spark.createDataFrame([(1, 2)], "`Fecha Emisión` int, `CUFE/CUDE` int")
    assert normalize_column_names(df).columns == ["fecha_emision", "cufe_cude"]
    clash = spark.createDataFrame([(1, 2)], "`Total` int, `Total ` int")
    with pytest.raises(ValueError, match="total"):
        normalize_column_names(clash)


def test_union_widens_amounts(spark):
    first = spark.createDataFrame([("a", 1)], "folio string, total long")
    second = spark.createDataFrame([("b", 2.5, "x")], "folio string, total double, estado string")
    both = union_batches([first, second])
    assert dict(both.dtypes)["total"] == "double"
    assert sorted((r["folio"], r["total"], r["estado"]) for r in both.collect()) == [("a", 1.0, None), ("b", 2.5, "x")]


def test_seed_codes_stay_text(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "forma_pago.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("codigo,forma_pago\n01,Contado\n2,Crédito\n")
    got = load_seed_csv(spark, path, preset.PAYMENT_TERMS_SCHEMA).collect()
    assert [(r["codigo"], r["forma_pago"]) for r in got] == [("01", "Contado"), ("2", "Crédito")]


def test_quality_report_sections_in_order(spark, data_root):
    from ledgerflow.operators.profile import quality_report
    from ledgerflow.sources.tables import read_table

    rows = quality_report(read_table(spark, f"{data_root}/sf0.001", "einvoice_rows")).collect()
    sections = [r["seccion"] for r in rows]
    firsts = list(dict.fromkeys(sections))
    assert firsts[:3] == ["forma", "unicidad", "nulos"] and firsts[-1] == "totales_cero"
    types = [int(r["valor"]) for r in rows if r["seccion"] == "tipos" and r["metrica"] == "filas"]
    assert types == sorted(types, reverse=True)
    months = [r["clave"] for r in rows if r["seccion"] == "meses"]
    assert months == sorted(months)
    assert {r["valor"] for r in rows if r["metrica"] == "columnas"} == {"32"}


def test_quality_report_names_the_outliers(spark, data_root):
    from ledgerflow.operators.profile import OUTLIER_COLUMNS, export_lines, quality_report, top_outliers
    from ledgerflow.sources.tables import read_table

    rows = read_table(spark, f"{data_root}/sf0.001", "einvoice_rows")
    first = top_outliers(export_lines(rows)).filter("rank = 1").first()
    shown = {r["metrica"]: r["valor"] for r in quality_report(rows).filter("seccion = 'atipicos_mayores' AND clave = '1'").collect()}
    assert shown == {c: None if first[c] is None else str(first[c]) if c != "total" else shown["total"] for c in OUTLIER_COLUMNS}
    assert float(shown["total"]) == float(first["total"])


def test_jobs_hash_with_the_salt_of_the_session(spark, data_root):
    from ledgerflow.plans import jobs
    from ledgerflow.session import SALT_SETTING

    folder = f"{data_root}/sf0.001"
    public = set(map(tuple, jobs.pseudonymize(spark, folder).select("nit_receptor").filter("nit_receptor IS NOT NULL").distinct().collect()))
    spark.conf.set(SALT_SETTING, "made up for the test")
    try:
        private = set(map(tuple, jobs.pseudonymize(spark, folder).select("nit_receptor").filter("nit_receptor IS NOT NULL").distinct().collect()))
    finally:
        spark.conf.unset(SALT_SETTING)
    assert public and len(public) == len(private) and not public & private
