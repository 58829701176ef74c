"""Versions, coverage, similar names and sketches against plain loops; hand-worked rows are made up."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.functions import parse_issue_date
from ledgerflow.operators import history, sketches
from ledgerflow.operators.bronze import BRONZE_SCHEMA
from ledgerflow.operators.contract import workbook_load_audit
from ledgerflow.operators.silver import keep_latest
from ledgerflow.plans import jobs
from ledgerflow.plans.models import InvoiceModels
from ledgerflow.sources.tables import read_export_tables

D = datetime.date
CONTENT = [name for name in preset.EXPORT_COLUMNS if name != "cufe_cude"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def run_plan(df) -> str:
    """The plan as it was carried out, with what Spark changed on the way."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def bronze(spark, versions: list[tuple]):
    """Bronze lines of which only id, load time, status and total are set."""
    given = spark.createDataFrame(versions, f"cufe_cude string, {preset.LOAD_TIME} string, estado string, total double")
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA])


def test_versions_of_a_document(spark):
    lines = [("a", "t1", "ok", 1.0), ("a", "t2", "ok", 1.0), ("a", "t3", None, 1.0), ("a", "t4", "ok", 1.0), ("a", "t4", "ok", None), ("a", "t5", "ok", 2.0), ("b", "t2", None, None), (None, "t1", "ok", 1.0)]
    found = {tuple(row) for row in history.document_history(bronze(spark, lines)).select("cufe_cude", "version", "valido_desde", "valido_hasta", "estado", "total").collect()}
    assert found == {("a", 1, "t1", "t3", "ok", 1.0), ("a", 2, "t3", "t4", None, 1.0), ("a", 3, "t4", "t5", "ok", 1.0), ("a", 4, "t5", None, "ok", 2.0), ("b", 1, "t2", None, None, None)}


def test_history_holds_what_was_latest_at_any_load(spark, data_root):
    loaded = jobs.bronze_history(spark, f"{data_root}/sf0.001")
    versions = history.document_history(loaded).cache()
    times = sorted(row[0] for row in loaded.select(preset.LOAD_TIME).distinct().collect())
    for time in (times[0], times[len(times) // 2], times[-1]):
        valid = versions.filter((F.col("valido_desde") <= time) & (F.col("valido_hasta").isNull() | (F.col("valido_hasta") > time)))
        latest = keep_latest(loaded.filter(F.col("cufe_cude").isNotNull() & (F.col(preset.LOAD_TIME) <= time)))
        assert sorted(map(repr, valid.select("cufe_cude", *CONTENT).collect())) == sorted(map(repr, latest.select("cufe_cude", *CONTENT).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_coverage_gaps_equal_a_walk_over_the_days(spark, data_root, folder):
    tables = read_export_tables(spark, f"{data_root}/{folder}")
    # Every third workbook is made to fail by an empty header.
    workbooks = tables.workbooks.withColumn("header", F.when(F.col("workbook_id") % 3 != 0, F.col("header")).otherwise(F.array().cast("array<string>")))
    accepted = {row["workbook_id"]: row["aceptado"] for row in workbook_load_audit(tables.rows, workbooks).collect()}
    covers = defaultdict(set)
    for row in workbooks.collect():
        for day in range(row["period_from"].toordinal(), row["period_to"].toordinal() + 1):
            covers[day].add(row["workbook_id"])
    lines = [tuple(row) for row in tables.rows.select("workbook_id", "cufe_cude", parse_issue_date(F.col("fecha_emision"))).collect()]
    loaded = {document for workbook, document, _ in lines if accepted[workbook]}
    expected, run = [], []
    for day in range(min(covers), max(covers) + 2):
        if day <= max(covers) and not any(accepted[workbook] for workbook in covers[day]):
            run.append(day)
        elif run:
            missing = {document for workbook, document, issued in lines if document and issued and issued.toordinal() in run and not accepted[workbook]} - loaded
            expected.append((D.fromordinal(run[0]), D.fromordinal(run[-1]), len(run), sorted(set().union(*(covers[d] for d in run))), len(missing)))
            run = []
    found = sorted(tuple(row) for row in history.export_coverage_gaps(tables.rows, workbooks).collect())
    assert found == expected and expected
    assert history.export_coverage_gaps(tables.rows.limit(0), workbooks.limit(0)).isEmpty()


def test_coverage_gaps_never_broadcast_documents(spark):
    # Made-up workbooks of one month each; the second has no header and is rejected.
    headers = {1: list(preset.EXPORT_HEADERS), 2: [], 3: list(preset.EXPORT_HEADERS)}
    workbooks = spark.createDataFrame([
        {"workbook_id": i, "file_name": f"{i}.xlsx", "header": header, "period_from": D(2024, i, 1), "period_to": D(2024, i, 28)} for i, header in headers.items()
    ], preset.WORKBOOK_SCHEMA)
    rows = spark.createDataFrame([{"workbook_id": i, "cufe_cude": f"d{i}-{n}", "fecha_emision": f"0{n}-0{i}-2024"} for i in headers for n in range(1, 9)], preset.EXPORT_ROW_SCHEMA)
    gaps = history.export_coverage_gaps(rows, workbooks)
    joins = [line for line in run_plan(gaps).splitlines() if "BroadcastHashJoin" in line]
    assert [tuple(row) for row in gaps.collect()] == [(D(2024, 1, 29), D(2024, 2, 29), 32, [2], 8)]
    assert joins and not [line for line in joins if "[cufe_cude" in line]


def test_sketches_answer_for_quarters_and_years(spark, data_root):
    models = InvoiceModels(read_export_tables(spark, f"{data_root}/sf0.01"))
    employees = {(row["tipo"], row["desde"]): row for row in sketches.payroll_employees_by_period(sketches.monthly_employees(models.classified)).collect()}
    payroll = models.classified.filter(F.col("categoria") == preset.PAYROLL)
    for name, unit in sketches.PERIODS.items():
        exact = payroll.groupBy(F.trunc("fecha_emision", unit).alias("desde")).agg(F.count_distinct("nit_receptor").alias("n"), F.count("*").alias("documentos")).collect()
        assert len(exact) == sum(kind == name for kind, _ in employees)
        for row in exact:
            found = employees[name, row["desde"]]
            assert found["documentos"] == row["documentos"] and abs(found["empleados_aprox"] - row["n"]) <= 0.05 * row["n"]

    lines = models.tables.rows
    totals = defaultdict(list)
    invoices = lines.filter((F.col("tipo_de_documento") == preset.INVOICE_TYPE) & F.col("total").isNotNull())
    for day, total in invoices.select(parse_issue_date(F.col("fecha_emision")), "total").collect():
        if day:
            for name, first in (("mes", D(day.year, day.month, 1)), ("trimestre", D(day.year, (day.month - 1) // 3 * 3 + 1, 1)), ("anio", D(day.year, 1, 1))):
                totals[name, first].append(total)
    fences = sketches.iqr_fence_by_period(sketches.monthly_invoice_totals(lines)).collect()
    assert {(row["tipo"], row["desde"]): row["facturas"] for row in fences} == {key: len(own) for key, own in totals.items()}
    for row in fences:
        own = totals[row["tipo"], row["desde"]]
        for value, rank in ((row["q1"], 0.25), (row["q3"], 0.75)):
            below, upto = sum(x < value for x in own), sum(x <= value for x in own)
            assert below - 0.01 * len(own) - 1 <= rank * len(own) <= upto + 0.01 * len(own) + 1
        assert row["umbral"] == pytest.approx(row["q3"] + 3 * (row["q3"] - row["q1"]))
