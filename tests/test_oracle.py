"""Every job with a DuckDB statement returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import tempfile

import pytest

from ledgerflow.operators import bronze, contract, profile, reports, silver
from ledgerflow.plans import jobs

from tests.conftest import as_bag, duck_connection

STRICT_DATE = contract.STRICT_ISSUE_DATE_SQL.format(c="r.fecha_emision")
CONTRACT_LIST_SQL = contract.CONTRACT_LIST_SQL

CASES = {
    "check_contract": (jobs.check_contract, contract.CHECK_CONTRACT_SQL),
    "issue_date_validation": (jobs.issue_date_validation, contract.ISSUE_DATE_VALIDATION_SQL),
    "workbook_load_audit": (jobs.workbook_load_audit, contract.WORKBOOK_LOAD_AUDIT_SQL),
    "bronze_history": (jobs.bronze_history, bronze.BRONZE_HISTORY_SQL),
    "pseudonymize": (jobs.pseudonymize, bronze.PSEUDONYMIZE_SQL),
    "control_totals": (jobs.control_totals, bronze.CONTROL_TOTALS_SQL),
    "keep_latest": (jobs.keep_latest, silver.KEEP_LATEST_SQL),
    "type_documents": (jobs.type_documents, silver.TYPE_DOCUMENTS_SQL),
    "silver_documents": (jobs.silver_documents, silver.SILVER_DOCUMENTS_SQL),
    "check_lookup_key": (jobs.check_lookup_key, silver.CHECK_LOOKUP_KEY_SQL),
    "withholding_totals_monthly": (jobs.withholding_totals_monthly, reports.WITHHOLDING_TOTALS_MONTHLY_SQL),
    "duplicate_folios": (jobs.duplicate_folios, reports.DUPLICATE_FOLIOS_SQL),
    "reception_time_quality": (jobs.reception_time_quality, reports.RECEPTION_TIME_QUALITY_SQL),
    "document_corrections": (jobs.document_corrections, reports.DOCUMENT_CORRECTIONS_SQL),
    "late_arrivals": (jobs.late_arrivals, reports.LATE_ARRIVALS_SQL),
    **{name: (getattr(jobs, name), sql) for name, sql in profile.PROFILE_SQL.items()},
}

# The samples: a tiny and a small export, a copy with nulls, repeats and bad rows, and that
# copy with its dates and headers repaired so that its odd rows reach every model.
FOLDERS = ("sf0.001", "sf0.01", "odd", "odd-accepted")


@pytest.fixture(scope="session")
def odd_accepted(data_root) -> str:
    """The odd sample with every issue date and header made valid (made up for the test).

    In the odd sample every workbook holds a bad date, so nothing loads; here bad
    dates become 15-MM-YYYY of the workbook's requested month and every header the
    contract, while null ids, null directions, repeated lines, odd names and the
    repeated lookup row stay as they are.
    """
    folder = tempfile.mkdtemp(prefix="odd-accepted-")
    con = duck_connection(f"{data_root}/odd")
    con.execute(f"""COPY (
        SELECT r.* REPLACE (CASE WHEN {STRICT_DATE} IS NULL THEN strftime(w.period_from, '15-%m-%Y')
                                 ELSE r.fecha_emision END AS fecha_emision)
        FROM einvoice_rows r JOIN invoice_workbooks w USING (workbook_id)
    ) TO '{folder}/einvoice_rows.parquet' (FORMAT parquet)""")
    con.execute(f"""COPY (SELECT * REPLACE ({CONTRACT_LIST_SQL} AS header) FROM invoice_workbooks)
                    TO '{folder}/invoice_workbooks.parquet' (FORMAT parquet)""")
    for name in ("categoria_documento", "categoria_etiqueta", "forma_pago"):
        con.execute(f"COPY (SELECT * FROM {name}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return folder


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, data_root, odd_accepted, folder, name):
    job, sql = CASES[name]
    tables = odd_accepted if folder == "odd-accepted" else f"{data_root}/{folder}"
    result = job(spark, tables)
    expected = duck_connection(tables).execute(sql)
    assert result.columns == [c[0] for c in expected.description]
    assert as_bag(result.collect()) == as_bag(expected.fetchall())


def test_repaired_odd_sample_loads(spark, odd_accepted):
    bronze = jobs.bronze_history(spark, odd_accepted)
    assert bronze.count() > 10_000
    assert bronze.filter("cufe_cude IS NULL").count() > 0
    assert bronze.filter("grupo IS NULL").count() > 0
