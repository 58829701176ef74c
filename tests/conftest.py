"""Shared fixtures: one local Spark session, the sample export folders and DuckDB views."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ledgerflow.session import build_session

TABLE_NAMES = ("einvoice_rows", "invoice_workbooks", "categoria_documento", "categoria_etiqueta", "forma_pago")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="ledgerflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the export tables of ``folder`` registered as views under their own names."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def normalize(value):
    """A comparable form of a cell from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.000000001")))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows) -> list[str]:
    return sorted(repr(tuple(normalize(v) for v in row)) for row in rows)
