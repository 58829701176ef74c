"""Column expressions on small hand-made rows, odd rows included."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import fold_header, parse_issue_date, parse_reception_time, salted_hash, utc_iso_text


def test_issue_date_is_strict(spark):
    texts = ["2-1-2026", "02-01-2026", "31-02-2026", "29-02-2025", "29-02-2024", "1-13-2026", "", None,
             "01-01-0000", "1-1-12345", " 1-1-2026", "2026-01-02", "1/1/2026"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_issue_date(F.col("t")).alias("d")).collect())
    assert got["2-1-2026"] == datetime.date(2026, 1, 2)
    assert got["02-01-2026"] == datetime.date(2026, 1, 2)
    assert got["29-02-2024"] == datetime.date(2024, 2, 29)
    for bad in ["31-02-2026", "29-02-2025", "1-13-2026", "", None, "01-01-0000", "1-1-12345", " 1-1-2026",
                "2026-01-02", "1/1/2026"]:
        assert got[bad] is None, bad


def test_reception_time_layout(spark):
    texts = ["2024-01-05T10:11:12", "13/01/2024 18:05", "2024-02-30T10:00:00", "2024-01-05 10:11:12", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", F.unix_seconds(parse_reception_time(F.col("t"))).alias("s")).collect())
    assert got["2024-01-05T10:11:12"] == 1704449472
    assert all(got[t] is None for t in texts[1:])


def test_salted_hash_matches_known_value(spark):
    df = spark.createDataFrame([("123",), (None,)], "v string")
    hashed = [r[0] for r in df.select(salted_hash(F.col("v"), "s")).collect()]
    assert hashed[0] == "2d988ac20a42fa87"
    nan = spark.createDataFrame([("nan",)], "v string").select(salted_hash(F.col("v"), "s")).first()[0]
    assert hashed[1] == nan


def test_fold_header():
    assert fold_header("Fecha Emisión") == "fecha_emision"
    assert fold_header("Fecha Emision") == "fecha_emision"
    assert fold_header("CUFE/CUDE") == "cufe_cude"
    assert fold_header("Total ") == "total"
    assert fold_header("  Rete  IVA ") == "rete_iva"
    assert fold_header(None) is None


def test_utc_text_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        df = spark.createDataFrame([(1707325592,), (None,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
        got = [r[0] for r in df.select(utc_iso_text(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2024-02-07T17:06:32+00:00", None]


def test_control_total_uses_exact_binary_values(spark):
    from ledgerflow.operators.totals import exact_cent_total

    # 0.015 is stored as 0.01499999999999999944..., so the exact total rounds down.
    assert exact_cent_total(spark.createDataFrame([(0.015,)], "total double")) == (1, Decimal("0.01"))
    # 1000000000.005 is stored slightly below the tie as well; 0.1 + 0.2 move it off the tie.
    rows = spark.createDataFrame([(0.1,), (0.2,), (None,), (1e9 + 0.005,)], "total double")
    assert exact_cent_total(rows) == (4, Decimal("1000000000.30"))
    assert exact_cent_total(spark.createDataFrame([], "total double")) == (0, Decimal("0.00"))
    many = spark.createDataFrame([(19.99,)] * 1000 + [(0.125,)], "total double")
    # The decimal forms add up to exactly 19990.125; the binary values to just below it.
    assert exact_cent_total(many) == (1001, Decimal("19990.12"))
