"""keep_latest against a brute-force reading of its rule, on generated rows full of ties and nulls."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow import preset
from ledgerflow.operators.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA
from ledgerflow.operators.silver import keep_latest

LOADS = ["2026-01-01T00:00:00+00:00", "2026-02-01T00:00:00+00:00"]

# Made-up lines: few distinct values, so ids, load times and other columns often tie or are null.
line = st.fixed_dictionaries({
    "cufe_cude": st.sampled_from([None, "A", "B"]),
    "estado": st.sampled_from([None, "Aprobado", "Rechazado"]),
    "total": st.sampled_from([None, 0.0, 10.5, 99.0]),
    preset.LOAD_TIME: st.sampled_from(LOADS),
    "nombre_receptor": st.sampled_from([None, "ANA", "Ana"]),
})


def _row(values: dict) -> tuple:
    row = dict.fromkeys(BRONZE_COLUMNS)
    row.update(tipo_de_documento="Factura electrónica", folio="1", fecha_emision="1-1-2026",
               periodo=datetime.date(2026, 1, 1), **values)
    return tuple(row[c] for c in BRONZE_COLUMNS)


def _brute_force(rows: list[tuple]) -> set[tuple]:
    order = [BRONZE_COLUMNS.index(preset.LOAD_TIME)] + [
        i for i, c in enumerate(BRONZE_COLUMNS) if c != preset.LOAD_TIME
    ]

    def key(row):
        return tuple((0,) if row[i] is None else (1, row[i]) for i in order)

    best: dict = {}
    for row in rows:
        doc = row[BRONZE_COLUMNS.index("cufe_cude")]
        if doc not in best or key(row) > key(best[doc]):
            best[doc] = row
    return set(best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=12))
def test_keep_latest_matches_its_rule(spark, lines):
    rows = [_row(v) for v in lines]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA).repartition(3)
    got = {tuple(r) for r in keep_latest(df).collect()}
    assert got == _brute_force(rows)
