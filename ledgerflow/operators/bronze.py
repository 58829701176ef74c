"""The bronze layer: accepted lines with lineage, pseudonyms and their month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import preset
from ledgerflow.functions import month_start, parse_issue_date, salted_hash, utc_iso_text
from ledgerflow.operators.contract import accepted_workbooks
from ledgerflow.operators.joins import broadcast_if_small

PERSON_COLUMNS: tuple[str, ...] = ("nit_receptor", "nombre_receptor")

# Column order of the bronze table.
BRONZE_COLUMNS: tuple[str, ...] = preset.EXPORT_COLUMNS + (preset.SOURCE_FILE, preset.LOAD_TIME, "periodo")
BRONZE_SCHEMA = T.StructType(
    preset.EXPORT_SCHEMA.fields
    + [
        T.StructField(preset.SOURCE_FILE, T.StringType()),
        T.StructField(preset.LOAD_TIME, T.StringType()),
        T.StructField("periodo", T.DateType()),
    ]
)


def is_person_document(types: tuple[str, ...] = preset.PERSON_DOCUMENT_TYPES):
    """True for payroll and support documents, whose recipient is a natural person."""
    return F.col("tipo_de_documento").isin(list(types))


def pseudonymize(
    df: DataFrame,
    salt: str = preset.DEFAULT_SALT,
    types: tuple[str, ...] = preset.PERSON_DOCUMENT_TYPES,
    columns: tuple[str, ...] = PERSON_COLUMNS,
) -> DataFrame:
    """Replace the recipient id and name of person documents by their salted hash.

    Only the recipient columns are hashed, whatever the direction; all other
    rows and columns pass through unchanged.
    """
    person = is_person_document(types)
    return df.withColumns({c: F.when(person, salted_hash(F.col(c), salt)).otherwise(F.col(c)) for c in columns})


def pseudonymized_recipients(rows: DataFrame, salt: str = preset.DEFAULT_SALT) -> DataFrame:
    """Person documents of the raw export with their recipient pseudonyms."""
    hashed = pseudonymize(rows.filter(is_person_document()), salt)
    return hashed.select("workbook_id", "cufe_cude", *PERSON_COLUMNS)


def add_lineage(rows: DataFrame, workbooks: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Stamp each line with its file name and its workbook's export time as UTC ISO text.

    ``workbooks`` is a per-workbook summary whose size ``bound`` (the
    workbook table) limits, so the lines never shuffle for this join.
    """
    extra = [c for c in ("period_from",) if c in workbooks.columns]
    lineage = workbooks.select(
        "workbook_id",
        F.col("file_name").alias(preset.SOURCE_FILE),
        utc_iso_text(F.col("exported_at")).alias(preset.LOAD_TIME),
        *extra,
    )
    return rows.join(broadcast_if_small(lineage, bound), "workbook_id")


def add_period(df: DataFrame) -> DataFrame:
    """Add ``periodo``, the first day of the issue month."""
    return df.withColumn("periodo", month_start(parse_issue_date(F.col("fecha_emision"))))


def loaded_lines(rows: DataFrame, workbooks: DataFrame, salt: str = preset.DEFAULT_SALT) -> DataFrame:
    """Bronze lines that still carry their workbook id and the period the workbook was asked for."""
    accepted = accepted_workbooks(rows, workbooks)
    loaded = add_lineage(rows, accepted, bound=workbooks)
    return add_period(pseudonymize(loaded, salt)).select(*BRONZE_COLUMNS, "workbook_id", "period_from")


def bronze_history(rows: DataFrame, workbooks: DataFrame, salt: str = preset.DEFAULT_SALT) -> DataFrame:
    """Every line of every accepted workbook, appended, exact repeats kept.

    No month replacement happens here: this is the full load history that
    the silver layer deduplicates, so a document re-exported in a later file
    is never lost because that file covered its month only partly.
    """
    return loaded_lines(rows, workbooks, salt).select(*BRONZE_COLUMNS)


def control_totals(df: DataFrame) -> DataFrame:
    """Row count and the exact sum of totals rounded to cents, as compared when reconciling a load."""
    from ledgerflow.operators.totals import control_totals_frame

    return control_totals_frame(df.sparkSession, df)


# The same results as DuckDB SQL -----------------------------------------------------------

def _hashed_sql(column: str) -> str:
    types = ", ".join(f"'{t}'" for t in preset.PERSON_DOCUMENT_TYPES)
    return (
        f"CASE WHEN r.tipo_de_documento IN ({types}) "
        f"THEN substr(sha256('{preset.DEFAULT_SALT}|' || coalesce(r.{column}, 'nan')), 1, 16) ELSE r.{column} END"
    )


def _bronze_select_sql() -> str:
    from ledgerflow.operators.contract import CONTRACT_LIST_SQL, STRICT_ISSUE_DATE_SQL

    export = ", ".join(
        _hashed_sql(c) + f" AS {c}" if c in PERSON_COLUMNS else f"r.{c}" for c in preset.EXPORT_COLUMNS
    )
    return f"""
WITH accepted AS (
    SELECT w.* FROM invoice_workbooks w
    WHERE list_sort(list_distinct(w.header)) = list_sort({CONTRACT_LIST_SQL})
      AND NOT EXISTS (SELECT 1 FROM einvoice_rows x
                      WHERE x.workbook_id = w.workbook_id AND {STRICT_ISSUE_DATE_SQL.format(c='x.fecha_emision')} IS NULL)
)
SELECT {export},
       w.file_name AS _archivo_origen,
       strftime(w.exported_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' AS _fecha_carga,
       CAST(date_trunc('month', {STRICT_ISSUE_DATE_SQL.format(c='r.fecha_emision')}) AS DATE) AS periodo,
       w.workbook_id AS _workbook_id, w.period_from AS _period_from
FROM einvoice_rows r JOIN accepted w USING (workbook_id)
"""


# Bronze lines with their workbook id and requested period (as _workbook_id, _period_from).
LOADED_LINES_SQL = _bronze_select_sql()

BRONZE_HISTORY_SQL = f"SELECT * EXCLUDE (_workbook_id, _period_from) FROM ({LOADED_LINES_SQL})"

CONTROL_TOTALS_SQL = f"""
SELECT count(*) AS filas, CAST(round(coalesce(sum(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 9))), 0), 2) AS DECIMAL(38, 2)) AS total
FROM ({BRONZE_HISTORY_SQL})
"""

PSEUDONYMIZE_SQL = f"""
SELECT r.workbook_id, r.cufe_cude, {_hashed_sql('nit_receptor')} AS nit_receptor, {_hashed_sql('nombre_receptor')} AS nombre_receptor
FROM einvoice_rows r
WHERE r.tipo_de_documento IN ({", ".join(f"'{t}'" for t in preset.PERSON_DOCUMENT_TYPES)})
"""
